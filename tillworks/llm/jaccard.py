"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

N-grams are ordered globally by ascending frequency, and the ordering is split into fragments of
equal weight. Each document has one segment per fragment. The overlap between two documents is
computed per fragment and summed per pair (Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics").

Prefix filtering limits the candidates to pairs whose prefixes share an n-gram, since no other pair
can be similar. All filters are lossless; n-grams are compared by hashes of at least 57 bits.

Edge cases: null or blank text has an empty shingle set and matches nothing. Rows with a null id
are ignored. Rows that share an id are treated as one document, using the greatest text. Columns
other than ``doc_id`` and ``text`` are ignored, and empty input produces an empty result.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.llm.clusters import relabel, find_connected_components
from tillworks.llm.frames import (
    filter_by_keys,
    deduplicate_by_id,
    aggregate_by_key,
    scratch_steps,
)
from tillworks.llm.shingles import count_private_shingles, shingle_set
from tillworks.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# An n-gram's rank is packed into a bigint: six bits of log frequency, followed by hash bits.
_HASH_BITS = 57

# Fragment boundaries align with rank histogram bins, of which there are at most 2 ** 14.
_CELL_SHIFT = 49


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when the Jaccard index of their ``words``-grams is at least ``threshold``.

    ``fragments`` controls how the overlap computation is partitioned and never affects the result.
    """

    words: int = 5
    threshold: float = 0.75
    fragments: int = 8

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.words < 1 or self.fragments < 1:
            raise ValueError(f"{self} needs a threshold in (0, 1] and positive counts")

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: str) -> Column:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        numerator, denominator = self._ratio
        return expr(f"({size} * {numerator} + {denominator - 1}) div {denominator}")

    def largest_partner(self, size: str, overlap: str) -> Column:
        """Return the maximum size of a set that can match one of this size, given their overlap."""
        numerator, denominator = self._ratio
        return expr(f"({overlap}) * {numerator + denominator} div {numerator} - {size}")


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, labeling each cluster with its smallest id.

    Pairs already in the same cluster are redundant and never generated. Each document in an
    n-gram's posting list is first compared with the most representative one, which clusters a
    group of near duplicates in linear time. Documents still outside the main cluster are compared
    with progressively larger samples, and eventually with the entire list.
    """
    with scratch_steps(docs.sparkSession) as materialize_output:
        index = _build_index(docs, config)
        labels = index.sizes.select(
            "doc_id", "n_shingles", col("doc_id").alias("cluster")
        )
        labels = relabel(labels, "cluster", index.copies)
        postings = index.holders.withColumns(
            {"cluster": col("doc_id"), "main": col("hub")}
        )
        n_unmerged, sample_size = index.n_holders, 0
        while n_unmerged:
            is_sampled = pmod(xxhash64("doc_id"), col("n_holders")) < sample_size
            sampled = postings.filter(is_sampled | (col("doc_id") == col("hub")))
            edges = index.links(postings.filter("cluster != main"), sampled)
            roots = find_connected_components(
                edges.select("a.cluster", "b.cluster").toDF("a", "b")
            )
            labels = relabel(labels, "cluster", roots)
            pending = postings.filter(col("n_holders") > max(sample_size, 2))
            postings, n_unmerged = _filter_cross_cluster_postings(
                relabel(pending, "cluster", roots)
            )
            sample_size = max(4 * sample_size, 4, index.n_holders // max(n_unmerged, 1))
        return materialize_output(labels.withColumnRenamed("cluster", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its cluster, preserving all columns."""
    duplicates = find_near_duplicate_clusters(docs, config).filter(
        "doc_id != component_id"
    )
    return filter_by_keys(docs, col("doc_id"), duplicates.select("doc_id"), "anti")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, without clustering them.

    Returns ``doc_id, other_id, overlap, jaccard``, with each set represented by its smallest id,
    and ``doc_id, same_as``, mapping other documents with an identical set to that id.
    """
    with scratch_steps(docs.sparkSession) as materialize_output:
        index = _build_index(docs, config)
        postings = index.holders.withColumn("cluster", col("doc_id"))
        pairs = index.links(postings, postings.filter("reach >= size")).select(
            "a.doc_id",
            col("b.doc_id").alias("other_id"),
            "overlap",
            expr("overlap / (a.size + b.size - overlap)").alias("jaccard"),
        )
        return materialize_output(pairs), materialize_output(
            index.copies.toDF("doc_id", "same_as")
        )


@dataclass(frozen=True)
class _SimilarityIndex:
    similarity: SimilarityConfig
    sizes: DataFrame
    copies: DataFrame
    segments: DataFrame
    holders: DataFrame
    n_holders: int

    def links(self, seekers: DataFrame, partners: DataFrame) -> DataFrame:
        """Return ``a, b, overlap`` for pairs of similar documents in different clusters."""
        pairs = materialize(_candidates(seekers, partners))
        candidate_ids = pairs.select(explode(array("a.doc_id", "b.doc_id"))).distinct()
        segments = filter_by_keys(self.segments, col("doc_id"), candidate_ids)
        partial_overlaps = (
            pairs.withColumns({"first": col("a.doc_id"), "second": col("b.doc_id")})
            .join(segments.toDF("first", "fragment", "mine"), "first")
            .join(segments.toDF("second", "fragment", "theirs"), ["second", "fragment"])
            .select(
                "a", "b", F.size(array_intersect("mine", "theirs")).alias("overlap")
            )
        )
        overlaps = partial_overlaps.groupBy("a", "b").agg(
            F.sum("overlap").alias("overlap")
        )
        max_size = self.similarity.largest_partner("a.size", "overlap")
        return overlaps.filter(col("b.size") <= max_size)


def _build_index(docs: DataFrame, config: SimilarityConfig) -> _SimilarityIndex:
    docs = deduplicate_by_id(docs, "doc_id", "text")
    sizes = materialize(count_private_shingles(docs, config.words))
    max_overlap = col("n_shingles") - col("n_private")
    candidates = sizes.filter(
        (max_overlap > 0) & (max_overlap >= config.least_overlap("n_shingles"))
    )
    shingle_sets = materialize(
        filter_by_keys(docs, col("doc_id"), candidates.select("doc_id")).select(
            col("doc_id").cast("bigint"),
            shingle_set("text", config.words).alias("grams"),
        )
    )
    duplicates = materialize(_find_duplicate_sets(shingle_sets))
    distinct_sets = filter_by_keys(
        shingle_sets, col("doc_id"), duplicates.select("node"), "anti"
    )
    sorted_sets = materialize(_sort_shingles_by_global_rank(distinct_sets, config))
    segments = materialize(_split_into_segments(sorted_sets, config.fragments))
    postings, n_postings = materialize_with_count(
        _build_prefix_postings(sorted_sets, config)
    )
    return _SimilarityIndex(config, sizes, duplicates, segments, postings, n_postings)


def _find_duplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Map each duplicate (``node``) to the smallest id with the same shingle set (``root``)."""
    digest = struct(xxhash64("grams"), xxhash64(lit(1), "grams"))
    digests = shingle_sets.select("doc_id", digest.alias("digest"))
    roots = aggregate_by_key(digests, "digest", F.min("doc_id").alias("root"))
    duplicates = digests.join(roots, "digest").filter("doc_id != root")
    return duplicates.select(col("doc_id").alias("node"), "root")


def _sort_shingles_by_global_rank(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id, size, ranks`` (sorted shared n-grams) for sets sharing enough to match."""
    with_size = shingle_sets.withColumn("size", F.size("grams").cast("bigint"))
    postings = with_size.select("doc_id", "size", explode("grams").alias("gram"))
    shared = aggregate_by_key(postings, "gram", count("*").alias("frequency")).filter(
        "frequency > 1"
    )
    log_frequency = least(floor(2 * log2("frequency")), lit(62))
    rank = shiftleft(log_frequency, _HASH_BITS) + shiftrightunsigned(
        "gram", 64 - _HASH_BITS
    )
    return (
        postings.join(shared, "gram")
        .groupBy("doc_id", "size")
        .agg(sort_array(collect_list(rank)).alias("ranks"))
        .filter(F.size("ranks") >= config.least_overlap("size"))
    )


def _split_into_segments(sorted_sets: DataFrame, fragments: int) -> DataFrame:
    """Split sets into ``doc_id, fragment, ranks``, roughly balancing n-grams across fragments."""
    ranks = sorted_sets.select(explode("ranks").alias("rank"))
    histogram = sorted(ranks.groupBy(shiftright("rank", _CELL_SHIFT)).count().collect())
    bins, counts = np.array(histogram or [(0, 0)]).T
    cumulative_targets = np.arange(1, fragments) / fragments * counts.sum()
    pivots = bins[np.searchsorted(counts.cumsum(), cumulative_targets)] << _CELL_SHIFT

    def extract_segment(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: (rank >= low) & (rank < high))

    bounds = sorted({0, *pivots.tolist(), 2**63 - 1})
    segments = posexplode(
        array(*[extract_segment(low, high) for low, high in pairwise(bounds)])
    )
    return sorted_sets.select("doc_id", segments.alias("fragment", "ranks")).filter(
        "size(ranks) > 0"
    )


def _build_prefix_postings(
    sorted_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build posting lists for the n-grams that could be the first one a similar pair shares.

    ``reach`` is the largest set size a document can still match given its remaining n-grams, and
    ``hub`` is the document in the list whose n-grams are most frequent. N-grams with identical
    posting lists are deduplicated, keeping the lowest rank.
    """
    log_frequency_sum = aggregate(
        "ranks", lit(0.0), lambda acc, rank: acc + shiftright(rank, _HASH_BITS)
    )
    prefix_length = F.size("ranks") - config.least_overlap("size") + 1
    postings = (
        sorted_sets.select(
            "doc_id",
            "size",
            F.size("ranks").alias("shared"),
            (log_frequency_sum / col("size")).alias("typicality"),
            F.slice("ranks", 1, prefix_length.cast("int")).alias("prefix"),
        )
        .select("*", posexplode("prefix").alias("place", "rank"))
        .withColumn("reach", config.largest_partner("size", "shared - place"))
    )
    posting_stats = (
        postings.groupBy("rank")
        .agg(
            count("*").alias("n_holders"),
            bit_xor(xxhash64("doc_id")).alias("signature"),
            F.max(struct("typicality", "doc_id"))["doc_id"].alias("hub"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        .filter("n_holders > 1")
        .groupBy("signature", "n_holders", "hub", "least_size")
        .agg(F.min("rank").alias("rank"), F.max("most_reach").alias("most_reach"))
    )
    return (
        postings.join(posting_stats, "rank")
        .filter("reach >= least_size AND size <= most_reach")
        .select("rank", "n_holders", "hub", "doc_id", "size", "reach")
    )


def _candidates(seekers: DataFrame, partners: DataFrame) -> DataFrame:
    document = struct("doc_id", "size", "cluster")
    left = seekers.select("rank", document.alias("a"), col("reach").alias("a_reach"))
    right = partners.select("rank", document.alias("b"), col("reach").alias("b_reach"))
    return (
        left.join(right, "rank")
        .filter("a.cluster != b.cluster AND a.size <= b_reach AND b.size <= a_reach")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _filter_cross_cluster_postings(holders: DataFrame) -> tuple[DataFrame, int]:
    """Return postings of n-grams that span clusters, and the count outside the ``main`` cluster."""
    cross_cluster_ranks = aggregate_by_key(
        holders.groupBy("rank", "cluster").count(),
        "rank",
        F.max(struct("count", "cluster"))["cluster"].alias("main"),
        count("*").alias("clusters"),
    ).filter("clusters > 1")
    postings, metrics = materialize_with_metrics(
        holders.drop("main").join(cross_cluster_ranks.drop("clusters"), "rank"),
        apart=count_if(col("cluster") != col("main")),
    )
    return postings, metrics["apart"]
