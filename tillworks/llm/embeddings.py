"""Near-duplicate vector detection by collision counting on random one-dimensional projections.

On each sorted projection, a vector collides with those in a window centred on it. Similar vectors
collide on most projections and dissimilar ones on few, so cosine similarity is computed only for
pairs that reach a collision count calibrated to the target recall (Huang et al., "Query-aware
locality-sensitive hashing for approximate nearest neighbor search").

Large labels are first partitioned into cells (LSH buckets) by random hyperplanes, once per hash
table, and oversized cells are split into blocks. Each task compares two blocks and emits link
counts per vector rather than pairs. Dense groups of near-duplicates skip pairwise comparison:
vectors within half the threshold angle of the group's centre form a *core*, whose members are
all linked to each other.

Edge cases: a vector has no links if it is null, empty or zero, has a null or non-finite component,
or has a null label. Vectors of different dimensions are never linked. Rows with a null id are
dropped, and duplicate ids are deduplicated by keeping the greatest vector. Empty input returns no
rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.functions.columns import let
from tillworks.llm.clusters import relabel, find_connected_components
from tillworks.llm.frames import deduplicate_by_id, aggregate_by_key, scratch_steps
from tillworks.sources.workspace import materialize

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_HALF_WINDOW = 1.7

# Approximate number of vectors sampled from a large label to find its dense cores.
_CORE_SAMPLE_SIZE = 512
_MIN_SAMPLES_PER_CORE = 4
_MAX_CORES = 15

_QUERY_BATCH_SIZE = 128
_MAX_BITS = 40


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the near-duplicate search.

    A pair with cosine similarity ``threshold`` is found with probability ``recall``, and more
    similar pairs with higher probability. A task holds at most two blocks of about ``block_size``
    vectors.
    """

    threshold: float = 0.93
    recall: float = 0.999
    projections: int = 48
    block_size: int = 2_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold and the recall must lie strictly between 0 and 1"
            )

    @property
    def half_window(self) -> float:
        return _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that uses at most half of the false negative budget."""
        n = self.projections
        p = math.erf(_HALF_WINDOW / math.sqrt(2))
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, "right"))

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the cheapest ``(hyperplanes per table, number of tables)``.

        The layout uses at most the half of the false negative budget left by ``min_collisions``.
        """
        p_same_side = 1 - math.acos(self.threshold) / math.pi
        layouts = [(0, 1)] + [
            (
                num_bits,
                math.ceil(
                    math.log((1 - self.recall) / 2)
                    / math.log1p(-(p_same_side**num_bits))
                ),
            )
            for num_bits in range(1, _MAX_BITS + 1)
        ]
        return min(
            layouts, key=lambda x: x[1] * (self.block_size + num_vectors / 2 ** x[0])
        )


def find_near_duplicate_vectors(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find near-duplicate ``vec_id, embedding, label`` rows within each label.

    Vectors are linked by cosine similarity, computed in double precision. Returns ``vec_id``,
    ``n_links`` (the number of direct neighbours), ``component_id`` (the smallest id in the
    connected component) and ``kept`` (whether that id is the vector's own).
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, search)

    with scratch_steps(vectors.sparkSession) as persist_result:
        vectors = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
        valid_vectors = materialize(_with_exact_duplicate_stats(vectors))
        points = valid_vectors.filter("vec_id = first").select(
            "vec_id", "embedding", "space", "copies"
        )
        cells = materialize(
            _assign_lsh_buckets(_assign_dense_cores(points, search), search)
        )
        link_stats = materialize(
            _tiles(cells, search)
            .groupBy("cell", "low", "high")
            .applyInArrow(link_tile, "vec_id bigint, links bigint, leader bigint")
            .unionByName(_link_within_cores(cells))
        )
        roots = find_connected_components(link_stats.select("vec_id", "leader"))
        link_counts = aggregate_by_key(link_stats, "vec_id", F.sum("links")).toDF(
            "first", "links"
        )
        n_links = zeroifnull("links") + col("copies") - 1
        linked = valid_vectors.join(link_counts, "first", "left").select(
            "vec_id",
            n_links.alias("n_links"),
            coalesce("first", "vec_id").alias("component_id"),
        )
        component = coalesce("component_id", "vec_id")
        return persist_result(
            vectors.join(
                relabel(linked, "component_id", roots), "vec_id", "left"
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component.alias("component_id"),
                (component == col("vec_id")).alias("kept"),
            )
        )


def _with_exact_duplicate_stats(vectors: DataFrame) -> DataFrame:
    """Return valid vectors with their exact-duplicate group's ``first`` id and ``copies`` count."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(isnotnull("label") & is_finite & is_nonzero).select(
        col("vec_id").cast("bigint"),
        "embedding",
        struct("label", size("embedding").alias("dimensions")).alias("space"),
        struct("label", xxhash64("embedding"), xxhash64(lit(1), "embedding")).alias(
            "key"
        ),
    )
    groups = aggregate_by_key(
        valid_vectors,
        "key",
        F.min("vec_id").alias("first"),
        F.count("*").alias("copies"),
    )
    return valid_vectors.join(groups, "key").drop("key")


def _assign_dense_cores(points: DataFrame, search: SearchConfig) -> DataFrame:
    """Add each point's label size (``population``) and dense ``core`` id (0 if it has none).

    The choice of centres only affects how many comparisons are skipped, never which links exist.
    """

    @arrow_udf("array<array<double>>")
    def find_centres(samples: pa.Array) -> pa.Array:
        results = [
            _find_dense_centres(_l2_normalize(group.values), search.threshold)
            for group in samples
        ]
        return pa.array(results, pa.list_(pa.list_(pa.float64())))

    def dot(other: Column) -> Column:
        products = zip_with("embedding", other, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def find_core_id(norm: Column) -> Column:
        min_cosine = math.cos(math.acos(search.threshold) / 2) + 1e-9
        is_near = transform("centres", lambda centre: dot(centre) >= min_cosine * norm)
        return when(norm.between(1e-100, 1e100), array_position(is_near, True))

    space_sizes = materialize(
        points.groupBy("space").agg(F.count("*").alias("population"))
    )
    sorted_embeddings = array_sort(collect_list(struct("vec_id", "embedding")))[
        "embedding"
    ]
    centres = (
        points.join(space_sizes.filter(col("population") > search.block_size), "space")
        .filter(pmod(xxhash64("vec_id"), col("population")) < _CORE_SAMPLE_SIZE)
        .groupBy("space")
        .agg(find_centres(sorted_embeddings).alias("centres"))
    )
    core = when(size("centres") > 0, let(sqrt(dot(col("embedding"))), find_core_id))
    joined = points.join(
        materialize(space_sizes.join(centres, "space", "left")), "space"
    )
    return joined.withColumn("core", zeroifnull(core)).drop("centres")


def _find_dense_centres(unit_vectors: np.ndarray, threshold: float) -> list[np.ndarray]:
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centres = []
    while (
        len(centres) < _MAX_CORES
        and adjacency.sum(axis=1).max() >= _MIN_SAMPLES_PER_CORE
    ):
        neighbours = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        direction = unit_vectors[neighbours].sum(axis=0)
        centres.append(direction / np.linalg.norm(direction))
        adjacency[:, neighbours] = False
    return centres


def _link_within_cores(cells: DataFrame) -> DataFrame:
    members = cells.filter("core > 0 AND cell.table = 0").select(
        "vec_id", "copies", struct("cell.space", "core").alias("core")
    )
    cores = aggregate_by_key(
        members, "core", F.sum("copies").alias("size"), F.min("vec_id").alias("leader")
    )
    return members.join(cores, "core").selectExpr(
        "vec_id", "size - copies AS links", "leader"
    )


def _assign_lsh_buckets(points: DataFrame, search: SearchConfig) -> DataFrame:
    """Emit a row per point and hash table, with its ``cell`` and its codes in ``earlier`` tables."""

    @arrow_udf("array<bigint>")
    def compute_hash_codes(embeddings: pa.Array, populations: pa.Array) -> pa.Array:
        shapes = np.column_stack([pc.list_value_length(embeddings), populations])
        results = [None] * len(shapes)
        for dimensions, population in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dimensions, population)).all(axis=1))
            num_bits, num_tables = search.layout(population)
            planes = _generate_random_projections(
                search.seed + 1, dimensions, num_tables * num_bits
            )
            sign_bits = _l2_normalize(embeddings.take(rows)) @ planes > 0
            hash_codes = sign_bits.reshape(len(rows), num_tables, num_bits) @ (
                1 << np.arange(num_bits)
            )
            for row, codes in zip(rows, hash_codes.tolist()):
                results[row] = codes
        return pa.array(results, pa.list_(pa.int64()))

    hashed = points.withColumn(
        "codes", compute_hash_codes.asNondeterministic()("embedding", "population")
    )
    return hashed.select("*", posexplode("codes").alias("table", "code")).select(
        "vec_id",
        "embedding",
        "copies",
        "core",
        struct("space", "table", "code").alias("cell"),
        F.slice("codes", 1, col("table")).alias("earlier"),
    )


def _tiles(cells: DataFrame, search: SearchConfig) -> DataFrame:
    """Replicate each point for every block pair (``low``, ``high``) in its cell that includes it.

    A block holds points from a single core or from no core. Blocks of the same core are never
    paired.
    """

    def make_block_id(core: Column, index: Column) -> Column:
        return index * (_MAX_CORES + 1) + core

    sizes = cells.groupBy("cell", "core").count()
    entry = struct("core", ceil(col("count") / search.block_size))
    block_counts = aggregate_by_key(
        sizes, "cell", map_from_entries(collect_list(entry)).alias("blocks")
    )
    own_block = make_block_id(
        col("core"), pmod(xxhash64("vec_id"), col("blocks")[col("core")])
    )
    other_block = make_block_id(col("other_core"), col("number"))
    return (
        cells.join(block_counts, "cell")
        .select(
            "*",
            own_block.alias("block"),
            explode("blocks").alias("other_core", "other_blocks"),
        )
        .filter("core = 0 OR core != other_core")
        .withColumn("number", explode(sequence(lit(0), col("other_blocks") - 1)))
        .withColumns(
            {"low": least("block", other_block), "high": greatest("block", other_block)}
        )
        .select(
            "cell", "low", "high", "block", "vec_id", "embedding", "copies", "earlier"
        )
    )


def _link_tile(tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Compare a tile's two blocks and return each linked vector's link count and local root id."""
    tile = tile.sort_by("vec_id")
    ids, copies, block = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block")
    )
    unit_vectors = _l2_normalize(tile["embedding"])
    earlier_codes = pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1)
    queries, others = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, collisions in _count_collisions(unit_vectors, queries, others, search):
        is_candidate = collisions >= search.min_collisions
        is_candidate &= (rows[:, None] < others) | (block[rows, None] != block[others])
        has_candidate = is_candidate.any(axis=0)
        columns = others[has_candidate]
        is_candidate = is_candidate[:, has_candidate]
        # Count each pair only in the first hash table where it shares a cell.
        for codes in earlier_codes.T:
            is_candidate &= codes[rows, None] != codes[columns]
        is_linked = is_candidate & (
            unit_vectors[rows] @ unit_vectors[columns].T >= search.threshold
        )
        link_counts[rows] += is_linked @ copies[columns]
        link_counts[columns] += copies[rows] @ is_linked
        left, right = np.nonzero(is_linked)
        _union_components(roots, rows[left], columns[right])
    return pa.table({"vec_id": ids, "links": link_counts, "leader": ids[roots]}).filter(
        link_counts > 0
    )


def _count_collisions(
    unit_vectors: np.ndarray,
    queries: np.ndarray,
    others: np.ndarray,
    search: SearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices with their collision counts against ``others``.

    On a sorted projection, a window is a range of ranks. Unsigned subtraction wraps around, which
    reduces the range check to a single comparison.
    """
    projections = (
        unit_vectors
        @ _generate_random_projections(
            search.seed, unit_vectors.shape[1], search.projections
        )
    ).T
    rank_type = np.min_scalar_type(len(others))
    windows = []
    for proj in projections:
        order = np.argsort(proj[others])
        lower = np.searchsorted(proj[others[order]], proj[queries] - search.half_window)
        upper = np.searchsorted(
            proj[others[order]], proj[queries] + search.half_window, "right"
        )
        windows.append(
            [x.astype(rank_type) for x in (np.argsort(order), lower, upper - lower)]
        )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        counts = np.zeros(
            (len(queries[batch]), len(others)), np.min_scalar_type(len(projections))
        )
        for ranks, lower, width in windows:
            counts += (ranks - lower[batch, None] < width[batch, None]).view(np.uint8)
        yield queries[batch], counts


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place, so each row points to the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    # Scale first to avoid overflow or underflow when squaring very large or small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _generate_random_projections(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))
