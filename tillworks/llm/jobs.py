"""Job entry points that run each corpus operator on a data directory with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from tillworks.llm.embeddings import find_near_duplicate_vectors
from tillworks.llm.exact_copies import find_exact_duplicates
from tillworks.llm.jaccard import find_near_duplicate_clusters
from tillworks.llm.language import identify_language, train_network
from tillworks.llm.lexicon import Lexicon, learn_lexicon
from tillworks.llm.lines import drop_repeated_runs
from tillworks.llm.mixing import plan_mixture, cyclic_weights
from tillworks.llm.packing import pack_documents
from tillworks.llm.sharding import write_shards
from tillworks.llm.surrogates import replace_personal_data
from tillworks.llm.toxicity import THRESHOLD, score_toxicity
from tillworks.sources.workspace import new_workspace_path

SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE_SCALE = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOD_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048

SHARD_BYTES = 16 * 2**20

# Anyone with the key can brute-force the original values, so set your own for real data.
SURROGATE_KEY_CONF = "spark.tillworks.surrogateSecret"
_TRIAL_KEY = "for trial runs only"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def learn_toxic_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn a lexicon from 80% of the labels, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~_is_toxicity_holdout()))


def build_mixture_plan(docs: DataFrame) -> DataFrame:
    return plan_mixture(docs, cyclic_weights(SOURCE_WEIGHTS), MIXTURE_SCALE, MAX_COPIES)


def build_packed_pieces(
    docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Pack documents with the tokenizer in ``TOKENIZER_DIR`` and checksum each piece's ids."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(
        docs, tokenizer_path, EOD_TOKEN_ID, SEQUENCE_LENGTH, keys=keys
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, data_dir)
    return score_toxicity(docs, learn_toxic_lexicon(docs, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("matches").alias("n_matches"),
    )


def run_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the weighted source mixture."""
    plan = build_mixture_plan(read_table(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def run_vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label that have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def run_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with keyed surrogate values."""
    secret_key = spark.conf.get(SURROGATE_KEY_CONF, _TRIAL_KEY).encode()
    return replace_personal_data(read_table(spark, data_dir), secret_key).select(
        "doc_id",
        "text",
        size("replacements").alias("n_replaced"),
        array_join(array_sort(array_distinct("replacements.kind")), ",").alias("kinds"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_clusters(read_table(spark, data_dir))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    docs = read_table(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    predictions = identify_language(docs, train_network(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into fixed-length sequences that each match the corpus's source mix."""
    return build_packed_pieces(read_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text and list each shard's contents."""
    docs = read_table(spark, data_dir)
    sharded_docs, shards = write_shards(
        docs, new_workspace_path(spark, "shards"), SHARD_BYTES
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")
    doc_stats = sharded_docs.select(
        "doc_id", "shard_id", n_bytes, crc32("text").alias("text_crc32")
    )
    shards = shards.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    return doc_stats.join(shards, "shard_id").select(
        *doc_stats.columns, *shards.columns[1:]
    )


def run_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("row")


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of at least three lines or fifty words, keeping the first occurrence."""
    n_lines = aggregate(
        "removed_runs", lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
    )
    return drop_repeated_runs(read_table(spark, data_dir)).select(
        "doc_id",
        "text",
        size("removed_runs").alias("removed_runs"),
        n_lines.alias("removed_lines"),
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(5) == 0
