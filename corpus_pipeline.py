"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the document schema. See each operator for how it handles edge-case rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, xxhash64

from tillworks.llm import jobs
from tillworks.llm.exact_copies import drop_exact_duplicates
from tillworks.llm.jaccard import drop_near_duplicates
from tillworks.llm.mixing import apply_mixture
from tillworks.llm.toxicity import drop_toxic
from tillworks.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels in ``sf_dir``."""
    return drop_toxic(docs, jobs.learn_toxic_lexicon(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target size."""
    return apply_mixture(docs, jobs.build_mixture_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the mixture into sequence pieces. Copies are numbered so they shuffle independently."""
    copy_num = row_number().over(
        Window.partitionBy("doc_id", xxhash64("text")).orderBy("source")
    )
    numbered_df = docs.select("doc_id", "source", "text", (copy_num - 1).alias("copy"))
    return jobs.build_packed_pieces(numbered_df, keys=("doc_id", "copy"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
