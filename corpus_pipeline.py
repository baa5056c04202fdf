"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the session, the previous stage's output and the data directory, and its result
is written to a table. All stages except the last preserve the input columns. See each stage's
operator for how it handles nulls, empty or very long texts, duplicate rows, empty tables and
extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from finishline.llm import jobs
from finishline.llm.line_dedup import drop_repeated_lines
from finishline.llm.near_dedup import drop_near_duplicates
from finishline.llm.toxicity import drop_toxic, train_toxicity_model
from finishline.sources.folders import resolve_output_folder
from finishline.sources.tables import read_table, write_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents scoring 0.5 or higher."""
    docs = jobs.prepare_text_scan(docs)
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line spans, drop documents emptied as a result and update ``n_chars``."""
    deduped_df = drop_repeated_lines(jobs.prepare_text_scan(docs))
    recounted_df = deduped_df.withColumn("n_chars", length("text").cast("long"))
    return recounted_df if "n_chars" in docs.columns else deduped_df


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(jobs.prepare_text_scan(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero to two copies of each."""
    return jobs.plan_default_mix(docs).apply(docs, jobs.MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids`` and sequence position."""
    return jobs.pack_with_defaults(jobs.prepare_text_scan(docs), "ids")


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, each reading the previous stage's output."""
    output_dir = resolve_output_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
