"""Exact deduplication using skew-resistant aggregation and only built-in Spark functions.

Duplicates are aggregated in three stages: within each task, by digest and salt, and by digest.
Every stage also groups by the full text, so a hash collision never merges different texts.
Texts with a unique digest cannot be duplicates and skip these stages.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    row_number,
    sha2,
    spark_partition_id,
    unhex,
    when,
)

from finishline.llm.frames import (
    adaptive_join,
    salted_join,
    materialize,
    row_struct,
    drop_duplicate_rows,
)
from finishline.operators.joins import with_group_aggregates
from finishline.runtime import require_columns

# For a text present in each of a million tasks, both merge stages see about 1,000 rows per key.
NUM_SALTS = 1024


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    text's ``digest``. Any digest function yields the same groups; a weak one is only slower.

    Null text is treated as an empty string, and texts are compared in full regardless of length.
    Null IDs sort lowest. Duplicate rows all count toward the group size, and exactly one row per
    group is kept. Empty input produces an empty result. Other columns are not read.
    """
    require_columns(docs, ["doc_id", "text"], "Exact deduplication")
    texts = docs.select("doc_id", _text_or_empty())
    digest_columns = {"digest": digest(col("text"))}
    digests = materialize(texts.withColumns(digest_columns).drop("text"), "digests")

    duplicate_digests = with_group_aggregates(
        digests,
        ["digest"],
        "doc_id",
        [count("*").alias("rows")],
        refine=lambda counts: counts.filter(col("rows") > 1),
    )
    candidate_ids = materialize(duplicate_digests.select("doc_id"), "suspects")
    candidates = adaptive_join(
        texts, candidate_ids, ["doc_id"], "left_semi"
    ).withColumns(digest_columns)
    groups = materialize(_aggregate_by_text(candidates).drop("text"), "groups")

    keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(col("keep_id"))
    dedup_window = Window.partitionBy("digest", "doc_id", "variant").orderBy("doc_id")
    is_kept = col("doc_id").eqNullSafe(keep_id) & (row_number().over(dedup_window) == 1)
    return _assign_groups(digests, candidates, groups).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        is_kept.alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, preserving all input columns."""
    duplicates = exact_duplicates(docs).filter(col("group_size") > 1)
    duplicates = duplicates.withColumn(
        "is_keeper", col("doc_id").eqNullSafe(col("keep_id"))
    )
    keyed_rows = docs.select(
        row_struct(), "doc_id", sha256(_text_or_empty()).alias("digest")
    )
    return drop_duplicate_rows(keyed_rows, duplicates, ["doc_id", "digest"])


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def _aggregate_by_text(texts: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its ``keep_id`` and ``group_size``.

    The first aggregation's map-side combine is the task-local stage. All rows in a task share a
    salt, so each task shuffles one row per distinct text. The final stage receives at most one
    row per salt for each text. The max and count results are independent of salt assignment.
    """
    salted = texts.withColumn("salt", spark_partition_id() % NUM_SALTS)
    partial_aggregates = salted.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return partial_aggregates.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _assign_groups(
    digests: DataFrame, candidates: DataFrame, groups: DataFrame
) -> DataFrame:
    """Join each row to its group on digest, adding text to the join key where digests collide."""
    collisions = (
        groups.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    if collisions.isEmpty():
        members = adaptive_join(digests, groups, ["digest"], "left", spread_by="doc_id")
        return members.withColumn("variant", lit(""))
    collisions = materialize(collisions, "collisions")
    non_colliding = adaptive_join(
        digests, collisions, ["digest"], "left_anti", spread_by="doc_id"
    )
    colliding = adaptive_join(
        candidates, collisions, ["digest"], "left_semi", spread_by="doc_id"
    )
    by_text = salted_join(
        colliding, _aggregate_by_text(colliding), ["digest", "text"], "doc_id"
    )
    by_digest = _assign_groups(
        non_colliding,
        candidates,
        adaptive_join(groups, collisions, ["digest"], "left_anti"),
    )
    return by_digest.unionByName(by_text.withColumnRenamed("text", "variant"))
