"""Maintain the current enrolments table by upserting the change feed into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from finishline import learners
from finishline.operators.keyed import (
    get_top_n_per_key,
    get_latest_per_key,
    filter_not_null,
)
from finishline.sources.folders import join_path, resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY, LEARNER_UPDATES
from finishline.sources.tables import read_table
from finishline.sources.versioned import KEY_BUCKETS, UpsertTable

# An enrolment's latest update is the one that sorts last by these columns, regardless of arrival.
UPDATE_ORDER = ("changed_at", "update_id")

_STORED_SCHEMA = StructType(
    [
        *(LEARNER_UPDATES[name] for name in ENROLMENT_KEY),
        StructField("merge_result", StringType()),
        *(
            field
            for field in LEARNER_UPDATES
            if field.name not in (*ENROLMENT_KEY, "received_at")
        ),
    ]
)


def merge_record_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Merge the change feed into the enrolments table, keeping one current row per enrolment.

    The first run initialises the table from the learner records. An enrolment's latest update
    replaces its entire row regardless of arrival order, so the job is idempotent.
    """
    records = learners.read_records(spark, data_dir)
    table = open_enrolments_table(
        records, resolve_output_folder(spark, output_dir), buckets
    )
    updates = read_table(spark, data_dir, "learner_updates")
    merge_updates(table, updates, version=table.latest_version() + 1)
    return table.read()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per enrolment, ignoring rows with a null key or ``changed_at``."""
    valid_updates = filter_not_null(updates, [*ENROLMENT_KEY, "changed_at"]).drop(
        "received_at"
    )
    return get_latest_per_key(valid_updates, ENROLMENT_KEY, UPDATE_ORDER)


def open_enrolments_table(
    records: DataFrame, folder: str, buckets: int = KEY_BUCKETS
) -> UpsertTable:
    """Open the table in ``folder``. If new, write each enrolment's latest record as version 0."""
    path = join_path(folder, "enrolments")
    table = UpsertTable(
        records.sparkSession, path, _STORED_SCHEMA, ENROLMENT_KEY, buckets
    )
    if table.latest_version() is None:
        latest_records = get_top_n_per_key(
            filter_not_null(records, ENROLMENT_KEY), ENROLMENT_KEY, [desc("row_id")], 1
        )
        null_order_cols = {
            name: lit(None).cast(_STORED_SCHEMA[name].dataType) for name in UPDATE_ORDER
        }
        table.upsert(
            latest_records.withColumns(
                {"merge_result": lit("unchanged"), **null_order_cols}
            ),
            0,
        )
    return table


def merge_updates(table: UpsertTable, updates: DataFrame, version: int) -> None:
    """Upsert the updates that are newer than the existing row as ``version`` of the table.

    Only changed rows are written. Reads are pruned to the affected buckets and to the key, ordering
    and merge result columns. The merge is idempotent, and its result does not depend on how the
    feed is batched.
    """
    latest_updates = get_latest_updates(updates)
    existing = table.read(as_of=version - 1, matching=latest_updates).select(
        *ENROLMENT_KEY,
        struct(*UPDATE_ORDER).alias("stored_order"),
        (col("merge_result") != "inserted").alias("has_record"),
    )
    # Null fields sort first, so any update supersedes a row that was never updated.
    is_newer = col("stored_order").isNull() | (
        struct(*UPDATE_ORDER) > col("stored_order")
    )
    merge_result = when(col("has_record"), "updated").otherwise("inserted")
    changes = latest_updates.join(existing, list(ENROLMENT_KEY), "left").filter(
        is_newer
    )
    table.upsert(changes.withColumn("merge_result", merge_result), version)
