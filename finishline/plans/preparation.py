"""Jobs that transform the raw export into tables for analysis and training."""

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from finishline import learners
from finishline.errors import UnexpectedHeaderError
from finishline.learners import LEAKAGE_COLUMNS, FEATURES, LABEL, SPLIT
from finishline.models.training_set import as_vector, prepare_training_set
from finishline.operators.csv_union import Headers
from finishline.runtime import rebalance_scan
from finishline.sources.csv_export import (
    read_export_lines,
    is_unexpected_header,
    read_by_header,
    read_lines,
    typed_records,
)
from finishline.sources.tables import write_table

log = logging.getLogger(__name__)


def csv_ingest(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    by_header: bool = False,
    strict_header: bool = False,
    file_name: Column | None = None,
) -> DataFrame:
    """Load the CSV files under ``csv_path`` into the typed table ``ingested_records``.

    Every line except blanks and headers becomes a row. A wrong field count sets ``malformed`` and
    unparseable values become null, so one bad line never fails the load. ``by_header`` matches
    columns by name instead of position, for files that do not follow the export layout.
    ``strict_header`` checks for such files first and raises rather than misaligning their columns.
    """
    if by_header:
        records = read_by_header(spark, csv_path)
    else:
        lines = read_lines(spark.read, csv_path, file_name)
        if strict_header and (
            bad_header := lines.filter(is_unexpected_header(col("line_text"))).first()
        ):
            raise UnexpectedHeaderError(
                f"{bad_header.file_name} has the header {bad_header.line_text}"
            )
        records = typed_records(rebalance_scan(lines))
    return write_table(records, output_dir, "ingested_records")


def csv_header_load(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load arbitrary CSV files by header into the table ``loaded_records``, and profile it.

    Reads CSV files or a folder's ``export_lines`` table. Columns are matched by exact name in any
    order, are null where a file lacks them, and get the narrowest type that fits all files. Returns
    counts and min/max of the written values, per file and column.
    """
    lines = read_export_lines(spark, csv_path)
    headers = Headers.of(lines)
    stored = write_table(
        headers.typed_records(rebalance_scan(lines)), output_dir, "loaded_records"
    )
    log.info(
        "loaded %d records with the schema\n%s",
        stored.count(),
        stored.schema.treeString(),
    )
    return headers.describe(stored)


def clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop unlabelled and invalid records, impute missing values and write the result.

    A valid record has a label and non-negative day and event counts. Missing counts, the video
    sentinel value and non-numeric grades become 0. All other values are unchanged.
    """
    return write_table(
        learners.read_cleaned(spark, data_dir), output_dir, "clean_records"
    )


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the twelve engagement features for every cleaned record.

    Six are raw metrics. The others are the days from first to last activity, videos and events per
    active day, the log-transformed event count, and flags for forum use and gender.
    """
    features = learners.read_features(spark, data_dir).select(
        *learners.FEATURE_TABLE_COLUMNS
    )
    return write_table(features, output_dir, "features")


def training_set_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weighted training and test sets, standardised with training set statistics only.

    The output is partitioned into ``side=train`` and ``side=test``, with each row's features in
    one MLlib vector. The returned DataFrame expands the written vectors into ``z_`` columns.
    """
    metadata_cols = ["row_id", "side", LABEL, "class_weight"]
    data = prepare_training_set(
        SPLIT(learners.read_features(spark, data_dir)), LABEL, FEATURES, LEAKAGE_COLUMNS
    )
    vectors = data.rows.select(*metadata_cols, as_vector(data.standardised()))
    stored = write_table(vectors, output_dir, "training_set", partition_by=["side"])
    z_scores = stored.select(
        *metadata_cols, vector_to_array(col("features")).alias("z")
    )
    return z_scores.selectExpr(
        *metadata_cols,
        *(f"z[{index}] AS z_{name}" for index, name in enumerate(FEATURES)),
    )
