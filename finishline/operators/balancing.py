"""Class imbalance handling: class weights, downsampling and oversampling."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from finishline.errors import FinishlineError
from finishline.functions.draws import DEFAULT_SEED, seeded_hash
from finishline.operators.outcomes import class_counts
from finishline.operators.splitting import mark_exact_sample

_COPIES_PER_BLOCK = 1000


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for label 0 (dropout), label 1 (completed) and all other labels."""

    dropout: int
    completed: int
    other: int = 0

    @classmethod
    def of(cls, rows: DataFrame, label: str) -> "ClassCounts":
        dropout, completed, total = _count_rows_by_class(rows, label).first()
        return cls(dropout, completed, total - dropout - completed)

    @property
    def total(self) -> int:
        return self.dropout + self.completed + self.other

    @property
    def has_both(self) -> bool:
        return self.dropout > 0 and self.completed > 0

    @property
    def weights(self) -> tuple[Column, Column]:
        """The dropout and completed class weights as constants, or null for an absent class."""
        total = lit(self.total)
        return _balanced_class_weight(total, lit(self.dropout)), _balanced_class_weight(
            total, lit(self.completed)
        )

    def weight(self, label: str) -> Column:
        """Return each row's class weight. Any label other than 1 gets the dropout weight."""
        dropout_weight, completed_weight = self.weights
        return when(col(label) == 1, completed_weight).otherwise(dropout_weight)

    def copies(self, label: str) -> Column:
        """Return each row's oversampling factor. Only completed rows are replicated."""
        replication_factor = max(1, self.dropout // max(1, self.completed))
        return when(col(label) == 1, replication_factor).otherwise(1)


def class_weight_table(rows: DataFrame, label: str) -> DataFrame:
    """Return the row count and class weight (null if absent) for labels 0 and 1."""
    counts_df = _count_rows_by_class(rows, label)
    exploded_counts = posexplode(array("dropout", "completed")).alias(label, "n_rows")
    return counts_df.select(exploded_counts, "n_total").withColumn(
        "class_weight", _balanced_class_weight(col("n_total"), col("n_rows"))
    )


def with_class_weights(rows: DataFrame, label: str, strict: bool = False) -> DataFrame:
    """Add a ``class_weight`` column, inlining both weights as constants to avoid a join.

    Labels other than 0 and 1 raise an error if ``strict``, and otherwise get the dropout weight.
    """
    counts = ClassCounts.of(rows, label)
    if strict and counts.other:
        raise FinishlineError(
            f"{counts.other} row(s) have a {label} other than 0 and 1"
        )
    return rows.withColumn("class_weight", counts.weight(label))


def mark_downsample(
    rows: DataFrame, label: str, key: str, counts: ClassCounts, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag all completions and an equal number of dropouts as ``drawn``. ``key`` must be unique."""
    return mark_exact_sample(
        rows,
        [label],
        seeded_hash(col(key), "downsample", seed),
        quota=lambda class_size: least(class_size, lit(counts.completed)),
    )


def downsample(
    rows: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all completions and an equally sized uniform sample of the dropouts."""
    marked_df = mark_downsample(rows, label, key, ClassCounts.of(rows, label), seed)
    return marked_df.filter("drawn").drop("drawn")


def oversample(rows: DataFrame, label: str) -> DataFrame:
    """Replicate completions until the classes roughly balance, numbering copies in ``copy_no``.

    Under extreme imbalance, a few completions can need billions of copies each. The copies are
    then generated in blocks spread across partitions, so no single task produces them all.
    """
    counts = ClassCounts.of(rows, label)
    one, num_copies = lit(1), counts.copies(label)
    if counts.dropout <= _COPIES_PER_BLOCK * counts.completed:
        return rows.withColumn("copy_no", explode(sequence(one, num_copies)))

    is_minority = col(label).eqNullSafe(1)
    block_start = col("copy_no")
    replicated_df = (
        rows.filter(is_minority)
        .withColumn(
            "copy_no", explode(sequence(one, num_copies, lit(_COPIES_PER_BLOCK)))
        )
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "copy_no",
            explode(
                sequence(
                    block_start,
                    least(block_start + (_COPIES_PER_BLOCK - 1), num_copies),
                )
            ),
        )
    )
    return replicated_df.unionByName(
        rows.filter(~is_minority).withColumn("copy_no", one)
    )


def _count_rows_by_class(rows: DataFrame, label: str) -> DataFrame:
    return rows.agg(*class_counts(label), count("*").alias("n_total"))


def _balanced_class_weight(total: Column, class_count: Column) -> Column:
    """Return the per-row weight that makes a class sum to half the total row count."""
    return try_divide(total, 2.0 * class_count)
