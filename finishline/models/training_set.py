"""Model-ready data: filtered, weighted and split, with scaling fitted on the training split."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, when

from finishline.errors import LeakageError, MissingClassError
from finishline.functions.numbers import HUGE, SHRINK
from finishline.functions.scores import is_binary
from finishline.functions.sql_text import double_literal, quote_identifier
from finishline.operators.balancing import ClassCounts
from finishline.operators.features import all_finite
from finishline.operators.splitting import TEST, TRAIN
from finishline.runtime import cached, require_columns

# Declaring the number of classes saves MLlib a pass over the data to infer it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Scale(NamedTuple):
    """A feature's mean and sample standard deviation. Either is None if too few rows exist."""

    mean: float | None
    std: float | None

    @property
    def unit(self) -> float:
        """Scale factor that keeps the feature's sum of squares from overflowing."""
        return SHRINK if self.std and self.std >= HUGE else 1.0

    def standardise(self, name: str) -> Column:
        """Return the z-score of the named column, or 0 for a constant feature."""
        if not self.std:
            return lit(0.0)
        mean, std = map(double_literal, self)
        return F.expr(f"({quote_identifier(name)} - {mean}) / {std}")


@dataclass(frozen=True)
class TrainingSet:
    """Rows labelled 0 or 1 whose features are all finite.

    Attributes:
        rows: the input columns, with unscaled features, plus ``class_weight``.
        scaling: each feature's scale, computed on the training rows, in model order.
        weighed_counts: the class counts used to compute the class weights.
    """

    rows: DataFrame
    label: str
    scaling: Mapping[str, Scale]
    weighed_counts: ClassCounts
    train_counts: ClassCounts
    test_counts: ClassCounts

    @property
    def features(self) -> list[str]:
        return list(self.scaling)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("side") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("side") == TEST)

    def standardised(self) -> list[Column]:
        """Return each feature's z-score, aliased to the feature name."""
        return [
            scale.standardise(name).alias(name) for name, scale in self.scaling.items()
        ]

    def mllib_examples(
        self, cols: Sequence[Column | str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return training rows as ``label``, ``class_weight`` and ``features`` (from ``cols``)."""
        self.require_both_classes()
        label = (
            col(self.label)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        return self.train.select(*keep, label, "class_weight", as_vector(cols))

    def require_both_classes(self) -> None:
        counts = self.train_counts
        if not counts.has_both:
            raise MissingClassError(
                f"training needs both classes of {self.label}, but the usable train rows hold "
                f"{counts.dropout} labelled 0 and {counts.completed} labelled 1"
            )


def as_vector(cols: Sequence[Column | str]) -> Column:
    """Assemble ``cols`` into an MLlib vector named ``features``, with its size in the metadata."""
    vector = array_to_vector(array(*cols).cast("array<double>"))
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": len(cols)}})


def prepare_training_set(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    barred: Sequence[str],
    weights_from: Literal["all", "train"] = "all",
) -> TrainingSet:
    """Compute class counts and scaling in one pass. ``rows`` must already have a ``side`` column.

    By default, class weights are computed from all input rows, including held-out and dropped
    ones. The label and the ``barred`` columns are rejected as features to prevent label leakage.
    """
    forbidden_cols = {name.lower() for name in (label, *barred)}
    if leaky_features := [name for name in features if name.lower() in forbidden_cols]:
        raise LeakageError(
            f"{', '.join(leaky_features)} would give away the label as a feature"
        )
    require_columns(rows, ["side", label, *features], "training")

    is_valid = is_binary(label) & all_finite(features)
    masked_df = rows.withColumn("side", when(is_valid, col("side")))
    is_train = col("side") == TRAIN
    is_test = col("side") == TEST

    def count_classes(condition: Column) -> Column:
        per_class = (
            count_if(condition & (col(label) == outcome)) for outcome in (0, 1)
        )
        return array(count_if(condition), *per_class)

    # Nulling features outside the training split, instead of grouping by split, halves per-row cost.
    train_features = {
        name: when(is_train, col(quote_identifier(name))) for name in features
    }
    scales_sql = ", ".join(_scale_sql(quote_identifier(name)) for name in features)
    summary_df = masked_df.withColumns(train_features).agg(
        F.expr(f"array({scales_sql}) AS scales"),
        *map(count_classes, (lit(True), is_train, is_test)),
    )
    scales, *counts = summary_df.first()
    all_counts, train_counts, test_counts = (
        ClassCounts(dropout, completed, num_rows - dropout - completed)
        for num_rows, dropout, completed in counts
    )

    weighting_counts = all_counts if weights_from == "all" else train_counts
    train_df = rows.filter(is_valid & (col("side") == TRAIN))
    return TrainingSet(
        rows=rows.filter(is_valid).withColumn(
            "class_weight", weighting_counts.weight(label)
        ),
        label=label,
        scaling={
            name: _ensure_finite_scale(scale, train_df, name)
            for name, scale in zip(features, scales)
        },
        weighed_counts=weighting_counts,
        train_counts=train_counts,
        test_counts=test_counts,
    )


@contextmanager
def prepared(
    rows: DataFrame,
    label: str,
    features: Sequence[str],
    barred: Sequence[str],
    keep: Sequence[str] = (),
) -> Iterator[TrainingSet]:
    """Run :func:`prepare_training_set`, caching the model and ``keep`` columns for reuse in a fit."""
    require_columns(rows, ["side", label, *features, *keep], "training")
    with cached(rows.select(*keep, "side", label, *features)) as cached_df:
        yield prepare_training_set(cached_df, label, features, barred)


def _scale_sql(expr: str) -> str:
    """Build SQL for the mean and standard deviation (exactly 0 if constant) of ``expr``."""
    std_sql = f"if(min({expr}) < max({expr}), stddev_samp({expr}), if(count(*) > 1, 0D, NULL))"
    return f"struct(avg({expr}), {std_sql})"


def _ensure_finite_scale(
    stats: Sequence[float | None], train_df: DataFrame, name: str
) -> Scale:
    """Return ``stats`` as a scale, recomputing them on scaled-down values if they overflowed."""
    if all(value is None or math.isfinite(value) for value in stats):
        return Scale(*stats)
    (scaled_stats,) = train_df.selectExpr(
        _scale_sql(f"{quote_identifier(name)} * {double_literal(SHRINK)}")
    ).first()
    return Scale(*(value / SHRINK for value in scaled_stats))
