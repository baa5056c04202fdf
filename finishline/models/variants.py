"""Fit many logistic regression variants in shared passes over the same data.

MLlib scans the data about twenty-five times per model and does not support warm starts. Here
each pass updates all variants at once, and Newton's method needs about eight passes in total.
Executors return only a few hundred sums per variant on each pass.
"""

import warnings
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from finishline.errors import ConvergenceWarning
from finishline.models import newton
from finishline.models.logistic import LogisticModel, Penalty
from finishline.models.training_set import TrainingSet
from finishline.runtime import cached

# Passes are cheap per row, so Python worker overhead dominates in smaller tasks.
_ROWS_PER_TASK = 250_000


class Variant(NamedTuple):
    """Configuration for one fit on the training rows.

    Attributes:
        weight: the sample weight column. A weight of 0 excludes a row, and an integer weight
            counts as that many copies. Both classes must have a non-zero total weight.
        without: the features excluded from this variant.
    """

    weight: str = "class_weight"
    penalty: Penalty = Penalty()
    without: tuple[str, ...] = ()


def fit_variants(
    data: TrainingSet,
    variants: Iterable[Variant],
    initial_model: LogisticModel | None = None,
) -> dict[Variant, LogisticModel]:
    """Fit each variant. Warm-starting from a similar ``initial_model`` saves most of the passes."""
    data.require_both_classes()
    start = (
        np.array(initial_model.point(data.features))
        if initial_model
        else np.zeros(1 + len(data.features))
    )
    searches = dict.fromkeys(variants, newton.Search(start, start))
    weight_cols = sorted({variant.weight for variant in searches})

    with cached(_pack_train_rows(data, weight_cols)) as blocks_df:
        for _ in range(newton.MAX_STEPS):
            active = {
                variant: search
                for variant, search in searches.items()
                if not search.done
            }
            if not active:
                break
            for (variant, search), sums in zip(
                active.items(), _aggregate_sums(blocks_df, weight_cols, active)
            ):
                feature_mask = [name not in variant.without for name in data.features]
                searches[variant] = newton.newton_step(
                    search, sums, *variant.penalty, feature_mask
                )

    if unconverged := [
        variant for variant, search in searches.items() if not search.done
    ]:
        message = f"{unconverged} did not converge in {newton.MAX_STEPS} steps"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
    return {
        variant: LogisticModel.at(search.outcome().tolist(), data)
        for variant, search in searches.items()
    }


def refit(
    data: TrainingSet, initial_model: LogisticModel, penalty: Penalty = Penalty()
) -> LogisticModel:
    """Fit all training rows, warm-starting from a model of similar data. Takes about three passes."""
    variant = Variant(penalty=penalty)
    return fit_variants(data, [variant], initial_model)[variant]


def _pack_train_rows(data: TrainingSet, weight_cols: list[str]) -> DataFrame:
    """Pack training rows into blocks, as row-wise transfer to Python costs more than a Newton step."""
    cols = [lit(1), *data.standardised(), *map(F.col, (data.label, *weight_cols))]
    example_col = array(*(col.cast("double") for col in cols)).alias("example")
    num_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * (
        1 + data.train_counts.total // (num_cores * _ROWS_PER_TASK)
    )
    examples_df = data.train.select(example_col).coalesce(num_partitions)
    return examples_df.mapInArrow(
        newton.pack_examples, "shape array<long>, block binary"
    )


def _aggregate_sums(
    blocks_df: DataFrame,
    weight_cols: list[str],
    searches: Mapping[Variant, newton.Search],
) -> np.ndarray:
    """Aggregate the packed examples in a single pass, returning one row of sums per search."""
    trials = [
        (weight_cols.index(variant.weight), search.point)
        for variant, search in searches.items()
    ]
    sum_partition = partial(newton.variant_sums, trials=trials)
    partial_sums_df = blocks_df.mapInArrow(sum_partition, "slot long, value double")
    totals = (
        partial_sums_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    )
    return totals.sort_by("slot")["value"].to_numpy().reshape(len(trials), -1)
