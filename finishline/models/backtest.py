"""Walk-forward backtesting of the logistic model. All quarters are fitted in shared data passes."""

from collections import Counter
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, year

from finishline.functions.scores import HEADLINE_METRICS
from finishline.models.per_group import predict_per_group
from finishline.models.training_set import TrainingSet
from finishline.models.variants import Variant, fit_variants
from finishline.operators.balancing import ClassCounts
from finishline.operators.evaluation import compute_classification_metrics
from finishline.runtime import materialise, create_small_dataframe

_SIZES_SCHEMA = (
    "quarter int, quarter_start date, n_train long, n_test long, n_completed long"
)


def quarterly_backtest(
    data: TrainingSet, key: str, start_col: str, end_col: str, min_per_class: int = 10
) -> DataFrame:
    """Evaluate the rows that start in each quarter with a model trained on all earlier rows.

    A row is used for training if both ``start_col`` and ``end_col`` (when not null) precede the
    quarter. Class weights are computed per training window, and metrics are null if either class
    has fewer than ``min_per_class`` training rows. Only the training split of ``data`` is used.

    The penalty scales each coefficient by its feature's standard deviation in the training window,
    so the scaling shared by all quarters neither affects predictions nor leaks future data.
    """
    start_quarter = _quarter_index(start_col)
    df = data.train.withColumns(
        {
            "quarter": start_quarter,
            "ended": greatest(start_quarter, _quarter_index(end_col)),
        }
    )
    events_df = df.unpivot(data.label, ["quarter", "ended"], "event", "number")
    # Safe to collect: at most four rows per calendar quarter.
    count_rows = events_df.groupBy("event", "number", data.label).count().collect()
    counts = Counter({tuple(group_key): count for *group_key, count in count_rows})

    def sum_class_counts(event: str, quarters: range) -> ClassCounts:
        return ClassCounts(
            *(sum(counts[event, q, label] for q in quarters) for label in (0, 1))
        )

    quarters = sorted({quarter for event, quarter, _ in counts if event == "quarter"})
    sizes, weights = [], {}
    for quarter in quarters:
        train_counts = sum_class_counts("ended", range(quarters[0], quarter))
        test_counts = sum_class_counts("quarter", range(quarter, quarter + 1))
        first_day = date(quarter // 4, quarter % 4 * 3 + 1, 1)
        sizes.append(
            (
                quarter,
                first_day,
                train_counts.total,
                test_counts.total,
                test_counts.completed,
            )
        )
        if min(train_counts.dropout, train_counts.completed) >= min_per_class:
            in_train_window = col("ended") < quarter
            weights[quarter] = when(
                in_train_window, train_counts.weight(data.label)
            ).otherwise(0.0)

    report_df = create_small_dataframe(df.sparkSession, sizes, _SIZES_SCHEMA)
    if weights:
        report_df = report_df.join(
            _evaluate_quarters(replace(data, rows=df), key, weights), "quarter", "left"
        )
    else:
        report_df = report_df.withColumns(
            dict.fromkeys(HEADLINE_METRICS, lit(None).cast("double"))
        )
    return report_df.drop("quarter")


def _evaluate_quarters(
    data: TrainingSet, key: str, weights: dict[int, Column]
) -> DataFrame:
    variants = {quarter: Variant(f"weight_{quarter}") for quarter in weights}
    weight_cols = {
        variants[quarter].weight: weight for quarter, weight in weights.items()
    }
    models = fit_variants(
        replace(data, rows=data.rows.withColumns(weight_cols)), variants.values()
    )
    coefficients = [
        (quarter, models[variant].point(data.features))
        for quarter, variant in variants.items()
    ]
    coefficients_df = create_small_dataframe(
        data.rows.sparkSession, coefficients, "quarter int, coefficients array<double>"
    )
    scored_df = predict_per_group(
        data.rows, coefficients_df, "quarter", key, models[variants[max(variants)]]
    )
    scored_df = scored_df.filter("has_own_model").withColumnRenamed(
        "probability", "score"
    )
    metrics_df = compute_classification_metrics(scored_df, data.label, ["quarter"])
    return materialise(metrics_df.select("quarter", *HEADLINE_METRICS))


def _quarter_index(date_col: str) -> Column:
    return year(date_col) * 4 + F.quarter(date_col) - 1
