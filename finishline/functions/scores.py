"""Logistic scoring, label prediction and confusion matrix metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, expr, floor, try_divide, when

from finishline.functions.numbers import ratio_or_zero
from finishline.functions.sql_text import double_literal, quote_identifier

DECISION_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
HEADLINE_METRICS = ("accuracy", "weighted_f1", "roc_auc")


def is_binary(label_col: str) -> Column:
    """Check whether the label is 0 or 1; the export contains a few other values."""
    return col(label_col).isin(0, 1)


def sigmoid(margin: Column) -> Column:
    """Map a margin to [0, 1] with the logistic function. Returns 0 if the exponential overflows."""
    return 1.0 / (1.0 + exp(-margin))


def linear_margin(intercept: float, coefs: Mapping[str, float]) -> Column:
    """Compute ``intercept + sum(coef * column)`` over the named columns."""
    terms = (
        f"{quote_identifier(name)} * {double_literal(coef)}"
        for name, coef in coefs.items()
    )
    return expr(" + ".join([double_literal(intercept), *terms]))


def round_score(score: Column) -> Column:
    """Round scores to nine decimals for comparison, capping cardinality at about a billion.

    Unlike ``round``, this does not allocate a ``BigDecimal`` per row.
    """
    return floor(score * 1e9 + 0.5) / 1e9


def predict_label(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 for scores above the threshold and 0 for scores at or below it."""
    return (score > threshold).cast("int")


def confusion_counts(
    label: Column, prediction: Column, weight_col: str | None = None
) -> list[Column]:
    """Build the ``CONFUSION_COLUMNS`` aggregates, ignoring labels other than 0 and 1.

    Rows are weighted by ``weight_col`` if given, and otherwise count once.
    """

    def count_where(condition: Column) -> Column:
        if weight_col is None:
            return count_if(condition)
        return F.sum(when(condition, col(weight_col)).otherwise(0))

    pairs = [(1, 1), (0, 1), (1, 0), (0, 0)]
    return [
        count_where((label == actual) & (prediction == predicted)).alias(name)
        for name, (actual, predicted) in zip(CONFUSION_COLUMNS, pairs)
    ]


def accuracy() -> Column:
    """Compute accuracy from ``CONFUSION_COLUMNS``. Returns null if no rows were counted."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    return try_divide(tp + tn, tp + fp + fn + tn)


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class. A metric is 0 if its denominator is 0."""
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_metrics() -> dict[str, Column]:
    """Compute accuracy, support-weighted F1 and per-class metrics from ``CONFUSION_COLUMNS``."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    dropout = class_metrics(tn, fn, fp)
    completed = class_metrics(tp, fp, fn)
    weighted_f1_sum = dropout["f1"] * (tn + fp) + completed["f1"] * (tp + fn)
    return {
        "accuracy": accuracy(),
        "weighted_f1": try_divide(weighted_f1_sum, tp + fp + fn + tn),
        **{f"{name}_dropout": value for name, value in dropout.items()},
        **{f"{name}_completed": value for name, value in completed.items()},
    }
