"""Plain full-batch gradient descent, for a convergence trace that any tool can reproduce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from finishline.functions.scores import linear_margin, sigmoid
from finishline.models.logistic import INTERCEPT, Penalty
from finishline.models.training_set import TrainingSet
from finishline.runtime import create_small_dataframe

_TRACE_SCHEMA = "iteration int, term string, coefficient double, objective double"


def descent_trace(
    data: TrainingSet,
    iterations: int = 10,
    learning_rate: float = 0.2,
    reg_param: float = Penalty().strength,
) -> DataFrame:
    """Return the coefficients and objective at zero initialization and after each iteration.

    The objective is the weighted mean log loss plus ``reg_param / 2`` times the sum of squared
    feature coefficients. One aggregation per iteration computes both its value and its gradient.
    """
    spark = data.rows.sparkSession
    if data.train_counts.total == 0:
        return create_small_dataframe(spark, [], _TRACE_SCHEMA)

    features = data.features
    train_df = data.train.select(data.label, "class_weight", *data.standardised())
    margin = col("margin")
    label = col(data.label)
    weight = col("class_weight")
    log_loss = greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))
    error = col("error")
    weighted_means = [
        F.sum(weight * value) / F.sum(weight)
        for value in (log_loss, error, *(error * col(name) for name in features))
    ]

    intercept, coefs, trace = 0.0, [0.0] * len(features), []
    for iteration in range(iterations + 1):
        loss, intercept_gradient, *gradients = (
            train_df.withColumn(
                "margin", linear_margin(intercept, dict(zip(features, coefs)))
            )
            .withColumn("error", sigmoid(margin) - label)
            .agg(*weighted_means)
            .first()
        )
        objective = loss + reg_param / 2 * sum(coef**2 for coef in coefs)
        terms = zip([*features, INTERCEPT], [*coefs, intercept])
        trace += [(iteration, term, coef, objective) for term, coef in terms]
        intercept -= learning_rate * intercept_gradient
        coefs = [
            coef - learning_rate * (gradient + reg_param * coef)
            for coef, gradient in zip(coefs, gradients)
        ]
    return create_small_dataframe(spark, trace, _TRACE_SCHEMA)
