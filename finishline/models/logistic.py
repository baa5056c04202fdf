"""Class-weighted logistic regression: fitted by MLlib, stored as a table, scored in SQL."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from finishline.errors import ConvergenceWarning, MissingModelError
from finishline.functions.scores import predict_label, linear_margin, sigmoid
from finishline.models.training_set import Scale, TrainingSet
from finishline.runtime import create_small_dataframe
from finishline.sources.tables import is_table_committed, read_table, write_table

INTERCEPT = "intercept"
MODEL_TABLE = "completion_model"
TERMS_SCHEMA = (
    "position int, term string, coefficient double, "
    "feature_mean double, feature_std double, n_train long"
)
MAX_ITERATIONS = 100

# Iterations are cheap per row, so scheduling overhead dominates in smaller tasks.
_MIN_ROWS_PER_TASK = 50_000


class Penalty(NamedTuple):
    """Elastic-net penalty on coefficients scaled by their feature's weighted standard deviation."""

    strength: float = 0.01
    l1_share: float = 0.0


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients on standardised features, with the scaling used to standardise them."""

    scaling: Mapping[str, Scale]
    coefficients: Mapping[str, float]
    intercept: float
    n_train: int

    @classmethod
    def at(cls, point: Sequence[float], data: TrainingSet) -> "LogisticModel":
        """Build a model for ``data`` from a parameter vector (intercept, then coefficients)."""
        intercept, *coefficients = point
        coefficients_by_name = dict(zip(data.features, coefficients, strict=True))
        return cls(
            data.scaling, coefficients_by_name, intercept, data.train_counts.total
        )

    def point(self, features: Sequence[str]) -> list[float]:
        """Return the intercept followed by the coefficients of ``features``."""
        return [self.intercept, *(self.coefficients[name] for name in features)]

    def unscaled(self) -> tuple[float, dict[str, float]]:
        """Return the equivalent intercept and slopes for unscaled features."""
        slopes = {
            name: self.coefficients[name] / scale.std if scale.std else 0.0
            for name, scale in self.scaling.items()
        }
        offset = sum(slopes[name] * scale.mean for name, scale in self.scaling.items())
        return self.intercept - offset, slopes

    def log_odds(self) -> Column:
        return linear_margin(*self.unscaled())

    def probability(self) -> Column:
        """Return the completion probability as an expression over the feature columns."""
        return sigmoid(self.log_odds())

    def contributions(self) -> Column:
        """Return an array of ``log_odds`` per ``feature``, relative to the mean training row."""
        return array(
            *(
                struct(
                    (scale.standardise(name) * self.coefficients[name]).alias(
                        "log_odds"
                    ),
                    lit(name).alias("feature"),
                )
                for name, scale in self.scaling.items()
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to a batch or streaming DataFrame."""
        scored_df = df.withColumn("probability", self.probability())
        return scored_df.withColumn("prediction", predict_label(col("probability")))

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the model as a table: one row per feature, in order, then the intercept."""
        terms = [
            (name, self.coefficients[name], *scale)
            for name, scale in self.scaling.items()
        ]
        terms.append((INTERCEPT, self.intercept, None, None))
        rows = [
            (position, *term, self.n_train)
            for position, term in enumerate(terms, start=1)
        ]
        return create_small_dataframe(spark, rows, TERMS_SCHEMA)

    def ranked_features(self) -> list[str]:
        """Return the features sorted by descending absolute coefficient, then by name."""
        return sorted(
            self.coefficients, key=lambda name: (-abs(self.coefficients[name]), name)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            [
                (
                    name,
                    self.coefficients[name],
                    abs(self.coefficients[name]),
                    rank,
                    rank == 1,
                )
                for rank, name in enumerate(self.ranked_features(), start=1)
            ],
            "feature string, coefficient double, importance double, importance_rank int, "
            "is_top boolean",
        )

    def save(self, spark: SparkSession, folder: str | None) -> DataFrame:
        """Write :meth:`terms` to ``folder``, replacing any existing model, and return the table."""
        return write_table(self.terms(spark).coalesce(1), folder, MODEL_TABLE)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return is_table_committed(spark, folder, MODEL_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        """Load the model that :meth:`save` wrote to ``folder``, with no loss of precision."""
        if not cls.is_saved(spark, folder):
            raise MissingModelError(f"no completion model has been saved in {folder}")
        return cls.from_terms(read_table(spark, folder, MODEL_TABLE).collect())

    @classmethod
    def from_terms(cls, terms: Sequence[Row]) -> "LogisticModel":
        """Rebuild a model from the rows of :meth:`terms`."""
        *features, intercept = sorted(terms, key=lambda term: term.position)
        return cls(
            scaling={
                row.term: Scale(row.feature_mean, row.feature_std) for row in features
            },
            coefficients={row.term: row.coefficient for row in features},
            intercept=intercept.coefficient,
            n_train=intercept.n_train,
        )


def fit_logistic(
    data: TrainingSet,
    penalty: Penalty = Penalty(),
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Minimise the weighted mean log loss of the training rows plus the penalty.

    MLlib standardises its input internally, so features are passed unscaled, except that very
    large ones are scaled down to avoid overflow. The fitted coefficients are then converted to
    the training set's scaling.
    """
    feature_cols = [
        col(name) * scale.unit if scale.std else lit(0.0)
        for name, scale in data.scaling.items()
    ]
    num_partitions = 1 + data.train_counts.total // _MIN_ROWS_PER_TASK
    examples_df = data.mllib_examples(feature_cols).coalesce(num_partitions)
    mllib_model = mllib_estimator(penalty).setMaxIter(max_iterations).fit(examples_df)
    if mllib_model.summary.totalIterations >= max_iterations:
        message = f"the fit did not converge in {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)

    mllib_slopes = zip(
        mllib_model.coefficients.toArray().tolist(), data.scaling.values()
    )
    slopes = [(slope * scale.unit, scale) for slope, scale in mllib_slopes]
    intercept = mllib_model.intercept + sum(
        slope * scale.mean for slope, scale in slopes
    )
    return LogisticModel.at(
        [intercept, *(slope * scale.std for slope, scale in slopes)], data
    )


def mllib_estimator(penalty: Penalty = Penalty()) -> LogisticRegression:
    """Build an MLlib logistic regression estimator with the completion model's settings."""
    return LogisticRegression(
        weightCol="class_weight",
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        maxIter=MAX_ITERATIONS,
    )
