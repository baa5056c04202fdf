"""User-configurable settings for a training run of the logistic model."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from finishline.errors import FinishlineError
from finishline.functions.draws import DEFAULT_SEED
from finishline.models.logistic import (
    MAX_ITERATIONS,
    LogisticModel,
    Penalty,
    fit_logistic,
)
from finishline.models.training_set import TrainingSet
from finishline.runtime import create_small_dataframe
from finishline.sources.tables import is_table_committed, read_table, write_table

_TABLE = "training_settings"
_SCHEMA = (
    "seed long, train_percent int, strength double, l1_share double, max_iterations int"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split seed and percentage, :class:`Penalty` parameters and iteration limit."""

    seed: int = DEFAULT_SEED
    train_percent: int = 80
    strength: float = Penalty().strength
    l1_share: float = Penalty().l1_share
    max_iterations: int = MAX_ITERATIONS

    def __post_init__(self):
        checks = {
            "train_percent must be from 1 to 100": 1 <= self.train_percent <= 100,
            "strength must not be negative": self.strength >= 0,
            "l1_share must be from 0 to 1": 0 <= self.l1_share <= 1,
            "max_iterations must be positive": self.max_iterations > 0,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise FinishlineError("; ".join(errors))

    def fit(self, data: TrainingSet) -> LogisticModel:
        return fit_logistic(
            data, Penalty(self.strength, self.l1_share), self.max_iterations
        )

    def save(self, spark: SparkSession, folder: str) -> DataFrame:
        """Save the settings alongside a model so that later jobs can reproduce its test split."""
        return write_table(
            create_small_dataframe(spark, [astuple(self)], _SCHEMA), folder, _TABLE
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrainingSettings":
        """Load the settings saved in ``folder``, or return the defaults if there are none."""
        is_saved = is_table_committed(spark, folder, _TABLE)
        return cls(*read_table(spark, folder, _TABLE).first()) if is_saved else cls()
