"""Class-weighted MLlib tree ensembles with the same ``predict`` interface as the logistic model.

MLlib samples per partition. The training rows are therefore repartitioned and sorted by key
first, so that the same rows and seed give the same trees on any cluster and file layout.
"""

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from finishline.errors import MissingModelError
from finishline.functions.draws import DEFAULT_SEED
from finishline.functions.scores import predict_label
from finishline.models.training_set import TrainingSet, as_vector
from finishline.runtime import cached, create_small_dataframe
from finishline.sources.folders import join_path
from finishline.sources.tables import is_table_committed, read_table, write_table

# Use shallow trees with large leaves: a completion has about thirty times the weight of a dropout,
# so deep trees would overfit the completions.
FOREST_SETTINGS = {"numTrees": 30, "maxDepth": 6, "minInstancesPerNode": 20}
BOOSTING_SETTINGS = {
    "maxIter": 15,
    "maxDepth": 3,
    "stepSize": 0.3,
    "minInstancesPerNode": 20,
}

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4
_FEATURE_TABLE = "tree_features"


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble and its ordered feature names. The ensemble expects unscaled features."""

    features: list[str]
    ensemble: Model

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the completion probability as ``output_col``."""
        scored_df = self.ensemble.transform(df.select("*", as_vector(self.features)))
        return scored_df.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns to a DataFrame of features."""
        return self.with_probability(df).withColumn(
            "prediction", predict_label(col("probability"))
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's split count and impurity-based importance; ties rank by name."""
        feature_indices = re.findall(
            r"If \(feature (\d+) ", self.ensemble.toDebugString
        )
        split_counts = Counter(self.features[int(idx)] for idx in feature_indices)
        scores = dict(
            zip(self.features, self.ensemble.featureImportances.toArray().tolist())
        )
        ranked = sorted(scores, key=lambda name: (-scores[name], name))
        return create_small_dataframe(
            spark,
            [
                (name, split_counts[name], scores[name], rank)
                for rank, name in enumerate(ranked, start=1)
            ],
            "feature string, n_splits long, importance double, importance_rank int",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to ``folder``, replacing any existing tree model. Writes the feature table last."""
        PipelineModel([self.ensemble]).write().overwrite().save(
            join_path(folder, "ensemble")
        )
        features_df = create_small_dataframe(
            spark, enumerate(self.features), "position int, feature string"
        )
        write_table(features_df.coalesce(1), folder, _FEATURE_TABLE)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return is_table_committed(spark, folder, _FEATURE_TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        if not cls.is_saved(spark, folder):
            raise MissingModelError(f"no tree model has been saved in {folder}")
        feature_rows = sorted(read_table(spark, folder, _FEATURE_TABLE).collect())
        (ensemble,) = PipelineModel.load(join_path(folder, "ensemble")).stages
        return cls([row.feature for row in feature_rows], ensemble)


def fit_forest(
    data: TrainingSet, key: str, seed: int = DEFAULT_SEED, **settings
) -> TreeModel:
    """Fit a random forest. MLlib params in ``settings`` override ``FOREST_SETTINGS``."""
    return _fit(
        RandomForestClassifier(seed=seed, **(FOREST_SETTINGS | settings)), data, key
    )


def fit_boosted_trees(
    data: TrainingSet, key: str, seed: int = DEFAULT_SEED, **settings
) -> TreeModel:
    """Fit gradient-boosted trees. MLlib params in ``settings`` override ``BOOSTING_SETTINGS``."""
    return _fit(GBTClassifier(seed=seed, **(BOOSTING_SETTINGS | settings)), data, key)


FIT_BY_NAME = {"random_forest": fit_forest, "boosted_trees": fit_boosted_trees}


def _fit(estimator: Estimator, data: TrainingSet, key: str) -> TreeModel:
    """Fit on deterministic partitions. ``key`` must be unique among the training rows."""
    num_partitions = _MIN_PARTITIONS + data.train_counts.total // _ROWS_PER_PARTITION
    examples_df = data.mllib_examples(data.features, keep=[key])
    partitioned_df = examples_df.repartition(num_partitions, key).sortWithinPartitions(
        key
    )
    with cached(partitioned_df) as train_df:
        return TreeModel(
            data.features, estimator.setWeightCol("class_weight").fit(train_df)
        )
