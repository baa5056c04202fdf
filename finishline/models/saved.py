"""Load a saved completion model, detecting whether it is a tree or logistic model."""

from pyspark.sql import SparkSession

from finishline.models.logistic import LogisticModel
from finishline.models.trees import TreeModel

CompletionModel = LogisticModel | TreeModel


def load_model(spark: SparkSession, folder: str) -> CompletionModel:
    model_cls = TreeModel if TreeModel.is_saved(spark, folder) else LogisticModel
    return model_cls.load(spark, folder)
