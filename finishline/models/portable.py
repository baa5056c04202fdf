"""The completion model as a standard MLlib ``PipelineModel``, for tools that require one."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from finishline.models.logistic import Penalty, mllib_estimator
from finishline.models.training_set import TrainingSet


def fit_pipeline(data: TrainingSet, penalty: Penalty = Penalty()) -> PipelineModel:
    """Fit an assembler, scaler and classifier. Rows with null or NaN features are skipped."""
    data.require_both_classes()
    stages = [
        VectorAssembler(
            inputCols=data.features, outputCol="unscaled", handleInvalid="skip"
        ),
        StandardScaler(withMean=True, inputCol="unscaled", outputCol="features"),
        mllib_estimator(penalty).setLabelCol(data.label),
    ]
    return Pipeline(stages=stages).fit(data.train)


def predict_with_pipeline(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns, dropping rows the pipeline cannot score."""
    return model.transform(df).select(
        *df.columns,
        vector_to_array(col("probability"))[1].alias("probability"),
        col("prediction").cast("int"),
    )
