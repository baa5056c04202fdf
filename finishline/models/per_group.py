"""Per-group logistic regression for many groups with highly skewed sizes.

MLlib fits one model per job, which does not scale to thousands of groups, while fitting each
group in one task fails on the largest. Groups are therefore split into shards of bounded size.
A single-shard group is fitted within its task. All larger groups take Newton steps together:
shards emit partial sums, Spark aggregates them per group, and the coefficients stay in a table.
Both paths use every row and reach the same optimum.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from finishline.functions.scores import predict_label, sigmoid
from finishline.models import newton
from finishline.models.logistic import LogisticModel, Penalty
from finishline.models.training_set import TrainingSet
from finishline.operators.joins import Lookup
from finishline.operators.outcomes import class_counts
from finishline.runtime import cached
from finishline.sources.tables import write_table


def fit_per_group(
    data: TrainingSet,
    group_col: str,
    key: str,
    global_model: LogisticModel,
    min_per_class: int = 10,
    strength: float = Penalty().strength,
    rows_per_shard: int = 250_000,
) -> DataFrame:
    """Fit a model for each non-null ``group_col`` value with enough training rows of each class.

    Returns one row per group. Its ``coefficients`` start with the intercept and use the scaling
    of ``global_model``, which warm-starts every fit. If ``converged`` is false, they are the best
    found so far. Rows are assigned to shards by a hash of the row key ``key``.
    """
    train_df = data.train.where(col(group_col).isNotNull())
    eligible_groups = Lookup.of(
        train_df.groupBy(group_col)
        .agg(
            ceil(count("*") / rows_per_shard).alias("shards"), *class_counts(data.label)
        )
        .where(least("dropout", "completed") >= min_per_class)
        .select(group_col, "shards")
    )
    eligible_df = eligible_groups.join_to(train_df, [group_col], spread_by=key)
    example_cols = [
        col(group_col).alias("group"),
        pmod(xxhash64(key), col("shards")).alias("shard"),
        col(data.label).alias("label"),
        col("class_weight").alias("weight"),
        *data.standardised(),
    ]
    fit_args = data.features, global_model.point(data.features), strength

    is_large = col("shards") > 1
    models_df = _fit_in_tasks(
        eligible_df.where(~is_large).select(*example_cols), *fit_args
    )
    large_groups_df = eligible_groups.table.where(is_large).withColumnRenamed(
        group_col, "group"
    )
    if not large_groups_df.isEmpty():
        examples_df = eligible_df.where(is_large).select(*example_cols)
        models_df = models_df.unionByName(
            _fit_across_shards(examples_df, large_groups_df, *fit_args)
        )
    return models_df.toDF(group_col, "coefficients", "converged")


def predict_per_group(
    df: DataFrame,
    models_df: DataFrame,
    group_col: str,
    key: str,
    global_model: LogisticModel,
) -> DataFrame:
    """Score rows with their group's model if ``has_own_model``, otherwise with ``global_model``."""
    coefficients = col("coefficients")
    terms = (
        coefficients[position] * scale.standardise(name)
        for position, (name, scale) in enumerate(global_model.scaling.items(), start=1)
    )
    probability = coalesce(
        sigmoid(sum(terms, coefficients[0])), global_model.probability()
    )
    return (
        Lookup.of(models_df.select(group_col, "coefficients"))
        .join_to(df, [group_col], spread_by=key, how="left")
        .withColumns(
            {"has_own_model": coefficients.isNotNull(), "probability": probability}
        )
        .withColumn("prediction", predict_label(col("probability")))
        .drop("coefficients")
    )


def _fit_in_tasks(
    examples_df: DataFrame, features: list[str], start: list[float], strength: float
) -> DataFrame:
    return examples_df.groupBy("group").applyInPandas(
        lambda group_pdf: newton.fit_whole_group(group_pdf, features, start, strength),
        f"{_group_field(examples_df)}, point array<double>, done boolean",
    )


def _fit_across_shards(
    examples_df: DataFrame,
    groups_df: DataFrame,
    features: list[str],
    start: list[float],
    strength: float,
) -> DataFrame:
    """Fit multi-shard groups, writing each step's state to shared storage to truncate lineage."""
    shard_keys = ["group", "shard"]
    initial = newton.Search(point=start, best=start)
    state_df = groups_df.withColumns(
        {name: lit(value) for name, value in initial._asdict().items()}
    )
    shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    total_sums = vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias(
        "sums"
    )

    with cached(
        examples_df.repartition(*shard_keys).sortWithinPartitions(*shard_keys)
    ) as shards_df:
        for _ in range(newton.MAX_STEPS):
            active_df = state_df.where(~col("done"))
            if active_df.isEmpty():
                break
            points_df = active_df.select("group", shard_ids, "point")
            sums_df = (
                shards_df.join(points_df.select(*shard_keys), shard_keys, "left_semi")
                .groupBy(*shard_keys)
                .cogroup(points_df.groupBy(*shard_keys))
                .applyInPandas(
                    lambda shard_pdf, point_pdf: newton.shard_sums(
                        shard_pdf, point_pdf, features
                    ),
                    f"{_group_field(examples_df)}, sums array<double>",
                )
                .groupBy("group")
                .agg(total_sums)
            )
            updated_df = active_df.join(sums_df, "group").mapInPandas(
                lambda batches: newton.advance_searches(batches, strength),
                state_df.schema,
            )
            state_df = write_table(
                updated_df.unionByName(state_df.where("done")), None, "searches"
            )
    final_point = when(col("done"), col("point")).otherwise(col("best"))
    return state_df.select("group", final_point.alias("point"), "done")


def _group_field(examples_df: DataFrame) -> str:
    return f"group {examples_df.schema['group'].dataType.simpleString()}"
