"""Continuous retraining of the completion model alongside live scoring.

Two streams consume the change feed and share a model registry. The trainer merges updates
into the enrolments table and publishes a model version whenever new outcomes arrive.
The scorer checks for a new version in each micro-batch, so it never restarts or blocks on training.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from finishline import learners
from finishline.errors import MissingClassError, MissingModelError
from finishline.functions.scores import is_binary
from finishline.learners import LEAKAGE_COLUMNS, FEATURES, LABEL
from finishline.models.experiments import held_out_metrics
from finishline.models.logistic import TERMS_SCHEMA, LogisticModel, fit_logistic
from finishline.models.training_set import prepare_training_set
from finishline.models.variants import refit
from finishline.operators.joins import Lookup
from finishline.operators.splitting import HashSplit
from finishline.plans.enrolments import merge_updates, open_enrolments_table
from finishline.runtime import cached, get_local_mode_settings
from finishline.sources.folders import join_path, resolve_output_folder
from finishline.sources.schemas import ENROLMENT_KEY
from finishline.sources.tables import stream_table
from finishline.sources.versioned import KEY_BUCKETS, AppendTable, UpsertTable
from finishline.streaming.job import StreamJob, create_checkpointed_writer, side_by_side
from finishline.streaming.redelivery import deduplicate_stream
from finishline.streaming.scoring import UPDATE_COLUMNS

log = logging.getLogger(__name__)

# Updates have no row_id. Splitting by learner keeps the test set consistent across versions.
_SPLIT = HashSplit("learner_id")

_VERSIONS_SCHEMA = f"model_version long, trained_through timestamp_ntz, test_auc double, {TERMS_SCHEMA}"
_PREDICTIONS_SCHEMA = (
    f"update_id long, learner_id long, course_id string, changed_at timestamp_ntz, {LABEL} int, "
    "model_version long, probability double, prediction int"
)


class PublishedModel(NamedTuple):
    """A model and its registry version."""

    version: int
    model: LogisticModel


class ExampleCache:
    """Cache of enrolments with their features and train/test assignment.

    The initial load is immutable, so its features are computed once and cached, partitioned and
    sorted by the join key. Later versions recompute and shuffle only the changed rows.
    """

    def __init__(self, enrolments: UpsertTable):
        self.enrolments = enrolments
        self.loaded: DataFrame | None = None

    @contextmanager
    def as_of(self, version: int) -> Iterator[DataFrame]:
        """Yield the examples as of ``version``, backed by cached data until the context exits."""
        if self.loaded is None:
            self.loaded = _partition_and_sort_by_key(
                _build_examples(self.enrolments.read(as_of=0))
            ).persist()
            # Spark only uses a cache's sort order once it is materialized.
            self.loaded.count()
        if not version:
            yield self.loaded
            return
        with (
            cached(
                _partition_and_sort_by_key(self.enrolments.read_changed(version))
            ) as changed_df,
            cached(_build_examples(changed_df)) as new_examples_df,
        ):
            new_examples_df.count()
            # Anti-join on all changes, so an update dropped by cleaning still removes the stale example.
            yield self.loaded.join(
                changed_df, list(ENROLMENT_KEY), "left_anti"
            ).unionByName(new_examples_df)

    def release(self) -> None:
        if self.loaded is not None:
            self.loaded.unpersist()
            self.loaded = None


class ModelRegistry:
    """Store of published models with their terms, test ROC AUC and training cutoff (arrival time)."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(_VERSIONS_SCHEMA)
        self.table = AppendTable(spark, join_path(folder, "model_versions"), schema)

    def train(
        self,
        examples: DataFrame,
        version: int,
        trained_through: datetime | None = None,
        start: LogisticModel | None = None,
    ) -> None:
        """Fit, evaluate and publish a model using a snapshot from :class:`ExampleCache`."""
        training_set = prepare_training_set(examples, LABEL, FEATURES, LEAKAGE_COLUMNS)
        model = refit(training_set, start) if start else fit_logistic(training_set)
        test_auc = held_out_metrics(training_set, model).first()["roc_auc"]
        metadata = {
            "model_version": lit(version).cast("bigint"),
            "trained_through": _timestamp_ntz_literal(trained_through),
            "test_auc": lit(test_auc).cast("double"),
        }
        self.table.append(
            model.terms(self.table.spark).withColumns(metadata).coalesce(1), version
        )
        log.info(
            "published model %d: %d train rows, test AUC %s",
            version,
            model.n_train,
            test_auc,
        )

    def newest(self, before: datetime | None = None) -> PublishedModel:
        """Return the latest model, optionally requiring a training cutoff earlier than ``before``."""
        terms_df = self.table.read()
        cutoff = col("trained_through")
        if before:
            terms_df = terms_df.filter(
                cutoff.isNull() | (cutoff < _timestamp_ntz_literal(before))
            )
        latest_terms = terms_df.orderBy(desc("model_version")).head(len(FEATURES) + 1)
        if not latest_terms:
            raise MissingModelError(f"no model has been published in {self.table.path}")
        return PublishedModel(
            latest_terms[0]["model_version"], LogisticModel.from_terms(latest_terms)
        )


def retraining_job(
    records: DataFrame, updates: DataFrame, output_dir: str, buckets: int = KEY_BUCKETS
) -> StreamJob:
    """Publish version 0 from ``records`` and build a job that retrains on batches with new outcomes.

    Each fit scans all enrolments, so use the trigger to control retraining frequency. Features
    stay cached until the job is released. The job's ``read`` returns all model versions.
    """
    spark = updates.sparkSession
    enrolments = open_enrolments_table(records, output_dir, buckets)
    example_cache = ExampleCache(enrolments)
    registry = ModelRegistry(spark, output_dir)
    if not registry.table.versions():
        try:
            with example_cache.as_of(0) as examples_df:
                registry.train(examples_df, version=0)
        except BaseException:
            example_cache.release()
            raise
    # Track the maximum arrival time across batches, which may arrive out of order.
    arrival_log = AppendTable(
        spark, join_path(output_dir, "arrivals"), updates.select("received_at").schema
    )

    def merge_and_retrain(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        merge_updates(enrolments, batch_df, version)
        arrivals_df = batch_df.select("received_at").union(
            arrival_log.read(arrival_log.versions(among=[batch_id]))
        )
        arrival_log.append(
            arrivals_df.agg(F.max("received_at").alias("received_at")), version
        )
        has_outcomes = (
            not enrolments.changes.read([version]).filter(is_binary(LABEL)).isEmpty()
        )
        if not has_outcomes or registry.table.versions(among=[version]):
            return
        (last_arrival,) = arrival_log.read([version]).first()
        try:
            with example_cache.as_of(version) as examples_df:
                registry.train(
                    examples_df, version, last_arrival, registry.newest().model
                )
        except MissingClassError as error:
            log.warning("no model is published for batch %d: %s", batch_id, error)

    writer = create_checkpointed_writer(
        updates, output_dir, "model_versions"
    ).foreachBatch(merge_and_retrain)
    return StreamJob(spark, writer, registry.table.read, example_cache.release)


def live_scoring_job(updates: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that scores each update once and records the ``model_version`` used.

    Each batch uses a model trained only on earlier arrivals, even if the trainer is ahead or files
    arrive out of order. The stored predictions and labels thus allow evaluation without leakage.
    """
    spark = updates.sparkSession
    registry = ModelRegistry(spark, output_dir)
    predictions = AppendTable(
        spark,
        join_path(output_dir, "live_predictions"),
        StructType.fromDDL(_PREDICTIONS_SCHEMA),
    )
    scorable_df = learners.prepare_scorable_records(updates).select(
        *UPDATE_COLUMNS, "received_at", LABEL, *FEATURES
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as df:
            version, model = registry.newest(
                before=df.agg(F.min("received_at")).first()[0]
            )
            scored_df = model.predict(df).withColumn(
                "model_version", lit(version).cast("bigint")
            )
            predictions.append(scored_df, batch_id)

    writer = create_checkpointed_writer(
        deduplicate_stream(scorable_df, ["update_id"]), output_dir, "live_predictions"
    )
    return StreamJob(spark, writer.foreachBatch(score_batch), predictions.read)


@contextmanager
def refreshing(
    records: DataFrame,
    updates: DataFrame,
    output_dir: str,
    buckets: int = KEY_BUCKETS,
    **trigger,
) -> Iterator[Callable[[], DataFrame]]:
    """Run the trainer and scorer concurrently until the context exits.

    Yields a function that waits for both to process all available input, then returns all
    predictions joined with the training row count and test ROC AUC of their model version.
    """
    trainer = retraining_job(records, updates, output_dir, buckets)
    scorer = live_scoring_job(updates, output_dir)

    def get_predictions() -> DataFrame:
        process_all_available()
        version_lookup = Lookup.of(
            trainer.read().select("model_version", "n_train", "test_auc").distinct()
        )
        return version_lookup.join_to(
            scorer.read(), ["model_version"], spread_by="update_id"
        )

    with side_by_side(trainer, scorer, **trigger) as process_all_available:
        yield get_predictions


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Retrain on the available updates and score each with a model trained on earlier data."""
    records = learners.read_records(spark, data_dir)
    updates = stream_table(spark, data_dir, "learner_updates")
    with refreshing(
        records, updates, resolve_output_folder(spark, output_dir), buckets
    ) as get_predictions:
        return get_predictions()


def _build_examples(enrolments: DataFrame) -> DataFrame:
    split_df = _SPLIT(learners.engagement_features(enrolments))
    return split_df.select(*ENROLMENT_KEY, "side", LABEL, *FEATURES)


def _partition_and_sort_by_key(rows: DataFrame) -> DataFrame:
    """Partition and sort by enrolment key so cached DataFrames join without a shuffle or sort."""
    spark = rows.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    configured_partitions = spark.conf.get(config_key, None) or get_local_mode_settings(
        spark
    ).get(config_key)
    num_partitions = int(configured_partitions or spark.conf.get(config_key))
    return rows.repartition(num_partitions, *ENROLMENT_KEY).sortWithinPartitions(
        *ENROLMENT_KEY
    )


def _timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
