"""Tests that streaming results are independent of batch boundaries, restarts and replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, floor, udf, when

from finishline import learners
from finishline.models.logistic import LogisticModel
from finishline.plans import enrolments, preparation_sql
from finishline.sources.tables import read_table, stream_table, write_table
from finishline.streaming import (
    events,
    events_sql,
    ingest,
    ingest_sql,
    refresh,
    scoring,
    scoring_sql,
    updates,
    updates_sql,
)
from finishline.streaming.redelivery import drop_local_duplicates
from tests import awkward
from tests.awkward import (
    append_table_file,
    event,
    record,
    update,
    write_csv,
    write_tables,
)
from tests.brute_force import ReferenceLogisticModel, read_usable_rows
from tests.comparing import assert_matches_sql, assert_same_rows

TABLES = awkward.generate_tables()

TABLE_AND_SQL_BY_JOB = {
    ingest.stream_message_ingest: ("topic_messages", ingest_sql.MESSAGE_STATUSES),
    events.stream_ingestion_rate: ("activity_events", events_sql.MINUTE_RATES),
    events.stream_activity_counters: ("activity_events", events_sql.ENROLMENT_COUNTERS),
    updates.stream_record_upsert: ("learner_updates", updates_sql.CURRENT_ENROLMENTS),
    updates.stream_course_outcomes: ("learner_updates", updates_sql.COURSE_OUTCOMES),
    scoring.stream_score_monitor: ("learner_updates", scoring_sql.DAILY_SCORES),
}


def crash_before_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash right after the batch was written."""
    for commits_dir in output_dir.glob("*.checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def run_with_crashes(spark, job, table: str, data_dir: Path):
    """Feed the table to the job in three parts, simulating a crash after each of the first two."""
    for part in range(3):
        crash_before_last_commit(data_dir / "out")
        append_table_file(data_dir, table, TABLES[table][part::3])
        result_df = job(spark, str(data_dir), str(data_dir / "out"))
    return result_df


@pytest.mark.parametrize("job", TABLE_AND_SQL_BY_JOB)
def test_restarts_and_replays_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job
):
    table, sql = TABLE_AND_SQL_BY_JOB[job]
    assert_matches_sql(run_with_crashes(spark, job, table, tmp_path), awkward_dir, sql)


def test_backlog_is_processed_in_bounded_batches(spark, awkward_dir, tmp_path):
    for part in range(3):
        append_table_file(
            tmp_path, "learner_updates", TABLES["learner_updates"][part::3]
        )
    stream_df = stream_table(spark, str(tmp_path), "learner_updates", batch_bytes=1)
    result_df = updates.record_upsert_job(stream_df, str(tmp_path / "out")).catch_up()
    assert len(list(tmp_path.glob("out/current_enrolments/changes/write_no=*"))) == 3
    assert_matches_sql(result_df, awkward_dir, updates_sql.CURRENT_ENROLMENTS)


def test_streaming_predictions_match_batch_predictions(spark, awkward_dir, tmp_path):
    write_tables(tmp_path, {"learner_records": TABLES["learner_records"]})
    streamed_df = run_with_crashes(
        spark, scoring.stream_scoring, "learner_updates", tmp_path
    )
    model = LogisticModel.load(spark, str(tmp_path / "out"))
    batch_df = model.predict(
        learners.prepare_scorable_records(
            read_table(spark, awkward_dir, "learner_updates")
        )
    )
    assert_same_rows(
        streamed_df.collect(),
        batch_df.select(*streamed_df.columns).distinct().collect(),
    )


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path):
    records = [row for row in TABLES["learner_records"] if row["course_id"] != ""]
    records = [row for row in records if abs(row["e_value"] or 0) != float("inf")]
    for part in range(3):
        crash_before_last_commit(tmp_path / "out")
        write_csv(tmp_path / "inbox" / f"{part}.csv", records[part::3])
        result_df = ingest.stream_csv_features(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )
    typed_dir = write_tables(tmp_path / "typed", {"learner_records": records})
    assert_matches_sql(result_df, typed_dir, preparation_sql.FEATURE_TABLE)


def test_stores_valid_messages_and_quarantines_invalid_payloads(
    spark, awkward_dir, tmp_path
):
    statuses_df = ingest.stream_message_ingest(spark, awkward_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "message_records"))
    assert set(awkward.COLUMNS) <= set(valid_df.columns)
    assert valid_df.count() == statuses_df.filter("status = 'ok'").count() > 0

    columns = [*ingest.MESSAGE_KEY, "status", "payload"]
    messages_df = read_table(spark, awkward_dir, "topic_messages").distinct()
    invalid_df = statuses_df.filter("status <> 'ok'").join(
        messages_df, list(ingest.MESSAGE_KEY)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "message_quarantine"))
    assert_same_rows(
        quarantine_df.select(*columns).collect(), invalid_df.select(*columns).collect()
    )


def test_window_is_final_after_one_hour_watermark(spark, tmp_path):
    def at_hour(hours: float) -> datetime:
        return datetime(2024, 3, 10) + timedelta(hours=hours)

    def process_events(*new_events: dict) -> list[tuple]:
        append_table_file(tmp_path, "activity_events", list(new_events))
        windows_df = events.stream_event_windows(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(windows_df.select("window_start", "n_events").collect())

    first = event(1, at_hour(2.2))
    future_dated = event(2, at_hour(500), received_at=at_hour(2.3))
    assert process_events(first, future_dated, event(3, at_hour(3.5))) == []
    slightly_late = event(4, at_hour(2.9), received_at=at_hour(3.6))
    assert process_events(first, slightly_late, event(5, at_hour(4.1))) == [
        (at_hour(2), 2)
    ]
    crash_before_last_commit(tmp_path / "out")
    too_late = event(6, at_hour(2.5), received_at=at_hour(4.2))
    assert process_events(first, too_late, event(7, at_hour(5.5))) == [
        (at_hour(2), 2),
        (at_hour(3), 1),
    ]


def test_out_of_order_event_backlog_is_processed_in_order(spark, tmp_path):
    event_times = [datetime(2024, 3, 10) + timedelta(minutes=3 * i) for i in range(200)]
    event_rows = [
        event(i, event_time, received_at=event_time + timedelta(minutes=i * 7 % 60))
        for i, event_time in enumerate(event_times)
    ]
    for part in (
        event_rows[150:],
        event_rows[1:150:2],
        event_rows[:150:2] + event_rows[::9],
    ):
        append_table_file(tmp_path, "activity_events", part)
    for _ in range(2):
        crash_before_last_commit(tmp_path / "out")
        windows_df = events.stream_event_windows(
            spark, str(tmp_path), str(tmp_path / "out"), 60
        )
        assert sorted(windows_df.collect()) == [
            ("web", event_times[20 * hour], 20) for hour in range(8)
        ]
    assert (
        len(list(tmp_path.glob("out/event_windows.checkpoint/sources/0/[0-9]*"))) == 4
    )


def test_updated_outcome_retracts_previous_count(spark, tmp_path):
    def process_update(day: int, **overrides) -> list[tuple]:
        append_table_file(
            tmp_path,
            "learner_updates",
            [update(day, datetime(2025, 1, day), **overrides)],
        )
        return updates.stream_course_outcomes(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()

    assert process_update(2, completed_or_not=None) == [("course", 0, 0, 1, None)]
    assert process_update(3, completed_or_not=1) == [("course", 0, 1, 0, 1.0)]
    assert process_update(1, completed_or_not=0) == [("course", 0, 1, 0, 1.0)]
    assert process_update(4, nevents=-1) == []


def test_hot_key_is_deduplicated_within_partitions_before_shuffle(spark):
    df = spark.range(30_000, numPartitions=3)
    keys_df = df.select(
        when(col("id") % 100 == 0, col("id")).otherwise(-1).alias("key")
    )
    deduplicated_keys = [
        row.key for row in drop_local_duplicates(keys_df, ["key"]).collect()
    ]
    assert sorted(deduplicated_keys) == [-1, -1, -1, *range(0, 30_000, 100)]


def test_running_streams_switch_to_each_retrained_model(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    update_rows = TABLES["learner_updates"]
    first_batch, second_batch = (
        [row for row in update_rows if row["update_id"] // 200 == i] for i in (0, 1)
    )
    append_table_file(tmp_path, "learner_updates", first_batch)
    stream_df = stream_table(spark, str(tmp_path), "learner_updates")
    trainer = refresh.retraining_job(
        learners.read_records(spark, awkward_dir), stream_df, output_dir
    )
    scorer = refresh.live_scoring_job(stream_df, output_dir)
    queries = [trainer.start(), scorer.start()]
    try:
        for query in queries:
            query.processAllAvailable()
        append_table_file(tmp_path, "learner_updates", second_batch + first_batch[:20])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    crash_before_last_commit(tmp_path / "out")
    write_tables(tmp_path, {"learner_records": TABLES["learner_records"]})
    predictions_df = refresh.stream_model_refresh(spark, str(tmp_path), output_dir)
    registry_table = refresh.ModelRegistry(spark, output_dir).table
    assert registry_table.versions() == [0, 1, 2]

    scorable_df = learners.prepare_scorable_records(
        read_table(spark, awkward_dir, "learner_updates")
    ).distinct()
    for version in (0, 1):
        model = LogisticModel.from_terms(registry_table.read([version]).collect())
        expected_df = model.predict(
            scorable_df.filter(floor(col("update_id") / 200) == version)
        )
        actual_df = predictions_df.filter(col("model_version") == version)
        assert {row.n_train for row in actual_df.collect()} == {model.n_train}
        actual_df = actual_df.drop("model_version", "n_train", "test_auc")
        assert_same_rows(
            actual_df.collect(), expected_df.select(*actual_df.columns).collect()
        )


def test_retrained_model_matches_reference_on_merged_enrolments(
    spark, sample_dir, tmp_path
):
    refresh.stream_model_refresh(spark, sample_dir, str(tmp_path / "out"))
    version, model = refresh.ModelRegistry(spark, str(tmp_path / "out")).newest()

    merged_df = enrolments.merge_record_updates(spark, sample_dir)
    write_table(
        merged_df.withColumn("row_id", col("learner_id")),
        str(tmp_path),
        "learner_records",
    )
    rows = read_usable_rows(str(tmp_path))
    train = rows[rows.side == "train"]
    assert (version, model.n_train) == (1, len(train))
    assert list(model.unscaled()[1].values()) == pytest.approx(
        ReferenceLogisticModel(train).slopes, abs=1e-3
    )


def test_small_batches_trigger_retraining_and_scoring_avoids_leakage(spark, tmp_path):
    records = [
        record(n, learner_id=n, completed_or_not=n % 2, nevents=n)
        for n in range(20_000)
    ]
    data_dir = write_tables(tmp_path, {"learner_records": records})
    output_dir = str(tmp_path / "out")
    for start_id in (200, 100):
        update_rows = [
            update(n, datetime(2025, 1, 1), learner_id=n)
            for n in range(start_id, start_id + 20)
        ]
        append_table_file(tmp_path, "learner_updates", update_rows)
        stream_df = stream_table(spark, data_dir, "learner_updates", batch_bytes=1)
        refresh.retraining_job(
            learners.read_records(spark, data_dir), stream_df, output_dir
        ).catch_up()
    assert refresh.ModelRegistry(spark, output_dir).table.versions() == [0, 1, 2]

    predictions_df = refresh.live_scoring_job(stream_df, output_dir).catch_up()
    assert [row.model_version for row in predictions_df.collect()] == [0] * 40


def test_retraining_computes_features_once_for_unchanged_enrolments(
    spark, tmp_path, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)
    compute_features = learners.engagement_features

    @udf("int")
    def count_row(learner_id, viewed):
        row_counter.add(int(learner_id >= 100))
        return viewed

    def compute_and_count_features(df):
        return compute_features(df).withColumn(
            "viewed", count_row("learner_id", "viewed")
        )

    monkeypatch.setattr(learners, "engagement_features", compute_and_count_features)
    records = [
        record(n, learner_id=n, completed_or_not=n % 2, nevents=n) for n in range(300)
    ]
    data_dir = write_tables(tmp_path, {"learner_records": records})
    output_dir = str(tmp_path / "out")
    for n in (1, 2):
        append_table_file(
            tmp_path, "learner_updates", [update(n, datetime(2025, 1, 1), learner_id=n)]
        )
    stream_df = stream_table(spark, data_dir, "learner_updates", batch_bytes=1)
    refresh.retraining_job(
        learners.read_records(spark, data_dir), stream_df, output_dir
    ).catch_up()
    assert refresh.ModelRegistry(spark, output_dir).table.versions() == [0, 1, 2]
    assert row_counter.value == 200


def test_example_cache_tracks_inserted_invalidated_and_corrected_enrolments(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = [
        record(n, learner_id=n, nevents=n_events)
        for n, n_events in enumerate([10, 11, -1])
    ]
    update_rows = [
        update(n, datetime(2025, 1, n), learner_id=learner_id, nevents=n_events)
        for n, (learner_id, n_events) in enumerate(
            [(1, -1), (2, 22), (3, 23), (1, 31)], start=1
        )
    ]
    data_dir = write_tables(
        tmp_path, {"learner_records": records, "learner_updates": update_rows}
    )
    table = enrolments.open_enrolments_table(
        learners.read_records(spark, data_dir), str(tmp_path)
    )
    updates_df = read_table(spark, data_dir, "learner_updates")
    enrolments.merge_updates(table, updates_df.filter("update_id < 4"), 1)
    enrolments.merge_updates(table, updates_df, 2)

    cache = refresh.ExampleCache(table)
    expected_by_version = [
        {0: 10, 1: 11},
        {0: 10, 2: 22, 3: 23},
        {0: 10, 1: 31, 2: 22, 3: 23},
    ]
    for version, expected in enumerate(expected_by_version):
        with cache.as_of(version) as examples_df:
            actual_df = examples_df.select(
                "learner_id", F.round(expm1("log_nevents")).cast("int")
            )
            assert_same_rows(actual_df.collect(), expected.items())
    cached_df = cache.loaded
    assert cached_df.storageLevel.useMemory
    cache.release()
    assert not cached_df.storageLevel.useMemory
