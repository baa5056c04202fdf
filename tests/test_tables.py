"""Tests for table output locations and for the safety of retried or interrupted writes."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from finishline.errors import MissingSharedDirectoryError
from finishline.plans import enrolments, enrolments_sql
from finishline.runtime import create_small_dataframe
from finishline.sources.folders import resolve_output_folder, get_shared_folder
from finishline.sources.tables import read_table
from finishline.sources.versioned import AppendTable, UpsertTable
from tests.awkward import record, update, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_default_output_folder_is_unique_under_shared_folder():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = resolve_output_folder(session)
    second = resolve_output_folder(session)
    assert first != second and first.startswith("hdfs:///shared/finishline-")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(MissingSharedDirectoryError):
        get_shared_folder(make_fake_cluster_session({}))


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))
    table.append(
        create_small_dataframe(spark, [("torn", 0)], KEY_VALUE_SCHEMA), version=0
    )
    (tmp_path / "write_no=0" / "_SUCCESS").unlink()
    assert table.read().isEmpty()

    table.append(
        create_small_dataframe(spark, [("retried", 1)], KEY_VALUE_SCHEMA), version=0
    )
    table.append(
        create_small_dataframe(spark, [("replayed", 2)], KEY_VALUE_SCHEMA), version=0
    )
    assert table.read().collect() == [("retried", 1)]


def test_compaction_preserves_upsert_results(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], fan_in=2
    )
    writes = [
        {"a": 0, "b": 0},
        {"b": None},
        {"c": 2},
        {"a": 3},
        {"a": 4, "d": 4},
        {"c": 5},
    ]
    for version, rows in enumerate(writes):
        table.upsert(
            create_small_dataframe(spark, rows.items(), KEY_VALUE_SCHEMA), version
        )
    assert table.merged.versions() == [2, 4]

    expected = {}
    for version, rows in enumerate(writes):
        expected |= rows
        assert_same_rows(table.read(as_of=version).collect(), expected.items())
    assert_same_rows(table.read().collect(), expected.items())
    (tmp_path / "merged" / "write_no=4" / "_SUCCESS").unlink()
    assert_same_rows(table.read().collect(), expected.items())


def test_small_batches_do_not_read_or_rewrite_unaffected_buckets(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], buckets=16
    )
    expected = {str(i): 0 for i in range(20_000)}
    table.upsert(create_small_dataframe(spark, expected.items(), KEY_VALUE_SCHEMA), 0)
    for version in range(1, 67):
        expected[str(version % 3)] = version
        table.upsert(
            create_small_dataframe(
                spark, [(str(version % 3), version)], KEY_VALUE_SCHEMA
            ),
            version,
        )
    assert table.merged.read().count() == 3 * 8
    assert_same_rows(table.read().collect(), expected.items())

    affected_buckets = {folder.name for folder in tmp_path.glob("merged/*/bucket_*")}
    unaffected_files = [
        p
        for p in tmp_path.glob("changes/*/*/*.parquet")
        if p.parent.name not in affected_buckets
    ]
    assert len(unaffected_files) >= 13
    for file in unaffected_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"damaged")
    keys_df = create_small_dataframe(spark, [("0",), ("2",)], "key string")
    assert_same_rows(table.read(matching=keys_df).collect(), [("0", 66), ("2", 65)])


def test_merge_is_idempotent_and_independent_of_batching(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "learner_records")
    updates_df = read_table(spark, awkward_dir, "learner_updates")
    table = enrolments.open_enrolments_table(records_df, str(tmp_path))
    for version, part in enumerate([2, 0, 1], start=1):
        enrolments.merge_updates(
            table, updates_df.filter(col("update_id") % 3 == part), version
        )
    assert_matches_sql(table.read(), awkward_dir, enrolments_sql.MERGED_ENROLMENTS)

    rerun_df = enrolments.merge_record_updates(spark, awkward_dir, str(tmp_path))
    assert table.changes.read([4]).isEmpty()
    assert_matches_sql(rerun_df, awkward_dir, enrolments_sql.MERGED_ENROLMENTS)


def test_merge_applies_latest_update_including_nulls(spark, tmp_path):
    earlier = datetime(2025, 1, 1)
    later = datetime(2025, 1, 2)
    update_rows = [
        update(1, later, grade="tied"),
        update(2, later, grade=None),
        update(3, earlier),
    ]
    data_dir = write_tables(
        tmp_path, {"learner_records": [record()], "learner_updates": update_rows}
    )
    merged_df = enrolments.merge_record_updates(spark, data_dir)
    assert merged_df.select("merge_result", "update_id", "grade").collect() == [
        ("updated", 2, None)
    ]
