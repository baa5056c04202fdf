"""Tests for cleaning and feature rules, using hand-written records with synthetic bad values."""

import math
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, try_to_date

from finishline.errors import MissingColumnError
from finishline.functions.dates import day_month_year
from finishline.learners import CLEANING_RULES, engagement_features
from finishline.operators.cleaning import CleaningRules, clean, get_rejected_rows
from finishline.operators.features import FeatureRules, add_features
from finishline.plans import preparation, quality
from finishline.sources.tables import read_table, write_table
from tests.awkward import COLUMNS, make_dataframe, record, write_tables
from tests.comparing import assert_same_rows

# Each case pairs overrides for a valid record with the expected output values.
REPAIR_CASES = [
    ({"nplay_video": 197757}, {"nplay_video": 0, "video_per_day": 0}),
    ({"nevents": 197757}, {"nevents": 197757, "log_nevents": math.log(197758)}),
    ({"nplay_video": None, "nchapters": None}, {"nplay_video": 0, "nchapters": 0}),
    ({"nforum_posts": None}, {"nforum_posts": 0, "forum_active": 0}),
    ({"nforum_posts": -1}, {"nforum_posts": -1, "forum_active": 0}),
    ({"nforum_posts": 3}, {"forum_active": 1}),
    ({"completed_or_not": 2}, {"completed_or_not": 2}),
    ({"viewed": None, "e_value": None}, {"viewed": None, "e_value": None}),
    ({"grade": " 1e-2 "}, {"grade": 0.01}),
    ({"grade": "0,75"}, {"grade": 0}),
    ({"grade": "NaN"}, {"grade": 0}),
    ({"ndays_act": 0}, {"video_per_day": 0, "events_per_day": 0}),
    (
        {},
        {
            "active_span_days": 10,
            "video_per_day": 0.5,
            "events_per_day": 2.5,
            "gender_bin": 1,
        },
    ),
    ({"last_event_di": "28/2/24"}, {"active_span_days": -2}),
    ({"start_time_di": "2024-03-01"}, {"start_dt": None, "active_span_days": 0}),
    ({"gender": "M"}, {"gender_bin": 0}),
    ({"gender": None}, {"gender_bin": 0}),
]


def test_cleaning_and_feature_rules_produce_expected_values(spark):
    records = [
        record(row_id, **overrides)
        for row_id, (overrides, _) in enumerate(REPAIR_CASES)
    ]
    rows = (
        engagement_features(make_dataframe(spark, records)).orderBy("row_id").collect()
    )
    for row, (overrides, expected) in zip(rows, REPAIR_CASES, strict=True):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected
        ), overrides


def test_parses_only_valid_dates_in_exact_format(spark):
    expected = {
        "4/3/24": date(2024, 3, 4),
        "29/02/00": date(2000, 2, 29),
        "1/1/99": date(2099, 1, 1),
        **dict.fromkeys(["29/2/23", "31/4/24", "0/1/24", "1/13/24"]),
        **dict.fromkeys(
            ["4/3/2024", "4/3/4", "004/3/24", "4/3/24\n", " 4/3/24", "", None]
        ),
    }
    input_df = make_dataframe(spark, [record(start_time_di=text) for text in expected])
    parsed_df = input_df.select("start_time_di", day_month_year(col("start_time_di")))
    assert dict(parsed_df.collect()) == expected


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(
        read_table(spark, awkward_dir, "learner_records"), CLEANING_RULES
    )
    assert_same_rows(clean(cleaned_df, CLEANING_RULES).collect(), cleaned_df.collect())


def test_every_record_is_retained_or_quarantined_with_all_columns(
    spark, awkward_dir, tmp_path
):
    valid_df = preparation.clean_table(spark, awkward_dir).select("row_id")
    quality.rejected_records(spark, awkward_dir, str(tmp_path))
    quarantine_df = read_table(spark, str(tmp_path), "rejected_records")
    assert quarantine_df.columns == [*COLUMNS, "reasons"]
    input_df = read_table(spark, awkward_dir, "learner_records").select("row_id")
    assert_same_rows(
        valid_df.union(quarantine_df.select("row_id")).collect(), input_df.collect()
    )


def test_rejection_reasons_list_all_failed_rules_in_order(spark):
    invalid_df = make_dataframe(
        spark, [record(completed_or_not=None, ndays_act=-1, nevents=None)]
    )
    assert (
        get_rejected_rows(invalid_df, CLEANING_RULES).first().reasons
        == "null_label,negative_days,null_events"
    )


def test_error_lists_all_missing_columns(spark, tmp_path):
    write_table(
        make_dataframe(spark, [record()]).drop("nevents", "grade"),
        str(tmp_path),
        "learner_records",
    )
    with pytest.raises(MissingColumnError, match="nevents, grade"):
        preparation.clean_table(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job", [preparation.clean_table, preparation.training_set_export]
)
def test_rerun_overwrites_output_table(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path / "out"))
    single_record_dir = write_tables(tmp_path / "in", {"learner_records": [record()]})
    assert job(spark, single_record_dir, str(tmp_path / "out")).count() == 1


def test_custom_rules_support_other_schemas(spark):
    visits_df = spark.createDataFrame(
        [(1, 4, -99, "03.01.2024", date(2024, 1, 9)), (None, 1, 1, None, None)],
        "renewed int, weeks int, visits int, joined string, seen date",
    )
    cleaning_rules = CleaningRules(
        "renewed", ["weeks"], {"visits": [-99]}, {"visits": 2}
    )
    feature_rules = FeatureRules(
        dates={"first": "joined", "last": "seen"},
        parse_date=partial(try_to_date, format="dd.MM.yyyy"),
        spans={"tenure": ("first", "last")},
        rates={"pace": ("visits", "weeks")},
    )
    result_df = add_features(clean(visits_df, cleaning_rules), feature_rules)
    assert result_df.select("tenure", "pace").collect() == [(6, 0.5)]
