"""End-to-end tests for the completion study on CSV input and for the CLI."""

import pytest

from finishline import cli
from finishline.errors import MissingClassError
from finishline.learners import LABEL
from finishline.models.logistic import LogisticModel
from finishline.plans import quality_sql, reports_sql, sampling_sql
from finishline.plans.study import completion_study
from finishline.sources.tables import read_table
from tests import awkward
from tests.awkward import record, write_csv, write_tables
from tests.brute_force import (
    ReferenceLogisticModel,
    compute_metrics,
    split_train_test,
    read_usable_rows,
)
from tests.comparing import assert_matches_sql, run_sql

SQL_BY_TABLE = {
    "cleaning_report": quality_sql.CLEANING_REPORT,
    "class_weights": sampling_sql.CLASS_WEIGHTS,
    "label_distribution": reports_sql.LABEL_DISTRIBUTION,
    "motivation_pivot": reports_sql.MOTIVATION_PIVOT,
    "course_pivot": reports_sql.COURSE_PIVOT,
    "correlation_matrix": reports_sql.CORRELATION_MATRIX,
    "activity_histogram": reports_sql.ACTIVITY_HISTOGRAM,
}

# CSV cannot distinguish an empty string from null.
RECORDS = [
    {name: None if value == "" else value for name, value in row.items()}
    for row in awkward.generate_tables()["learner_records"]
]


def test_study_overwrites_tables_and_matches_summary(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "typed", {"learner_records": RECORDS})
    completion_study(
        spark,
        write_csv(tmp_path / "old.csv", RECORDS[:300]),
        output_dir,
        split="random",
    )
    summary = completion_study(
        spark, write_csv(tmp_path / "new.csv", RECORDS), output_dir
    ).first()
    with pytest.raises(MissingClassError):
        completion_study(
            spark, write_csv(tmp_path / "dropout.csv", [record()]), output_dir
        )

    train, test = split_train_test(read_usable_rows(data_dir))
    expected = compute_metrics(test[LABEL], ReferenceLogisticModel(train)(test))
    expected |= {"n_loaded": len(RECORDS), "n_train": len(train), "n_test": len(test)}
    assert {name: summary[name] for name in expected} == pytest.approx(
        expected, abs=0.005
    )
    weights = [summary.weight_dropout, summary.weight_completed]
    assert weights == pytest.approx(train.groupby(LABEL).weight.first().tolist())
    for name, sql in SQL_BY_TABLE.items():
        assert_matches_sql(read_table(spark, output_dir, name), data_dir, sql)

    def fetch_first_row(sql: str):
        return run_sql(output_dir, sql).fetchall()[0]

    assert fetch_first_row("FROM study_summary") == summary
    assert fetch_first_row("SELECT n_kept FROM cleaning_report") == (summary.n_clean,)
    assert fetch_first_row("SELECT count(*), max(n_rows) FROM column_profile") == (
        19,
        summary.n_loaded,
    )
    assert fetch_first_row("SELECT sum(n_rows) FROM confusion_matrix") == (
        summary.n_test,
    )
    assert fetch_first_row("SELECT max(tp + fp) FROM roc_curve") == (summary.n_test,)
    assert fetch_first_row("FROM metrics_summary WHERE metric = 'roc_auc'") == (
        "roc_auc",
        summary.roc_auc,
    )
    assert fetch_first_row("SELECT feature FROM feature_importance WHERE is_top") == (
        summary.top_feature,
    )
    assert LogisticModel.load(spark, output_dir).n_train == summary.n_train


def test_cli_runs_study_on_csv_with_reordered_columns(spark, tmp_path, capsys):
    typed_records = run_sql(
        write_tables(tmp_path, {"learner_records": RECORDS}), "FROM learner_records"
    )
    reordered = typed_records.df().sort_index(axis="columns").rename(columns=str.title)
    reordered.to_csv(tmp_path / "other.csv", index=False)
    options = [
        "--by-header",
        "--split",
        "stratified",
        "--output-dir",
        str(tmp_path / "out"),
    ]

    assert cli.main(["completion_study", str(tmp_path / "other.csv"), *options]) == 0
    assert "top_feature" in capsys.readouterr().out
    pivot_df = read_table(spark, str(tmp_path / "out"), "course_pivot")
    assert_matches_sql(pivot_df, str(tmp_path), reports_sql.COURSE_PIVOT)


def test_cli_passes_options_and_saves_result(spark, sample_dir, tmp_path):
    arguments = [
        "at_risk_learners",
        sample_dir,
        "--per-course",
        "2",
        "--save-to",
        str(tmp_path),
    ]
    assert cli.main(arguments) == 0
    assert set(run_sql(str(tmp_path), "FROM at_risk_learners").df().risk_rank) == {1, 2}


def test_cli_reports_invalid_input_without_traceback(spark, empty_dir, capsys):
    assert cli.main(["train_completion_model", empty_dir]) == 1
    assert "training needs both classes" in capsys.readouterr().err
    assert cli.main(["course_pivot", f"{empty_dir}/nowhere"]) == 1
    assert "nowhere/learner_records.parquet" in capsys.readouterr().err


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert (
        {"completion_study", "stream_scoring"}
        <= cli.discover_jobs().keys()
        <= set(help_words)
    )
