"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from finishline.plans import events, outlook, quality, reports, sampling, scorecard

# Matches the initial plan that adaptive query execution replaced: its heading and indented body.
_INITIAL_PLAN = re.compile(
    r"^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*", re.MULTILINE
)

ONE_PASS_JOBS = [
    quality.column_profile,
    quality.cleaning_report,
    quality.repeated_enrolments,
    quality.placeholder_value_scan,
    quality.leakage_report,
    quality.csv_schema_inference,
    reports.label_distribution,
    reports.course_pivot,
    reports.course_motivation_totals,
    reports.correlation_matrix,
    reports.activity_histogram,
    scorecard.metrics_summary,
    scorecard.segment_metrics,
    scorecard.roc_curve,
    scorecard.precision_recall_curve,
    scorecard.threshold_sweep,
    outlook.weekly_retention,
    events.ingestion_rate,
    events.ingestion_peak,
    events.activity_counters,
]


@pytest.fixture
def final_plan(spark, split_dir, settings, capsys):
    """Provide a function that runs a job and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": 1000})

    def run_and_explain(job) -> str:
        result_df = job(spark, split_dir)
        result_df.collect()
        capsys.readouterr()
        result_df.explain()
        return _INITIAL_PLAN.sub("", capsys.readouterr().out)

    return run_and_explain


@pytest.fixture(scope="module")
def split_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Write the edge-case tables with one file per core to mimic a large table's layout."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("learner_records", "activity_events", "export_lines"):
        df = spark.read.parquet(f"{awkward_dir}/{name}.parquet")
        repartitioned_df = df.repartition(spark.sparkContext.defaultParallelism)
        repartitioned_df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("job", ONE_PASS_JOBS)
def test_plan_has_single_scan_and_no_cross_joins_or_python_udfs(final_plan, job):
    plan = final_plan(job)
    assert plan.count("FileScan") == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_csv_audit_shuffles_digests_instead_of_text(final_plan):
    plan = final_plan(quality.csv_file_audit)
    assert "hashpartitioning(digest" in plan and "line_text" not in plan


def test_subtotals_expand_aggregates_instead_of_learner_rows(final_plan):
    plan = final_plan(reports.course_motivation_totals)
    assert not re.search(r"Expand .*learner_id", plan)
    assert len(re.findall(r"\bSort \[", plan)) == 2
    assert "partial_count" in plan[plan.rindex("Exchange") :]


def test_scores_are_aggregated_before_exploding_by_dimension(final_plan):
    plan = re.sub(r"#\d+L?", "", final_plan(scorecard.segment_metrics))
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == [
        "place, segment",
        "place, segment, _score_band",
        "course_id, motivation_label, gender, completed_or_not, score",
    ]
    assert "partial_count" in plan[plan.rindex("Exchange") :]


def test_scan_uses_predicate_pushdown_and_column_pruning(final_plan):
    plan = final_plan(reports.motivation_pivot)
    filters, schema = re.search(
        r"PushedFilters: (.*), ReadSchema: struct<(.*)>", plan
    ).groups()
    assert (
        "IsNotNull(completed_or_not)" in filters
        and "GreaterThanOrEqual(nevents,0)" in filters
    )
    assert (
        schema
        == "completed_or_not:int,ndays_act:bigint,nevents:bigint,motivation_label:string"
    )


@pytest.mark.parametrize(
    "job",
    [
        sampling.weighted_rows,
        sampling.train_test_split,
        sampling.stratified_split,
        sampling.record_sample,
        sampling.downsample_majority,
        sampling.oversample_minority,
        scorecard.linear_score,
    ],
)
def test_row_level_results_are_not_shuffled(final_plan, job):
    assert not re.search(r"\bExchange\b", final_plan(job))


@pytest.mark.parametrize(
    "job", [scorecard.at_risk_learners, quality.placeholder_value_scan]
)
def test_top_k_limit_is_applied_before_shuffle(final_plan, job):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(job))
