"""Tests for order statistics and per-group joins, including code paths only used at scale."""

import random
import sys
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from finishline.operators import joins, ordering
from finishline.operators.correlation import (
    compute_pairwise_correlations,
    compute_univariate_metrics,
)
from finishline.plans import scorecard, scorecard_sql
from finishline.runtime import create_small_dataframe
from tests.brute_force import pairwise_roc_auc
from tests.comparing import assert_matches_sql, assert_same_rows

rng = random.Random(3)

INTEGERS = [
    -(2**63),
    2**63 - 1,
    *[7] * 60,
    *range(-20, 20),
    *(7 + 2**bit for bit in range(62)),
]
DOUBLES = [
    *(
        sign * size
        for sign in (1, -1)
        for size in (0.0, 5e-324, 1e-300, sys.float_info.max)
    ),
    *(1 + step * sys.float_info.epsilon for step in range(30)),
    *(rng.gauss(0, 1) for _ in range(50)),
    *[0.25] * 60,
]


@pytest.mark.parametrize("broadcast_rows", [1000, 1], ids=["broadcast", "salted"])
@pytest.mark.parametrize(
    "values, kind, levels",
    [
        (INTEGERS, "long", ordering.integer_levels),
        (DOUBLES, "double", ordering.double_levels),
    ],
    ids=["integers", "doubles"],
)
def test_ranks_are_exact_in_large_buckets(
    spark, monkeypatch, values, kind, levels, broadcast_rows
):
    monkeypatch.setattr(ordering, "SORTABLE_ROWS", 3)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    groups = {"hot": sorted(values), None: sorted(values[::9])}
    pairs = [
        (name, value) for name, group_values in groups.items() for value in group_values
    ]
    ranks = [0, 1, 2, 9, 40, 100, len(values) - 8, len(values), len(values) + 1]

    df = create_small_dataframe(spark, pairs, f"name string, value {kind}").repartition(
        5
    )
    actual = ordering.find_values_at_ranks(
        df, ["name"], levels("value"), lambda size: lit(ranks)
    )

    assert actual.is_small == (broadcast_rows > 1)
    expected = [
        (name, rank, group_values[rank - 1])
        for name, group_values in groups.items()
        for rank in ranks
        if 1 <= rank <= len(group_values)
    ]
    assert_same_rows(actual.table.select("name", "rank", "value").collect(), expected)


def test_score_deciles_split_ties_exceeding_sort_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(ordering, "SORTABLE_ROWS", 10)
    deciles_df = scorecard.score_deciles(spark, awkward_dir)
    assert_matches_sql(deciles_df, awkward_dir, scorecard_sql.SCORE_DECILES)


def test_running_totals_accumulate_across_buckets(spark):
    values = sorted(
        {0.0, 1.0, *(round(rng.random() ** 6, 9) for _ in range(300))}, reverse=True
    )
    counts = [rng.randrange(4) for _ in values]
    counts_df = create_small_dataframe(
        spark, zip(values, counts), "value double, n long"
    )
    totals_df = ordering.with_descending_totals(counts_df, "value", ["n"])
    assert_same_rows(
        totals_df.select("value", "through_n", "next_n", "total_n").collect(),
        zip(
            values, accumulate(counts), [*counts[1:], None], [sum(counts)] * len(values)
        ),
    )


def test_skewed_group_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    df = spark.range(8000).select("id", when(col("id") < 10, "cold").alias("name"))
    joined_df = joins.with_group_aggregates(
        df, ["name"], "id", [count("*").alias("size")]
    )
    actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert actual["size"].value_counts().to_dict() == {7990: 7990, 10: 10}
    assert actual.task.value_counts().max() < len(actual) / 3


def test_roc_auc_is_exact_for_nearly_equal_values(spark):
    rows = pd.DataFrame({"value": [value for value in DOUBLES if abs(value) < 1e9]})
    rows["label"] = [rng.randrange(2) for _ in rows.index]
    metrics = compute_univariate_metrics(
        spark.createDataFrame(rows), "label", ["value"]
    ).first()
    assert metrics.roc_auc == pytest.approx(
        pairwise_roc_auc(rows.label, rows.value.rank())
    )
    assert metrics.correlation == pytest.approx(rows.value.corr(rows.label))


def test_correlations_are_numerically_stable_with_large_offset(spark):
    baseline = pd.DataFrame(
        {name: [rng.randrange(100) for _ in range(200)] for name in "ab"}
    )
    shifted_df = spark.createDataFrame(
        (baseline + 10**9).assign(constant=0.1)
    ).repartition(7)
    matrix = compute_pairwise_correlations(shifted_df, shifted_df.columns).collect()
    actual = {(row.column_a, row.column_b): row.correlation for row in matrix}
    assert actual["a", "b"] == pytest.approx(baseline.a.corr(baseline.b), abs=1e-8)
    assert actual["a", "constant"] is None and actual["constant", "constant"] is None


@pytest.mark.parametrize(
    "wide", ["text", "array(text)", "map(1, text)", "struct(text)"]
)
def test_lookup_exceeding_broadcast_byte_limit_is_not_collected(
    spark, monkeypatch, wide
):
    df = (
        spark.range(10)
        .withColumn("text", lit("x" * 1000))
        .selectExpr("id", f"{wide} AS wide")
    )
    assert joins.Lookup.of(df).is_small
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5000)
    monkeypatch.setattr(
        type(df), "toArrow", lambda _: pytest.fail("rows were collected")
    )
    lookup = joins.Lookup.of(df)
    assert not lookup.is_small and lookup.table.count() == 10
