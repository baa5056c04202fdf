"""Feature drift detection between a model's training baseline and current data."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, expr, lit, log, zip_with

from finishline.operators.distributions import (
    compute_exact_percentiles,
    unpivot_values,
    unpivoted_column_name,
)
from finishline.runtime import cached, materialise

_DECILES = range(10, 100, 10)

# Lower bound on a bin's share, to avoid taking the logarithm of zero for empty bins.
_MIN_BIN_SHARE = 1e-4


def compute_psi(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (``psi``) per column and group of ``current``.

    Finite values are binned at the baseline's exact deciles. A value that spans several deciles
    gets its own bin, so drift away from it is detected in either direction. A PSI above about
    0.25 is commonly treated as significant drift. Both broadcast tables have one row per column.
    """
    with cached(
        unpivot_values(baseline, [], columns).groupBy("place", "value").count()
    ) as counts:
        edges = materialise(compute_exact_percentiles(counts, ["place"], _DECILES))
        expected = materialise(
            _compute_bin_shares(counts, [], edges).selectExpr("place", "shares AS was")
        )
    current_values = unpivot_values(current, by, columns).withColumn("count", lit(1))
    observed = _compute_bin_shares(current_values, by, edges)
    psi_terms = zip_with(
        "shares", "was", lambda curr, base: (curr - base) * log(curr / base)
    )
    return observed.join(broadcast(expected), "place").select(
        *by,
        unpivoted_column_name(columns).alias("feature"),
        "n_rows",
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )


def _compute_bin_shares(
    counts: DataFrame, by: Sequence[str], edges: DataFrame
) -> DataFrame:
    edge_cols = [f"p{percent}" for percent in _DECILES]
    edge_checks = [
        f"int(value > {edge} OR value >= {next_edge})"
        for edge, next_edge in pairwise(edge_cols)
    ]
    bin_index_sql = " + ".join([*edge_checks, f"int(value > {edge_cols[-1]})"])
    shares_sql = ", ".join(
        f"greatest(sum(if(bin_no = {bin_index}, count, 0)) / sum(count), {_MIN_BIN_SHARE}D)"
        for bin_index in range(len(_DECILES) + 1)
    )
    return (
        counts.filter(col("value").isNotNull())
        .join(broadcast(edges), "place")
        .withColumn("bin_no", expr(bin_index_sql))
        .groupBy(*by, "place")
        .agg(
            F.sum("count").alias("n_rows"), expr(f"array({shares_sql})").alias("shares")
        )
    )
