"""Row-level feature derivation. No shuffles are needed, so it also works on streaming DataFrames."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, log1p, to_date, try_to_date

from finishline.functions.dates import span_days
from finishline.functions.numbers import indicator, ratio_or_zero
from finishline.functions.sql_text import quote_identifier
from finishline.runtime import require_columns


@dataclass(frozen=True)
class FeatureRules:
    """Definitions of the derived features. Each mapping is keyed by output column name.

    Attributes:
        dates: the column to convert to a date; strings are parsed with ``parse_date``.
        spans: the start and end date columns, which may come from ``dates``.
        rates: the numerator and denominator columns; the rate is 0 unless the latter is positive.
        logs: a count column, transformed to ``ln(1 + count)``.
        positive_flags: a count column, flagged when greater than 0.
        category_flags: a column and the exact value to flag.
    """

    dates: Mapping[str, str] = field(default_factory=dict)
    parse_date: Callable[[Column], Column] = try_to_date
    spans: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    rates: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    logs: Mapping[str, str] = field(default_factory=dict)
    positive_flags: Mapping[str, str] = field(default_factory=dict)
    category_flags: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def inputs(self) -> list[str]:
        operand_cols = [
            name
            for pair in (*self.spans.values(), *self.rates.values())
            for name in pair
        ]
        return [
            *self.dates.values(),
            *(name for name in operand_cols if name not in self.dates),
            *self.logs.values(),
            *self.positive_flags.values(),
            *(name for name, _ in self.category_flags.values()),
        ]


def add_features(df: DataFrame, rules: FeatureRules) -> DataFrame:
    """Add the derived feature columns. Unparseable dates become null and yield a span of 0."""
    require_columns(df, rules.inputs, "feature derivation")
    string_cols = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    date_exprs = {
        name: (rules.parse_date if source.lower() in string_cols else to_date)(
            col(source)
        )
        for name, source in rules.dates.items()
    }
    feature_exprs = {
        **{
            name: span_days(*map(col, date_cols))
            for name, date_cols in rules.spans.items()
        },
        **{
            name: ratio_or_zero(*map(col, operands))
            for name, operands in rules.rates.items()
        },
        **{name: log1p(source) for name, source in rules.logs.items()},
        **{
            name: indicator(col(source) > 0)
            for name, source in rules.positive_flags.items()
        },
        **{
            name: indicator(col(source) == value)
            for name, (source, value) in rules.category_flags.items()
        },
    }
    return df.withColumns(date_exprs).withColumns(feature_exprs)


def all_finite(features: Sequence[str]) -> Column:
    """Return a non-null predicate that is true when no feature is null, NaN or infinite."""
    checks = (
        f"abs(double({quote_identifier(name)})) < double('inf')" for name in features
    )
    return expr(f"coalesce({' AND '.join(checks)}, false)")
