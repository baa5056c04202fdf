"""Rule-based data cleaning. One rule set defines the valid rows, rejected rows and report."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from finishline.functions.numbers import parse_decimal
from finishline.functions.scores import is_binary
from finishline.runtime import require_columns


@dataclass(frozen=True)
class CleaningRules:
    """Rules for dropping invalid rows and imputing missing values.

    Attributes:
        label: the label column; rows with a null label are dropped.
        non_negative: count columns that must be non-null and at least 0, or the row is dropped.
        placeholders: per column, sentinel values that the source uses for null.
        defaults: per column, the fill value for nulls and placeholders.
        numeric_text: string columns to parse as numbers, with a default for unparseable values.
        short_names: optional column aliases used in rejection reasons and reports.
    """

    label: str
    non_negative: Sequence[str] = ()
    placeholders: Mapping[str, Sequence[int | float | str]] = field(
        default_factory=dict
    )
    defaults: Mapping[str, int | float | str] = field(default_factory=dict)
    numeric_text: Mapping[str, float] = field(default_factory=dict)
    short_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def measures(self) -> list[str]:
        """All columns referenced by the rules, excluding the label."""
        return [
            *self.non_negative,
            *self.placeholders,
            *self.defaults,
            *self.numeric_text,
        ]

    def short_name(self, column: str) -> str:
        return self.short_names.get(column, column)

    def accepts(self, need_label: bool = True) -> Column:
        """Return a never-null filter for valid rows, written to allow predicate pushdown."""
        checks = [
            col(name).isNotNull() & (col(name) >= 0) for name in self.non_negative
        ]
        if need_label:
            checks.append(col(self.label).isNotNull())
        return reduce(operator.and_, checks, lit(True))

    def violations(self) -> dict[str, Column]:
        """Map each rejection reason to its condition, in reporting order."""
        conditions = {f"null_{self.short_name(self.label)}": col(self.label).isNull()}
        for name in self.non_negative:
            conditions[f"null_{self.short_name(name)}"] = col(name).isNull()
            conditions[f"negative_{self.short_name(name)}"] = col(name) < 0
        return conditions


def clean(rows: DataFrame, rules: CleaningRules, need_label: bool = True) -> DataFrame:
    """Drop invalid rows, then impute and parse values in the rest. Cleaning is idempotent.

    Scoring passes ``need_label=False`` because it needs valid measures but no label.
    """
    require_columns(
        rows, ([rules.label] if need_label else []) + rules.measures, "cleaning"
    )
    return (
        rows.filter(rules.accepts(need_label))
        .transform(null_placeholders, rules.placeholders)
        .transform(fill_defaults, rules.defaults)
        .transform(text_to_numbers, rules.numeric_text)
    )


def null_placeholders(
    rows: DataFrame, placeholders: Mapping[str, Sequence]
) -> DataFrame:
    """Replace each column's placeholder values with null."""
    return rows.withColumns(
        {
            name: when(~col(name).isin(*values), col(name))
            for name, values in placeholders.items()
        }
    )


def fill_defaults(
    rows: DataFrame, defaults: Mapping[str, int | float | str]
) -> DataFrame:
    """Fill nulls, and NaNs in floating-point columns, with each column's default."""
    return rows.fillna(dict(defaults)) if defaults else rows


def text_to_numbers(rows: DataFrame, defaults: Mapping[str, float]) -> DataFrame:
    """Parse each column as a finite double, falling back to its default."""
    return rows.withColumns(
        {
            name: coalesce(_as_number(name), lit(default))
            for name, default in defaults.items()
        }
    )


def get_rejected_rows(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw rows that :func:`clean` drops, listing all violations in ``reasons``."""
    require_columns(rows, [rules.label, *rules.non_negative], "cleaning")
    reasons = [
        when(condition, reason) for reason, condition in rules.violations().items()
    ]
    return rows.filter(~rules.accepts()).withColumn("reasons", concat_ws(",", *reasons))


def compute_cleaning_counts(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row with the row counts before and after cleaning and the matches per rule.

    Runs in a single pass. Each rejection reason is counted independently over all rows, while
    value replacements are counted over valid rows only.
    """
    require_columns(rows, [rules.label, *rules.measures], "cleaning")
    is_valid = rules.accepts()
    short_name = rules.short_name
    valid_row_conditions = {
        **{
            f"placeholder_{short_name(name)}": col(name).isin(*values)
            for name, values in rules.placeholders.items()
        },
        **{f"null_{short_name(name)}": col(name).isNull() for name in rules.defaults},
        **{
            f"defaulted_{short_name(name)}": _as_number(name).isNull()
            for name in rules.numeric_text
        },
        f"odd_{short_name(rules.label)}": ~is_binary(rules.label),
    }
    conditions = {**rules.violations(), "dropped": ~is_valid, "kept": is_valid}
    for name, condition in valid_row_conditions.items():
        conditions.setdefault(name, is_valid & condition)
    return rows.agg(
        count("*").alias("n_raw"),
        *(
            count_if(condition).alias(f"n_{name}")
            for name, condition in conditions.items()
        ),
    )


def _as_number(name: str) -> Column:
    return parse_decimal(col(name).cast("string"))
