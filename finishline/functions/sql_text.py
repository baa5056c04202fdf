"""Spark SQL string helpers for expressions that apply a formula to many columns.

Parsing a SQL expression takes one JVM call, whereas each Column operator takes several.
"""


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a full-precision SQL double. A bare numeric literal would be parsed as a decimal."""
    return f"double('{float(value)!r}')"
