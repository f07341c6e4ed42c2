"""Helpers for quoting identifiers and literals in SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape "${name}" because Spark applies variable substitution before parsing.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return repr(value)


def literals(values: Iterable[Value]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, like ``selectExpr``, for use in ``agg``."""
    return [expr(expression) for expression in expressions]


def labels_where(conditions: Mapping[str, str]) -> Column:
    """Return the labels whose condition is true, in input order. The array may be empty but is never null."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN {literal(label)} END"
        for label, condition in conditions.items()
    )
    return expr(f"array_compact(array({cases}))")
