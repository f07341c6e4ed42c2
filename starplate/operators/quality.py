"""Named data quality rules, with operators to drop, quarantine and count failing rows.

A rule is a SQL predicate. A row passes only if it evaluates to true, so null counts as a failure.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starplate.functions.sql import Value, labels_where, literal, quoted

Rules = Mapping[str, str]


def not_null(column: str) -> str:
    """Return a rule requiring ``column`` to be non-null. Empty strings pass."""
    return f"{quoted(column)} IS NOT NULL"


def equals(column: str, value: Value) -> str:
    """Return a rule requiring ``column`` to equal ``value``."""
    return f"{quoted(column)} = {literal(value)}"


def matches(column: str, pattern: str) -> str:
    """Return a rule requiring ``column``, cast to string, to contain a match for the regex ``pattern``."""
    return f"CAST({quoted(column)} AS STRING) RLIKE {literal(pattern)}"


def at_most(column: str, limit: Value) -> str:
    """Return a rule requiring ``column`` to be less than or equal to ``limit``."""
    return f"{quoted(column)} <= {literal(limit)}"


def passes_all(rules: Rules, null_passes: bool = False) -> str:
    """Return a predicate requiring every rule to pass. With ``null_passes``, a null result also passes."""
    template = "({}) IS NOT FALSE" if null_passes else "({})"
    return " AND ".join(template.format(rule) for rule in rules.values()) or "true"


def expect_or_drop(df: DataFrame, rules: Rules, null_passes: bool = False) -> DataFrame:
    """Return the rows that pass every rule, using a single filter that Spark pushes down to the scan."""
    return df.filter(passes_all(rules, null_passes))


def get_quarantined_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that ``expect_or_drop`` drops, with the names of all failed rules in ``failed_rules``."""
    failed_rules = labels_where(
        {name: f"({rule}) IS NOT TRUE" for name, rule in rules.items()}
    )
    return df.filter(f"({passes_all(rules)}) IS NOT TRUE").withColumn(
        "failed_rules", failed_rules
    )


def expectation_report(
    df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``passed`` and ``failed`` rows per ``rule`` and group in one scan. Supports streaming DataFrames."""
    pass_counts = ", ".join(
        f"{literal(name)}, count_if({rule})" for name, rule in rules.items()
    )
    totals = df.groupBy(*by).agg(
        expr("count(*) AS checked"), expr(f"map({pass_counts}) AS passes")
    )
    per_rule = totals.selectExpr(*by, "checked", "explode(passes) AS (rule, passed)")
    return per_rule.selectExpr(*by, "rule", "passed", "checked - passed AS failed")
