"""Map values to scores and labels. Rules are evaluated in order and the first match is used."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starplate.functions.sql import Value, literal, literals


def map_values(
    value: str, mapping: Mapping[Value, Value], default: Value = None
) -> Column:
    """Map values by exact match. Unmatched values, including null, return ``default``."""
    entries = literals(item for pair in mapping.items() for item in pair)
    return expr(
        f"coalesce(try_element_at(map({entries}), {value}), {literal(default)})"
    )


def classify_contains(
    text: str, labels: Mapping[str, Value], default: Value = None
) -> Column:
    """Return the label of the first substring that the text contains (case-sensitive)."""
    return _first_matching_label(
        {
            f"contains({text}, {literal(substring)})": label
            for substring, label in labels.items()
        },
        default,
    )


def classify_regex(
    text: str, labels: Mapping[str, Value], default: Value = None
) -> Column:
    """Return the label of the first regex that matches anywhere in the text."""
    return _first_matching_label(
        {
            f"{text} RLIKE {literal(pattern)}": label
            for pattern, label in labels.items()
        },
        default,
    )


def _first_matching_label(labels: Mapping[str, Value], default: Value) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in labels.items()
    )
    return expr(f"CASE {branches} ELSE {literal(default)} END")
