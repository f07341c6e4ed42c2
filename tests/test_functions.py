"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from starplate.functions.dates import is_before, utc_date
from starplate.functions.keys import hash_key
from starplate.functions.slots import any_matches
from starplate.functions.sql import literal, quoted
from starplate.functions.text import chain_name, word_bigrams
from starplate.operators.dimensions import date_dimension
from starplate.plans import chicago
from tests.compare import as_tuples, assert_same_rows
from tests.rows import table


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression on the ``value`` column maps each input to its expected output."""

    def assert_evaluates_to(
        expression, expected: dict, data_type: str = "string"
    ) -> None:
        df = table(spark, [(value,) for value in expected], value=data_type)
        assert dict(as_tuples(df.select("value", expression))) == expected

    return assert_evaluates_to


def test_hash_key_propagates_null_unless_placeholder_is_set(check):
    check(hash_key(["1", "value"], "|"), {"a": sha256(b"1|a").hexdigest(), None: None})
    check(
        hash_key(["1", "value"], null_as="NA"),
        dict.fromkeys(["NA", None], sha256(b"1||NA").hexdigest()),
    )


def test_inspection_category_follows_precedence_and_is_case_sensitive(check):
    expected = {
        "License Complaint": "Complaint",
        "License Canvass": "Canvass",
        "complaint": "Other",
        None: "Other",
    }
    check(chicago.inspection_category("value"), expected)


def test_severity_ignores_ascii_case_only(check):
    lookalikes = [
        "CR\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}TICAL",
        "\N{LATIN SMALL LETTER LONG S}erious",
    ]
    expected = {
        "serious PRIORITY": "Critical",
        "non-Critical": "Critical",
        "SERIOUSLY": "Serious",
        None: "Minor",
    }
    check(chicago.severity("value"), expected | dict.fromkeys(lookalikes, "Minor"))


def test_keyword_does_not_match_across_slots(check):
    check(
        any_matches(["'ur'", "value"], ["urgent"]),
        {"gent": False, "Urgently": True, None: None},
    )


def test_chain_name_normalizes_whitespace_and_strips_one_store_number(check):
    expected = {
        " Taco\N{NO-BREAK SPACE}\thut #12 ": "TACO HUT",
        "A #1 #2": "A #1",
        "#7": "",
        "A #B": "A #B",
    }
    check(chain_name("value"), expected)


def test_bigrams_overlap_and_stop_at_punctuation(check):
    check(
        word_bigrams("value"),
        {"Ice bin lid; dirty floor": ["ice bin", "bin lid", "dirty floor"], "leak": []},
    )


def test_date_functions_use_utc_regardless_of_session_time_zone(check):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
    ]
    check(
        utc_date("value"),
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )
    check(
        is_before("value", timestamps[1]),
        dict(zip(timestamps, [True, False])),
        "timestamp",
    )
    with pytest.raises(ValueError, match="no time zone"):
        is_before("value", datetime(2024, 1, 1))


def test_date_dimension_uses_iso_week_and_calendar_year(spark):
    dates_df = table(
        spark, [(date(2021, 1, 1),), (date(2024, 12, 30),)] * 2, day="date"
    )
    dim_date_df = date_dimension(dates_df, "day").select(
        "date_key", "year", "month_name", "week_of_year"
    )
    assert_same_rows(
        dim_date_df, [(20210101, 2021, "January", 53), (20241230, 2024, "December", 1)]
    )


def test_sql_quoting_escapes_identifiers_and_literals(spark):
    special_chars = "it's a `b`.c \\ \n"
    df = spark.range(1).select(expr(literal(special_chars)).alias(special_chars))
    assert df.selectExpr(quoted(special_chars)).first().asDict() == {
        special_chars: special_chars
    }
