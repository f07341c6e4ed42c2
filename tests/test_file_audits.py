"""Tests for audits of files pending ingestion, verified against Python's CSV parser."""

from collections import Counter, defaultdict

from starplate.audits import files, queries
from starplate.sources.csv_chunks import explode_numbered_records
from starplate.sources.feeds import CHICAGO, FEEDS
from tests import by_hand
from tests.compare import assert_same_rows


def parsed_files(data_dir: str) -> list[tuple]:
    """Return (feed, file name, header, records) for each file pending ingestion."""
    return [
        (feed, name, *by_hand.parse_csv(text))
        for feed in FEEDS
        for name, text in by_hand.read_feed_files(data_dir, feed).items()
    ]


def test_header_drift(spark, either_data):
    expected = []
    for feed, name, header, records in parsed_files(either_data):
        expected_columns, actual_columns = list(feed.header), header or []
        if not actual_columns:
            status = "empty"
        elif sorted(actual_columns) == sorted(expected_columns):
            status = "standard" if actual_columns == expected_columns else "reordered"
        else:
            status = "changed"
        missing = [
            column for column in expected_columns if column not in actual_columns
        ]
        added = [column for column in actual_columns if column not in expected_columns]
        expected.append((feed.name, name, status, missing, added, len(records)))
    assert_same_rows(queries.csv_header_drift(spark, either_data), expected)


def test_malformed_records(spark, either_data):
    expected = []
    for feed, name, header, records in parsed_files(either_data):
        for number, fields in enumerate(
            records if header == list(feed.header) else [], start=1
        ):
            invalid = {
                column: field
                for column, field in zip(header, fields)
                if field and by_hand.typed(field, feed.header[column]) is None
            }
            problem = "bad_value" if invalid else None
            if len(fields) != len(header):
                problem = (
                    "too_few_fields" if len(fields) < len(header) else "too_many_fields"
                )
            if problem:
                expected.append(
                    (
                        feed.name,
                        name,
                        number,
                        len(fields),
                        problem,
                        list(invalid),
                        list(invalid.values()),
                    )
                )
    assert_same_rows(queries.csv_malformed_records(spark, either_data), expected)


def test_inferred_schema(spark, either_data, awkward_data):
    file_counts, values = Counter(), defaultdict(list)
    for feed, _, header, records in parsed_files(either_data):
        file_counts.update({(feed.name, column) for column in header or ()})
        for fields in records:
            for column, field in zip(header, fields):
                values[feed.name, column] += [field] if field else []

    def infer_type(fields: list[str]) -> str:
        dtypes = ("int", "bigint", "double", "date", "boolean")
        compatible = (
            dtype
            for dtype in dtypes
            if fields and None not in [by_hand.typed(field, dtype) for field in fields]
        )
        return next(compatible, "string")

    expected = [
        (*key, infer_type(values[key]), count, len(values[key]))
        for key, count in file_counts.items()
    ]
    if either_data == awkward_data:
        assert {row[2] for row in expected} == {
            "int",
            "bigint",
            "double",
            "date",
            "boolean",
            "string",
        }
    assert_same_rows(queries.infer_csv_schema(spark, either_data), expected)


def test_chunking_large_files_preserves_record_numbers(spark, awkward_data):
    files_df = CHICAGO.files(spark, awkward_data)
    assert_same_rows(
        explode_numbered_records(files_df, large_text_bytes=2000),
        explode_numbered_records(files_df),
    )
