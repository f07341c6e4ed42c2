"""Reference CSV parsing with Python's ``csv`` module, used to verify Spark results."""

import csv
import io
import re
from datetime import date

import pyarrow.parquet

from starplate.sources.feeds import Feed


def read_feed_files(data_dir: str, feed: Feed) -> dict[str, str]:
    """Return a mapping of file name to CSV text for a feed's files in ``data_dir``."""
    files = pyarrow.parquet.read_table(
        f"{data_dir}/{feed.name}_files.parquet"
    ).to_pydict()
    return dict(zip(files["file_name"], files["csv_text"]))


def parse_csv(text: str) -> tuple[list[str] | None, list[list[str]]]:
    """Parse CSV text into its header (None for an empty file) and data records."""
    records = [
        fields
        for fields in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if fields
    ]
    return (records[0], records[1:]) if records else (None, [])


def typed(field: str, kind: str) -> object:
    """Cast ``field`` to the data type ``kind``, returning None if it is empty or invalid."""
    if kind in ("int", "bigint"):
        limit = 2 ** (31 if kind == "int" else 63)
        return (
            int(field)
            if re.fullmatch("[+-]?[0-9]+", field) and -limit <= int(field) < limit
            else None
        )
    if kind == "boolean":
        return {"true": True, "false": False}.get(field.lower())
    try:
        if kind == "double":
            return float(field) if set(field) <= set("0123456789+-.eE") else None
        if kind == "date":
            return (
                date.fromisoformat(field)
                if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", field)
                else None
            )
    except ValueError:
        return None
    return field or None


def parse_standard_rows(feed: Feed, files: dict[str, str]) -> list[tuple]:
    """Return the typed feed columns and file name for each record in files with the standard header."""
    rows = []
    for file_name, text in files.items():
        header, records = parse_csv(text)
        if header == list(feed.header):
            padding = [""] * len(header)
            rows += [
                (*map(typed, fields + padding, feed.header.values()), file_name)
                for fields in records
            ]
    return rows


def parse_rows_by_header(feed: Feed, files: dict[str, str]) -> list[tuple]:
    """Return the typed feed columns, extra fields and file name for every record, matching columns by name."""
    rows = []
    for file_name, text in files.items():
        header, records = parse_csv(text)
        for fields in records:
            unmatched_columns = {column.lower() for column in feed.header}
            values, extra_fields = {}, []
            for column, field in zip(header, fields):
                if column.lower() in unmatched_columns:
                    unmatched_columns.remove(column.lower())
                    values[column.lower()] = field
                elif field:
                    extra_fields.append(f"{column}={field}")
            typed_values = (
                typed(values.get(column.lower(), ""), data_type)
                for column, data_type in feed.header.items()
            )
            rows.append((*typed_values, extra_fields, file_name))
    return rows
