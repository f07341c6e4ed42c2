"""Factories for valid test rows with overridable fields, and helpers to write them. Names and addresses are fake."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from starplate.sources.feeds import CHICAGO, DALLAS, Feed

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "double": pyarrow.float64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}


def file_lineage(
    file_name: str = "a.csv", at: datetime = datetime(2021, 3, 8, tzinfo=UTC)
) -> dict:
    return {
        "load_dt": at,
        "source_file_path": f"/landing/{file_name}",
        "source_file_name": file_name,
    }


def chicago_row(**overrides: object) -> dict:
    return {
        "inspection_id": 1,
        "dba_name": "CAFE A",
        "address": "1 MAIN ST",
        "license": 100,
        "risk": "High",
        "zip": 60601,
        "inspection_date": date(2021, 1, 1),
        "inspection_type": "Canvass",
        "results": "Pass",
        "valid_zip": "Valid",
        "violation_code": "3",
        "violation_description": "leak",
        **file_lineage(),
        **overrides,
    }


def dallas_row(*violation_texts: str | None, **overrides: object) -> dict:
    return {
        "restaurant_name": "CAFE B",
        "street_address": "2 ELM ST",
        "zip_code": "75201",
        "inspection_date": date(2021, 3, 4),
        "inspection_type": "Routine",
        "inspection_score": 80,
        "inspection_year": 2021,
        "inspection_month": 3,
        "filename": "wide_export",
        **{
            f"violation_description_{slot}": text
            for slot, text in enumerate(violation_texts, start=1)
        },
        **file_lineage(),
        **overrides,
    }


def arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pyarrow.Table:
    schema = pyarrow.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()
    )
    return pyarrow.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(columns, (dict(zip(columns, row)) for row in rows))
    )


def bronze(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(feed.columns, rows))


def write_rows(path: Path, feed: Feed, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(arrow_table(feed.columns, rows), path)


def files_table(file_contents: Mapping[str, str]) -> pyarrow.Table:
    """Build an Arrow table of CSV files, with two files arriving every 30 days starting on 2025-01-01."""
    start = datetime(2025, 1, 1, tzinfo=UTC)
    rows = (
        {
            "file_name": name,
            "arrived_at": start + timedelta(days=index // 2 * 30),
            "csv_text": text,
        }
        for index, (name, text) in enumerate(file_contents.items())
    )
    return arrow_table(
        {"file_name": "string", "arrived_at": "timestamp", "csv_text": "string"}, rows
    )


def write_data_folder(
    data_dir: Path,
    chicago: Sequence[dict] = (),
    dallas: Sequence[dict] = (),
    chicago_files: Mapping[str, str] | None = None,
    dallas_files: Mapping[str, str] | None = None,
) -> str:
    for feed, rows, files in (
        (CHICAGO, chicago, chicago_files),
        (DALLAS, dallas, dallas_files),
    ):
        write_rows(data_dir / f"{feed.name}_inspections.parquet", feed, rows)
        pyarrow.parquet.write_table(
            files_table(files or {}), data_dir / f"{feed.name}_files.parquet"
        )
    return str(data_dir)
