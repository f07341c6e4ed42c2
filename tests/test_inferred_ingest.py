"""Tests for ingestion without a declared schema: type inference, schema evolution, rescued data and restarts."""

from datetime import date

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from starplate.functions.csv import TYPE_PATTERNS
from starplate.sources.feeds import CHICAGO, DALLAS, FEEDS, Feed
from starplate.sources.folder import BATCH_BYTES_SETTING
from starplate.sources.warehouse import Warehouse
from starplate.streaming import inferred, queries
from starplate.streaming.inferred import (
    RESCUED_COLUMN,
    build_column_report,
    ingest_inferred,
)
from tests import by_hand
from tests.compare import assert_same_rows


def reference_column_report(feed: Feed, data_dir: str) -> list[tuple]:
    files = pyarrow.parquet.read_table(
        f"{data_dir}/{feed.name}_files.parquet"
    ).to_pylist()
    columns, rows = {}, []
    for run in (1, 2):
        new_files = [
            file
            for file in files
            if (file["arrived_at"] < queries.WAVE_CUTOFFS[0]) == (run == 1)
        ]
        names = set()
        for header, records in (
            by_hand.parse_csv(file["csv_text"]) for file in new_files
        ):
            lowercase_header = [name.encode().lower().decode() for name in header or []]
            names.update(lowercase_header)
            rows += [
                dict(reversed(list(zip(lowercase_header, fields))))
                for fields in records
            ]
        for name in names - columns.keys():
            values = [row[name] for row in rows if row.get(name)]
            compatible = (
                dtype
                for dtype in TYPE_PATTERNS
                if values and None not in (by_hand.typed(v, dtype) for v in values)
            )
            columns[name] = (next(compatible, "string"), run)
    report = []
    for name, (dtype, run) in columns.items():
        parsed = [by_hand.typed(row[name], dtype) for row in rows if row.get(name)]
        valid = [value for value in parsed if value is not None]
        report.append(
            (
                feed.name,
                name,
                dtype,
                run,
                len(rows),
                len(valid),
                len(set(valid)),
                len(parsed) - len(valid),
            )
        )
    return report


def test_column_report_matches_reference_after_two_runs(spark, either_data):
    expected = [
        row for feed in FEEDS for row in reference_column_report(feed, either_data)
    ]
    assert_same_rows(queries.ingest_inferred_schema(spark, either_data), expected)


@pytest.mark.parametrize(
    ("feed", "query"),
    [
        (CHICAGO, queries.bronze_chicago_inferred),
        (DALLAS, queries.bronze_dallas_inferred),
    ],
)
def test_inferred_schema_uses_standard_column_names_and_loads_all_records(
    spark, small_data, feed, query
):
    bronze_df = query(spark, small_data).drop("load_dt", "source_file_path")
    inferred_feed = Feed(feed.name, dict(bronze_df.dtypes[:-2]))
    assert [name for name in inferred_feed.header if name in feed.header] == list(
        feed.header
    )
    assert_same_rows(
        bronze_df,
        by_hand.parse_rows_by_header(
            inferred_feed, by_hand.read_feed_files(small_data, feed)
        ),
    )


def test_schema_evolution_keeps_types_adds_columns_and_rescues_mismatches(
    warehouse, landing
):
    def run_ingest():
        return ingest_inferred(warehouse, str(landing), "pets")

    (landing / "void.csv").touch()
    assert run_ingest().isEmpty()
    (landing / "a.csv").write_text('Pet Name,Born,Age\n"Rex,\n""Jr""",2020-01-31,3\n')
    assert run_ingest().dtypes[:3] == [
        ("Pet Name", "string"),
        ("Born", "date"),
        ("Age", "int"),
    ]
    parts_before = warehouse.parts("pets")
    (landing / "b c.csv").write_text("Pet Name,Born,Age\nTom,2021-02-01, young\n")
    (landing / "swapped.csv").write_text("AGE,Fur,Pet Name,age\n5,red,Kit,6\n")
    assert_same_rows(
        run_ingest().drop("load_dt", "source_file_path"),
        [
            ('Rex,\n"Jr"', date(2020, 1, 31), 3, None, [], "a.csv"),
            ("Tom", date(2021, 2, 1), None, None, [("Age", " young")], "b c.csv"),
            ("Kit", None, 5, "red", [], "swapped.csv"),
        ],
    )
    assert parts_before.items() < warehouse.parts("pets").items() and warehouse.tags(
        "pets"
    ) == {"quality": "bronze"}
    assert [
        column.added_in_run
        for column in inferred.read_stored_columns(warehouse, "pets")
    ] == [2, 2, 2, 3]
    rejected_df = warehouse.read("pets_files").filter("status = 'refused'")
    assert_same_rows(
        rejected_df.select("source_file_name", "reason"), [("void.csv", "empty")]
    )


@pytest.mark.parametrize("stopped_table", ["pets_survey", "pets_columns", "pets"])
def test_type_inference_covers_all_batches_across_restarts(
    spark, tmp_path, landing, stop_once_at, stopped_table
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    (landing / "a.csv").write_text("Weight\n0\n")
    (landing / "b.csv").write_text("Weight\n-0.0\n")
    stop_once_at(stopped_table, after=True)
    with pytest.raises((StreamingQueryException, InterruptedError)):
        ingest_inferred(warehouse, str(landing), "pets")
    ingest_inferred(warehouse, str(landing), "pets")
    assert_same_rows(
        build_column_report(warehouse, "pets"), [("weight", "double", 1, 2, 2, 1, 0)]
    )


def test_file_arriving_between_inference_and_load_keeps_its_columns(
    warehouse, landing, monkeypatch
):
    original_load_files = inferred.load_files

    def load_with_late_file(*args):
        (landing / "late.csv").write_text("Fur\nred\n")
        return original_load_files(*args)

    monkeypatch.setattr(inferred, "load_files", load_with_late_file)
    assert_same_rows(
        ingest_inferred(warehouse, str(landing), "pets").select("Fur"), [("red",)]
    )


def test_conflicting_and_sql_like_names_map_to_distinct_columns(warehouse, landing):
    names = [
        "",
        "load_dt",
        RESCUED_COLUMN,
        "É",
        "é",
        "a.b",
        "it's `x`\\",
        "fields",
        "_metadata",
        "${spark.master}",
    ]
    (landing / "odd.csv").write_text(
        ",".join(names) + "\n" + ",".join("1" * len(names)), encoding="utf-8"
    )
    ingest_inferred(warehouse, str(landing), "pets")
    assert_same_rows(
        build_column_report(warehouse, "pets"),
        [(name, "int", 1, 1, 1, 1, 0) for name in names],
    )
