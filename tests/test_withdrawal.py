"""Tests that withdrawing loads fully rolls back their effects on the tables, even across interruptions and reruns."""

from datetime import UTC, datetime

import pytest

from starplate.cli import main
from starplate.jobs import refresh
from starplate.plans import chicago, dallas
from starplate.sources.feeds import CHICAGO, normalize_column_names
from starplate.streaming.tables import append_chicago_silver
from tests.compare import assert_same_rows
from tests.rows import bronze, chicago_row, dallas_row, file_lineage

EARLY, SINCE, UNTIL = (datetime(2022, month, 1, tzinfo=UTC) for month in (1, 2, 3))
GOOD = file_lineage("good.csv", EARLY)
BAD = file_lineage("bad.csv", SINCE)
LATER = file_lineage("later.csv", UNTIL)
ROWS = {
    "chicago": [
        chicago_row(inspection_id=1, **BAD),
        *[chicago_row(inspection_id=2, violation_code=code, **GOOD) for code in "344"],
        chicago_row(inspection_id=2, results="Fail", violation_code=None, **BAD),
        chicago_row(inspection_id=3, **BAD),
        chicago_row(inspection_id=3, results="Fail", **LATER),
        chicago_row(inspection_id=4, **GOOD),
        chicago_row(inspection_id=4, results=None, **BAD),
        chicago_row(inspection_id=None, **BAD),
    ],
    "dallas": [
        dallas_row("mice", restaurant_name="ONLY BAD", **BAD),
        dallas_row("mice", "leak", **GOOD),
        dallas_row(inspection_score=99, **BAD),
        dallas_row("mice", restaurant_name="RESENT", **BAD),
        dallas_row("dust", restaurant_name="RESENT", **LATER),
    ],
}
CHICAGO_REPORT = [
    ("chicago", "1", "removed", None, None, None, 1, 0),
    ("chicago", "2", "restored", EARLY, "/landing/good.csv", 90, 0, 2),
    ("chicago", "3", "kept", UNTIL, "/landing/later.csv", 70, 1, 1),
]


def test_withdrawn_rows_do_not_reappear_via_refresh_stream_or_stale_gold_tables(
    spark, warehouse, landing
):
    star = chicago.STAR
    history_df = bronze(spark, CHICAGO, ROWS["chicago"])
    refresh.refresh(warehouse, star, str(landing), history_df, quarantine=True)
    main(
        [
            "withdraw",
            "--since",
            SINCE.isoformat(),
            "--until",
            UNTIL.isoformat(),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert not warehouse.is_current(star.fact_table, star.bronze_table)
    assert warehouse.read(star.quarantine_table).isEmpty()

    expected_df = star.silver(history_df.filter("source_file_name != 'bad.csv'"))
    stream_df = normalize_column_names(warehouse.read_stream(star.bronze_table))
    assert_same_rows(append_chicago_silver(warehouse, stream_df), expected_df)
    refresh.refresh(warehouse, star, str(landing), history_df, database="withdrawn")
    assert_same_rows(spark.table("withdrawn.silver_chicago"), expected_df)
    assert_same_rows(
        spark.table("withdrawn.bronze_chicago"), warehouse.read(star.bronze_table)
    )


def test_delete_rewrites_only_affected_parts_and_preserves_labels_and_order(
    spark, warehouse
):
    for i in range(3):
        warehouse.append("numbers", spark.range(2 * i, 2 * i + 2), f"batch-{i}")
    parts_before = warehouse.parts("numbers")
    warehouse.delete("numbers", "id < 3")
    warehouse.append("numbers", spark.range(2), "batch-0")
    parts_after = warehouse.parts("numbers")
    assert (
        list(parts_after) == list(parts_before)
        and parts_after["batch-2"] == parts_before["batch-2"]
    )
    assert_same_rows(warehouse.read("numbers"), [(3,), (4,), (5,)])
    warehouse.delete("numbers", "id IN (3, 5)")
    assert_same_rows(warehouse.read("numbers"), [(4,)])
