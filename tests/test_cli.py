"""End-to-end tests for the CLI."""

from pathlib import Path

import pytest

from starplate import catalog
from starplate.cli import MERGE_JOBS, STREAM_JOBS, main


def test_list_describes_every_query(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert (
        all(f"  {name}: " in output for name in catalog.queries())
        and ": None" not in output
    )


def test_docs_list_every_query_and_job():
    docs_dir = Path(__file__).parent.parent / "docs"
    for page, names in (
        ("queries.md", catalog.queries()),
        ("tables.md", MERGE_JOBS | STREAM_JOBS),
    ):
        text = (docs_dir / page).read_text(encoding="utf-8")
        assert not [name for name in names if f"| `{name}` |" not in text]


def test_run_writes_query_result(spark, small_data, tmp_path):
    main(
        [
            "run",
            "expectation_report",
            "--data",
            small_data,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 12
