"""Tests for job shuffle volume and storage size. The long comment strings and keys are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from starplate import catalog, session
from starplate.audits.star import check_foreign_keys, key_quality
from starplate.jobs import refresh
from starplate.plans import chicago, current, dallas
from starplate.sources.feeds import CHICAGO, DALLAS
from tests.llm.corpus import documents, random_text
from tests.rows import bronze, chicago_row, dallas_row, write_data_folder
from tests.traffic import shuffled_bytes

ROWS, TEXT = 200, "x" * 5000
TEXT_BYTES = ROWS * len(TEXT)


@pytest.fixture
def long_rows(tmp_path: Path, as_if_large) -> str:
    """Return a data directory with both feeds, each with a long string in every row and one duplicate row."""
    ids = [*range(ROWS), 0]
    return write_data_folder(
        tmp_path / "data",
        [
            chicago_row(inspection_id=i, violations=TEXT, violation_description=TEXT)
            for i in ids
        ],
        [dallas_row(TEXT, restaurant_name=str(i)) for i in ids],
    )


@pytest.fixture
def stored_rows(monkeypatch: pytest.MonkeyPatch) -> list:
    """Capture every DataFrame written to Parquet during the test, in write order."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def hex_keys(spark, count: int):
    return spark.range(count, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS key"
    )


def test_summary_shuffles_hex_keys_as_binary(spark, warehouse):
    warehouse.replace("keys", hex_keys(spark, 2000))
    summary_df = refresh.summarize(warehouse, ["keys"])
    assert shuffled_bytes(summary_df) < 2000 * 64
    assert summary_df.first().key_count == 2000


def test_foreign_key_audit_shuffles_hex_keys_as_binary(spark, warehouse):
    for name in chicago.STAR.tables[2:]:
        warehouse.replace(name, hex_keys(spark, 1000))
    audit_df = check_foreign_keys(warehouse, chicago.STAR)
    assert shuffled_bytes(audit_df) < 5 * 2 * 1000 * 80
    assert Counter(tuple(row)[3:] for row in audit_df.collect()) == {(1000, 0, 0): 5}


def test_lineage_is_shuffled_per_inspection_not_per_violation(spark):
    rows = [
        dallas_row(*"abcdefghij", restaurant_name=str(i), source_file_path=TEXT)
        for i in range(ROWS)
    ]
    citations_df = current.get_latest_dallas_citations(
        dallas.STAR.valid_rows(bronze(spark, DALLAS, rows))
    )
    assert shuffled_bytes(citations_df) < 3 * TEXT_BYTES
    assert len(citations_df.collect()) == 10 * ROWS


def test_append_uses_session_codec_or_defaults_to_zstd(spark, warehouse):
    def append_and_get_codec(label: str) -> str:
        warehouse.append("keys", hex_keys(spark, 10), label)
        (file,) = Path(warehouse.parts("keys")[label]).glob("*.parquet")
        return pyarrow.parquet.read_metadata(file).row_group(0).column(0).compression

    assert append_and_get_codec("unset") == "ZSTD"
    spark.conf.set("spark.sql.parquet.compression.codec", "gzip")
    try:
        assert append_and_get_codec("chosen") == "GZIP"
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")


def test_key_audit_writes_silver_without_shuffling_text_columns(
    spark, long_rows, stored_rows
):
    key_quality(chicago.STAR, CHICAGO.inspections(spark, long_rows))
    assert shuffled_bytes(stored_rows[0]) < TEXT_BYTES / 10


def test_dallas_silver_shuffles_only_duplicates(spark, long_rows):
    silver_df = dallas.STAR.silver(DALLAS.inspections(spark, long_rows))
    assert shuffled_bytes(silver_df) < TEXT_BYTES / 10
    assert len(silver_df.collect()) == ROWS


def test_hex_keys_are_compressed_on_disk(spark, warehouse):
    warehouse.replace("keys", hex_keys(spark, 5000))
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 5000 * 48
    )


def test_chicago_silver_shuffles_only_duplicates(spark, long_rows):
    silver_df = chicago.STAR.silver(CHICAGO.inspections(spark, long_rows))
    assert shuffled_bytes(silver_df) < TEXT_BYTES / 10
    assert len(silver_df.collect()) == ROWS


def citation_shuffle_bytes(spark, data_dir: str, star) -> int:
    valid_df = star.valid_rows(star.feed.inspections(spark, data_dir))
    citations_df = star.counted_citations(
        valid_df, star.dimensions["violation"](valid_df)
    )
    assert Counter(row.citations for row in citations_df.collect()) == {
        1: ROWS - 1,
        2: 1,
    }
    return shuffled_bytes(citations_df)


def test_dallas_citation_count_shuffles_only_duplicates(spark, long_rows):
    assert citation_shuffle_bytes(spark, long_rows, dallas.STAR) < TEXT_BYTES / 10


def test_chicago_citation_count_shuffles_only_duplicates(spark, long_rows):
    assert citation_shuffle_bytes(spark, long_rows, chicago.STAR) < TEXT_BYTES / 10


DEDUPLICATING_STEPS = [
    "extend_columns",
    "dedupe_rows",
    "staged_query",
]


@pytest.mark.parametrize("name", DEDUPLICATING_STEPS)
def test_deduplication_step_shuffles_only_duplicates(spark, long_rows, name):
    result_df = catalog.queries()[name](spark, long_rows)
    assert shuffled_bytes(result_df) < TEXT_BYTES / 10
    assert len(result_df.collect()) == ROWS


SILVER_JOBS = [
    "chicago_quarantine",
    "dim_chicago_date",
    "dim_chicago_inspection_type",
    "dim_chicago_restaurant",
    "dim_chicago_violation",
    "fact_chicago_inspection",
    "silver_chicago",
]


@pytest.mark.parametrize("name", SILVER_JOBS)
def test_silver_write_shuffles_only_duplicates(spark, long_rows, stored_rows, name):
    catalog.queries()[name](spark, long_rows)
    (silver_df,) = (
        df for df in stored_rows if df.columns[-1] == "violation_score_chicago"
    )
    assert shuffled_bytes(silver_df) < TEXT_BYTES / 10


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate_lines, corpus_pipeline.deduplicate_documents]
)
def test_corpus_deduplication_shuffles_only_affected_documents(
    spark, as_if_large, monkeypatch, stage
):
    texts = [random_text(i, 3000) for i in range(50)]
    docs_df = documents(spark, enumerate([*texts, f"{texts[0]}!"]))
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_measure_shuffle(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        shuffle_sizes.append(shuffled_bytes(writer._df))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure_shuffle)
    deduplicated_df = stage(spark, docs_df, "")
    assert (
        max(shuffled_bytes(deduplicated_df), *shuffle_sizes) < sum(map(len, texts)) / 4
    )
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == list(
        enumerate(texts)
    )


def test_citation_count_avoids_fan_out_from_multiple_descriptions_per_code(
    spark, as_if_large, stored_rows
):
    rows = [
        chicago_row(inspection_id=i, violation_description=f"wording {i}")
        for i in [*range(30), 0]
    ]
    silver_df = chicago.STAR.valid_rows(bronze(spark, CHICAGO, rows))
    citations_df = chicago.STAR.counted_citations(
        silver_df, chicago.dim_violation(silver_df)
    )
    assert Counter(row.citations for row in citations_df.collect()) == {30: 29, 60: 1}
    assert max(df.count() for df in stored_rows) == len(rows)


def test_bridge_dictionary_encodes_frequent_strings_before_shuffle(
    spark, warehouse, as_if_large, stored_rows
):
    texts = [letter * 900 for letter in "abc"]
    rows = [dallas_row(*texts, restaurant_name=str(i)) for i in range(ROWS)]
    refresh.store_silver(warehouse, dallas.STAR, bronze(spark, DALLAS, rows))
    bridge_df = refresh.store_gold(warehouse, dallas.STAR)
    assert Counter(row.violation_desc for row in bridge_df.collect()) == dict.fromkeys(
        texts, ROWS
    )
    assert shuffled_bytes(stored_rows[-1]) < ROWS * sum(map(len, texts)) / 4


def test_refresh_summary_partitions_scale_with_key_count(
    spark, warehouse, landing, stored_plans, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    expected_tasks = session.target_task_count(spark) + 5
    history_df = bronze(
        spark,
        DALLAS,
        [dallas_row("leak", restaurant_name=str(i)) for i in range(expected_tasks)],
    )
    summary = refresh.refresh(
        warehouse, dallas.STAR, str(landing), history_df
    ).collect()
    assert [row.table_name for row in summary] == dallas.STAR.tables and summary[
        -1
    ].key_count == expected_tasks
    assert re.search(
        rf"hashpartitioning\(inspection_violation_key#\d+, {expected_tasks}\)",
        stored_plans[-1],
    )


def test_chicago_citations_are_written_once(spark, warehouse, stored_rows):
    rows = [chicago_row(inspection_id=i) for i in range(ROWS)]
    refresh.store_silver(warehouse, chicago.STAR, bronze(spark, CHICAGO, rows))
    assert refresh.store_gold(warehouse, chicago.STAR).count() == ROWS
    assert (
        sum({"inspection_id", "violation_key"} <= set(df.columns) for df in stored_rows)
        == 1
    )


def test_bridge_partitions_scale_with_citation_count(
    spark, warehouse, without_broadcast, stored_plans, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 4)
    expected_tasks = session.target_task_count(spark) + 5
    rows = [dallas_row(*"abc", restaurant_name=str(i)) for i in range(expected_tasks)]
    refresh.store_silver(warehouse, dallas.STAR, bronze(spark, DALLAS, rows))
    assert refresh.store_gold(warehouse, dallas.STAR).count() == 3 * expected_tasks
    assert re.search(
        rf"hashpartitioning\(restaurant_key#[^)]*, {expected_tasks}\)", stored_plans[-1]
    )


def test_fact_keys_are_written_only_to_fact_and_bridge_tables(
    spark, long_rows, stored_rows
):
    assert (
        catalog.queries()["fact_chicago_inspection_violation"](spark, long_rows).count()
        == ROWS
    )
    assert sum("inspection_fact_key" in df.columns for df in stored_rows) == 2


@pytest.mark.parametrize("star", [chicago.STAR, dallas.STAR], ids=["chicago", "dallas"])
def test_quarantine_shuffles_only_duplicates(spark, as_if_large, star):
    rows = [
        (
            chicago_row(inspection_id=i, violations=TEXT, inspection_type=None)
            if star is chicago.STAR
            else dallas_row(TEXT, restaurant_name=str(i), inspection_type=None)
        )
        for i in [*range(ROWS), 0]
    ]
    quarantine_df = star.quarantine(bronze(spark, star.feed, rows))
    assert shuffled_bytes(quarantine_df) < TEXT_BYTES / 10
    assert len(quarantine_df.collect()) == ROWS
