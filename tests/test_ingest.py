"""Tests for CSV ingestion: exact parsing, rejected files and exactly-once loading."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from starplate.sources.csv_chunks import explode_data_records, read_chunks
from starplate.sources.feeds import CHICAGO, DALLAS, Feed
from starplate.sources.folder import Folder
from starplate.sources.landing import deliver
from starplate.steps import queries as steps
from starplate.streaming import plain_csv, queries
from tests import awkward, by_hand
from tests.compare import assert_same_rows
from tests.rows import files_table

FILES = {"chicago": awkward.chicago_files(), "dallas": awkward.dallas_files()}
PETS = Feed("pets", {"Pet Name": "string", "Age - Years": "int"})
PET_HEADER = "Pet Name,Age - Years\n"


@pytest.mark.parametrize("lines_per_chunk", [1, 3])
def test_large_file_parses_correctly_across_chunk_boundaries(
    spark, landing, lines_per_chunk
):
    # Synthetic records with quoted line breaks, an unmatched quote, and quoted text that looks like records.
    edge_cases = [
        '1,"a\n\nb"',
        '2,a 2" gap',
        '"\n""\n","\n"',
        '3,"x,y\n4,z\n5,""w"""',
        '4,"a\r\nb"',
        "5,plain",
    ]
    records = [f"{number},{record}" for number in range(40) for record in edge_cases]
    (landing / "big.csv").write_bytes(
        ("\ufeff\n" + "\r\n".join(["N,A,B", *records])).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "301")
    schema = (
        "path string, source_file_path string, source_file_name string, text string"
    )
    chunks_df = read_chunks(
        session.createDataFrame([(str(landing / "big.csv"), "", "", None)], schema),
        lines_per_chunk,
    )
    assert chunks_df.count() > 40
    assert_same_rows(
        explode_data_records(chunks_df, "header"),
        [(["N", "A", "B"], record) for record in records],
    )


@pytest.mark.parametrize(
    ("feed", "query"),
    [
        (CHICAGO, steps.csv_stream),
        (DALLAS, steps.append_stream),
    ],
)
def test_fields_are_mapped_by_per_file_header(spark, either_data, feed, query):
    expected = by_hand.parse_rows_by_header(
        feed, by_hand.read_feed_files(either_data, feed)
    )
    assert_same_rows(
        query(spark, either_data).drop("load_dt", "source_file_path"), expected
    )


def test_append_stream_splits_oversized_file(spark, tmp_path, landing):
    pets = [(f"Rex\nthe {age}th", age) for age in range(200)]
    (landing / "large.csv").write_text(
        PET_HEADER + "".join(f'"{name}",{age}\n' for name, age in pets)
    )
    (landing / "small.csv").write_text(PET_HEADER + "Tom,4\n")
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    stream_dirs = (str(tmp_path / name) for name in ("rows", "progress"))
    result_df = plain_csv.append_stream(
        session, str(landing), PETS, *stream_dirs, whole_file_bytes=1000
    )
    assert_same_rows(result_df.select(*PETS.header), [*pets, ("Tom", 4)])


def test_append_stream_writes_exactly_once_across_restarts(
    spark, tmp_path, landing, monkeypatch
):
    def run_stream():
        return plain_csv.append_stream(
            spark,
            str(landing),
            PETS,
            str(tmp_path / "rows"),
            str(tmp_path / "progress"),
        )

    def failing_rename(*args):
        if fail_after_rename:
            original_rename(*args)
        raise InterruptedError

    assert run_stream().isEmpty()
    (landing / "a.csv").write_text(PET_HEADER + "Rex,3\n")
    original_rename = Folder.rename
    for fail_after_rename in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Folder, "rename", failing_rename)
            run_stream()
    for result_df in (run_stream(), spark.read.parquet(str(tmp_path / "rows"))):
        assert_same_rows(result_df.select(*PETS.header), [("Rex", 3)])


def test_deliver_writes_exact_bytes_and_never_overwrites(spark, landing):
    deliver(
        spark.createDataFrame(files_table({"a b.csv": "\ufeffx\r\n\u00e9"})),
        str(landing),
    )
    deliver(spark.createDataFrame(files_table({"a b.csv": "other"})), f"file:{landing}")
    assert {file.name: file.read_bytes() for file in landing.iterdir()} == {
        "a b.csv": "\ufeffx\r\n\u00e9".encode()
    }


def test_raw_column_names_are_preserved_in_storage(spark, small_data):
    stored_df = steps.raw_column_names(spark, small_data)
    assert stored_df.columns[:-3] == list(DALLAS.header)
    assert_same_rows(stored_df, DALLAS.inspections(spark, small_data))
