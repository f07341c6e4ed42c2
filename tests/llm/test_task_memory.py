"""Test that tasks process every row in bounded-size batches, regardless of partition size."""

import pyarrow as pa
import pytest

import corpus_pipeline
from starplate.llm import language_id
from starplate.llm.words import slices
from starplate.llm.working import stored, working_tables
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, random_text

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 1_200_000
TEXT = random_text("page", 1500)


@pytest.fixture
def large_partition(spark):
    """Return about 6 MB of documents in a single partition. Every 100th document contains no letters."""
    return documents(
        spark, [(n, f"{n} {TEXT}" if n % 100 else str(n), "en") for n in range(600)]
    ).coalesce(1)


def measure_batch_sizes(docs):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    return docs.mapInArrow(measure, "n_rows long, n_bytes long")


def test_language_stage_processes_large_partition_in_bounded_batches(
    spark, large_partition, monkeypatch
):
    def slice_with_size_check(batches, *args):
        for batch in batches:
            if batch.nbytes > MAX_BATCH_BYTES:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from slices([batch], *args)

    monkeypatch.setattr(language_id, "slices", slice_with_size_check)
    filtered_df = corpus_pipeline.identify_language(spark, large_partition, "")
    assert_same_rows(filtered_df, large_partition.filter("doc_id % 100 != 0"))


def test_materialisation_limits_batch_size_and_restores_session_config(
    spark, large_partition
):
    with working_tables(spark) as store:
        for materialise in (store, stored):
            row_counts, byte_sizes = zip(
                *materialise(measure_batch_sizes(large_partition)).collect()
            )
            assert sum(row_counts) == 600 and max(byte_sizes) <= MAX_BATCH_BYTES
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_slices_are_bounded_and_keep_texts_intact():
    oversized_text = TEXT * 300
    texts = [None, "", *[TEXT] * 300, oversized_text, None, *[TEXT] * 300]
    parts = [
        part["text"].to_pylist() for part in slices([pa.record_batch({"text": texts})])
    ]
    assert [text for part in parts for text in part] == texts
    assert (
        max(
            sum(len(text) for text in part if text and text != oversized_text)
            for part in parts
        )
        <= MAX_BATCH_BYTES
    )


def test_text_crossing_size_limit_stays_in_current_slice():
    assert [
        len(part) for part in slices([pa.record_batch({"text": ["four"] * 3})], 10)
    ] == [3]
