"""Test the corpus pipeline stage by stage and end to end."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

import corpus_pipeline
from starplate.llm.working import working_tables
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.rows import table

LEAKED_TEXT = random_text("leaked", 30)
BANNER_TEXT = random_text("banner", 8)


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, [(1, LEAKED_TEXT)], item_id="bigint", text="string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, data_dir):
    texts = {
        1: f"{BANNER_TEXT}\n{random_text(1, 200)}",
        2: "12345 !!!",
        3: f"{random_text(3, 50)}\n{BANNER_TEXT}!",
        4: BANNER_TEXT,
        5: f"{random_text(1, 200)} and four more words",
        6: f"{random_text(6, 50)} {LEAKED_TEXT}",
        7: random_text(7, 1500),
    }
    docs = documents(spark, [(*row, "en", "a") for row in texts.items()]).selectExpr(
        "*", "bigint(len(text)) n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, []
    with working_tables(spark) as store:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = store(stage(spark, docs, data_dir))
            assert (
                docs.dtypes == input_dtypes
                and docs.filter("n_chars != len(text)").isEmpty()
            )
            ids_by_stage.append({row.doc_id for row in docs.collect()})
    assert ids_by_stage == [
        {1, 3, 4, 5, 6, 7},
        {1, 3, 5, 6, 7},
        {1, 3, 6, 7},
        {1, 3, 7},
    ]

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    expected = {1: texts[1], 3: random_text(3, 50), 7: texts[7]}
    assert_same_rows(
        token_counts_df,
        [
            (doc_id, len(reference_token_ids(text)) + 1)
            for doc_id, text in expected.items()
        ],
    )


def test_exact_duplicate_with_short_line_is_dropped_entirely(spark, data_dir):
    original = f"{random_text(1, 60)}\n\nThe end.\n{BANNER_TEXT}"
    texts = {1: original, 2: original, 3: f"{BANNER_TEXT}\n{random_text(3, 2)}"}
    documents(spark, [(*row, "en", "a") for row in texts.items()]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    expected = {1: original, 3: random_text(3, 2)}
    assert_same_rows(
        token_counts_df,
        [
            (doc_id, len(reference_token_ids(text)) + 1)
            for doc_id, text in expected.items()
        ],
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, 5, 5, 6, 6, 7]),
        ("line_dedup", [None, None, 1, 2, 3, 5, 5, 6, 6, 7, 8]),
        ("near_dedup", [None, None, 1, 2, 3, 5, 6, 6, 7, 8]),
        ("decontamination", [None, None, 1, 2, 3, 5, 5, 6, 6, 7, 8]),
        ("packing", [None, None, 1, 2, 3, 5, 5, 6, 6, 7, 8]),
    ],
)
def test_stage_handles_edge_cases_task_retries_and_empty_input(
    spark, data_dir, name, ids
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    stage = dict(corpus_pipeline.STAGES)[name]
    input_df = documents(spark, edge_case_rows())
    docs = with_clashing_columns(
        input_df.coalesce(1).mapInArrow(fail_first_attempt, input_df.schema)
    )
    result_df = stage(spark, docs, data_dir)
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert (
            result_df.dtypes == docs.dtypes
            and result_df.filter(col("row") != "mine").isEmpty()
        )
    assert_same_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in ids])
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, data_dir):
    docs = with_clashing_columns(
        documents(spark, edge_case_rows()).withColumn("lang", lit(None).cast("string"))
    )
    with pytest.warns(UserWarning, match="none is rejected"):
        filtered_df = corpus_pipeline.identify_language(spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"), [(doc_id,) for doc_id in (None, 5, 5, 6, 6, 7)]
    )


def test_working_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(InterruptedError), working_tables(spark) as store:
        file = Path(store(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
        raise InterruptedError
    assert not file.parent.parent.exists() and file.parent.parent.parent.exists()
