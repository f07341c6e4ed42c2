"""Test chunked token counts against encoding each full text with the reference tokenizer library."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starplate.llm import queries
from starplate.llm.encoders import broadcast_encoder
from starplate.llm.token_counts import count_tokens
from tests.compare import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
    read_input_rows,
    with_clashing_columns,
)

# Synthetic fragments that tokenize differently when a chunk boundary falls inside or next to them.
FRAGMENTS = "the|ing| |  |\n|\n\n|\t|'s|'re|'|12|3|.|...|é|é|Σ|漢字|。|\U0001f600|\xa0|\x1c|\x85|\x00".split(
    "|"
)
FRAGMENTS += ["<|endoftext|>", "<|", " word ", " two words "]


@pytest.fixture(scope="module")
def encoder(spark):
    return broadcast_encoder(spark, queries.TOKENIZER)()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=30).map("".join)
)
def test_fast_encoder_matches_reference_token_ids(encoder, text):
    assert encoder.ids(text).tolist() == reference_token_ids(text)


def test_fast_encoder_handles_long_whitespace_run(encoder):
    text = " " * 1_100_000 + "end"
    assert encoder.ids(text).tolist() == reference_token_ids(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(
    spark, without_broadcast, stored_plans, name
):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 400))) for _ in range(150)]
    texts += [
        "a" * 700,
        " " * 700,
        "<|endoftext|>" * 50,
        "漢字" * 300,
        f"{random_text(1, 60)} {'=' * 301} {random_text(2, 60)}",
    ]
    texts += [random_text(3, 100)[:size] for size in (99, 100, 101, 160, 161)]
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(os.environ["TOKENIZER_DIR"], name)
        )
        expected = [len(model.encode(text)) for text in texts]
    else:
        expected = [len(reference_token_ids(text, name)) for text in texts]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)), name, chunk_chars=100, overlap_chars=40
    )
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), enumerate(expected))
    assert counts_df.filter("n_chunks > 1").count() > 50


def test_chunk_overlap_grows_only_when_needed(spark):
    texts = [
        random_text(1, 400)[:2000],
        random_text(1, 400)[:900] + "x" * 200 + random_text(2, 400)[:900],
        "x" * 2000,
    ]
    counts_df = count_tokens(
        documents(spark, enumerate(texts)),
        queries.TOKENIZER,
        chunk_chars=150,
        overlap_chars=75,
    )
    plain_chunks, mixed_chunks, repeated_chunks = (
        n for _, n in sorted(as_tuples(counts_df.select("doc_id", "n_chunks")))
    )
    assert plain_chunks == 26 and plain_chunks > mixed_chunks > repeated_chunks == 1


def test_edge_case_rows(spark):
    rows = [*edge_case_rows(), *edge_case_rows()[-2:]]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows)), queries.TOKENIZER
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(counts_df.drop("n_chunks"), expected)


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), queries.TOKENIZER).collect() == []


def test_sample_documents_match_reference(spark, small_data):
    texts = read_input_rows(small_data, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), n := len(reference_token_ids(text)), n > 512)
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.document_tokens(spark, small_data).drop("n_chunks"), expected
    )
