"""Test language identification on held-out documents and synthetic mixtures with known proportions."""

import zlib

import numpy as np
import pytest

from starplate.llm import language_id, queries
from starplate.llm.language_id import identify, filter_by_language, train
from tests.compare import as_tuples, assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    with_clashing_columns,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгде"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    return train(documents(spark, rows))


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(read_input_rows(data_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            n,
            random_text(n, 30),
            "hidden" if zlib.crc32(str(n).encode()) % 3 == 1 else "seen",
        )
        for n in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred
        for row in queries.document_languages(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_recovers_mixture_languages_and_proportions(spark, model):
    mixtures = [
        {"aa": 400},
        {"aa": 280, "bb": 120},
        {"bb": 40, "cc": 240, "aa": 120},
        {"aa": 40_000, "cc": 60_000},
    ]
    texts = [
        " ".join(
            random_text(lang, n_words, ALPHABETS[lang])
            for lang, n_words in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = (
        identify(documents(spark, enumerate(texts)), model)
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    for mixture, row in zip(mixtures, predictions):
        proportions = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert dict(row.mixture) == pytest.approx(proportions, abs=0.02)
        assert (
            row.lang_pred
            == row.mixture[0].lang
            == max(proportions, key=proportions.get)
        )


def test_penalty_controls_detection_of_short_foreign_phrase(spark, model):
    docs = documents(
        spark,
        [
            (
                1,
                f"{random_text(1, 200, ALPHABETS['aa'])} {random_text(2, 4, ALPHABETS['cc'])}",
            )
        ],
    )
    assert [
        len(identify(docs, model, penalty).first().mixture) for penalty in (12, 1000)
    ] == [2, 1]


def test_expectation_maximisation_matches_grid_search():
    likelihoods = np.random.default_rng(3).random((200, 2)) ** 6
    weights, log_likelihood = language_id.fit_mixture_weights(
        likelihoods, np.array([200]), np.ones((1, 2))
    )
    grid = {
        weight: np.log(likelihoods @ [weight, 1 - weight]).sum()
        for weight in np.linspace(0, 1, 1001)
    }
    assert weights[0, 0] == pytest.approx(max(grid, key=grid.get), abs=0.002)
    assert log_likelihood[0] == pytest.approx(max(grid.values()), abs=0.001)


def test_filter_drops_unwanted_languages_unknown_scripts_and_texts_without_letters(
    spark, model
):
    texts = [
        random_text(1, 50, ALPHABETS["aa"]),
        random_text(2, 50, ALPHABETS["cc"]),
        "漢",
        "12 + 3",
        None,
    ]
    docs = with_clashing_columns(documents(spark, enumerate(texts)))
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id <= 1"))
    assert_same_rows(
        filter_by_language(docs, model, wanted=["cc"]), docs.filter("doc_id = 1")
    )


@pytest.mark.parametrize("joins", ["as_if_large", "without_broadcast"])
def test_filter_depends_only_on_text_column(spark, request, joins):
    request.getfixturevalue(joins)
    docs = documents(spark, edge_case_rows() * 2).drop("doc_id")
    model = train(docs)
    assert_same_rows(
        filter_by_language(docs, model), docs.filter(docs.text.rlike(r"\p{L}"))
    )
    assert filter_by_language(docs, model, wanted=[]).isEmpty()


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    actual = as_tuples(
        identify(docs, train(docs)).select("doc_id", "text", "lang_pred", "score")
    )
    expected = [
        (
            doc_id,
            text,
            *(("en", 1.0) if any(map(str.isalpha, text or "")) else ("und", 0.0)),
        )
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert_same_rows(actual, expected)


def test_handles_missing_training_data_and_empty_input(spark, model):
    unlabelled_df = documents(spark, [(1, "some words"), (2, "123", "en")])
    assert_same_rows(
        identify(unlabelled_df, train(unlabelled_df)).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert train(documents(spark, [])).languages == []
    assert identify(documents(spark, []), model).collect() == []


def test_train_raises_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(Exception, match="too large to broadcast"):
        train(documents(spark, [(1, "some words", lang) for lang in ALPHABETS]))
