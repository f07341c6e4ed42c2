"""Language identification for documents that may mix languages (based on Lui, Lau and Baldwin, 2014)."""

from collections.abc import Iterator, Sequence, Sized
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr

from starplate.llm.documents import document_key, join_findings, pack_row, unpack_row
from starplate.llm.words import (
    SLICE_BYTES,
    row_offsets,
    slices,
    split_tokens,
    window_hashes,
)
from starplate.llm.working import stored, working_tables

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4)
# N-grams are hashed into this many features, so each language takes 1 MB regardless of corpus size.
NUM_FEATURES = 1 << 18
MOST_LANGUAGES = 256
# Words per span, the unit assigned one language. Single words are too ambiguous, and lines can be arbitrarily long.
SPAN_WORDS = 4

_NON_LETTERS = r"[^\pL\pM]+"
_SMOOTHING = 0.001
_EM_STEPS = 15
_RESULT_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed character n-grams (rows) by language (columns, most training data first)."""

    languages: list[str]
    log_probabilities: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, ignoring rows with no language or no letters.

    Counts are pre-aggregated per partition, so a language that dominates the corpus does not create a hot key.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for language in batch["lang"].unique().to_pylist():
                words, _ = split_tokens(
                    batch["text"].filter(pc.equal(batch["lang"], language)),
                    _NON_LETTERS,
                )
                word_counts = np.bincount(
                    words.indices.to_numpy(), minlength=len(words.dictionary)
                )
                for features, word_ids in _ngrams(words.dictionary):
                    totals[language] = totals.get(language, 0) + np.bincount(
                        features, word_counts[word_ids], NUM_FEATURES
                    )
                _check_model_size(totals)
        for language, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            labels = pa.repeat(language, len(feature_ids))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "feature": feature_ids,
                    "uses": counts[feature_ids].astype(np.int64),
                }
            )

    labelled = docs.filter(col("lang") != UNDETERMINED).select("lang", "text")
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, feature long, uses long"
    )
    with working_tables(docs.sparkSession) as materialize:
        feature_counts = materialize(
            partial_counts.groupBy("lang", "feature").agg(F.sum("uses").alias("uses"))
        )
        language_totals = (
            feature_counts.groupBy("lang")
            .agg(F.sum("uses").alias("uses"))
            .orderBy(desc("uses"), "lang")
        )
        languages = [row.lang for row in language_totals.take(MOST_LANGUAGES + 1)]
        _check_model_size(languages)
        table = feature_counts.toArrow()

    counts = np.zeros((NUM_FEATURES, len(languages)))
    columns = pc.index_in(table["lang"], pa.array(languages, pa.string()))
    counts[table["feature"].to_numpy(), columns.to_numpy()] = table["uses"].to_numpy()
    language_probs = counts / counts.sum(axis=0)
    # Smooth towards the pooled distribution so that an n-gram unseen in training favours no language.
    pooled_probs = (
        language_probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        + 1 / NUM_FEATURES
    )
    return LanguageModel(
        languages, np.log(language_probs + _SMOOTHING * pooled_probs).astype(np.float32)
    )


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Add each row's primary language ``lang_pred``, a ``score`` from 0 to 1 and its full ``mixture``, in one pass.

    Expectation-maximisation estimates the share of each language across the spans of a text. Languages are then
    added in descending order of share, and the subset with the highest penalised likelihood is selected: each
    language costs ``penalty`` plus half the log of the span count. The score is the primary language's share times
    the probability that its spans are in that language rather than another, so it is low for mixed texts, very
    short texts and scripts not seen in training.

    Null texts and texts without letters get ``und``, a score of 0 and an empty mixture, as do all texts if the
    model is empty. Ties go to the language with more training data. Only ``text`` is read, so identical texts get
    identical results. Existing columns with the three output names are overwritten.
    """
    languages = model.languages
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    @arrow_udf(_RESULT_SCHEMA)
    def infer(texts: pa.Array) -> pa.Array:
        # Intermediate arrays have one column per language, so use smaller batches for more languages.
        batches = slices(
            [pa.record_batch({"text": texts})],
            SLICE_BYTES * 4 // max(len(languages), 4),
        )
        return pa.concat_arrays(
            [
                _identify_batch(
                    batch["text"], languages, broadcast_weights.value, penalty
                )
                for batch in batches
            ]
        )

    # Mark the UDF nondeterministic, or a downstream filter on the score would make Catalyst evaluate it twice.
    predictions = docs.select(
        pack_row(docs), infer.asNondeterministic()("text").alias("found")
    )
    return unpack_row(
        predictions,
        **{name: col("found")[name] for name in ("lang_pred", "score", "mixture")},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in a ``wanted`` language (by default, any in the model).

    Each text is classified once, in small batches, and the keys of rejected texts are materialized. Evaluating the
    result rescans ``docs`` but runs no Python UDF.
    """
    # The prediction depends only on the text, so a second hash of the text replaces the document ID.
    texts = docs.select(expr("xxhash64(1, text) AS doc_id"), "text", pack_row(docs))
    predictions = identify(texts.select(document_key(), "text"), model)
    is_target_language = col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    is_accepted = (is_target_language & (col("score") >= min_score)).eqNullSafe(True)
    rejected_keys = stored(
        predictions.filter(~is_accepted).select("document").distinct()
    )
    return join_findings(
        texts.select(document_key(), "row"), rejected_keys, "left_anti"
    ).select("row.*")


def select_mixtures(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select each document's language shares by penalised likelihood, given the log-likelihoods of its spans."""
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -300)
    )
    num_languages = log_likelihoods.shape[1]
    shares, upper_bound = fit_mixture_weights(
        likelihoods, span_counts, np.ones((len(span_counts), num_languages))
    )
    ranks = np.argsort(np.argsort(-shares.round(9), axis=1, kind="stable"), axis=1)
    language_cost = penalty + 0.5 * np.log(span_counts)

    best_shares = shares.copy()
    best_score = upper_bound - num_languages * language_cost
    for subset_size in range(1, num_languages):
        # No subset fits better than the full language set, which prunes larger subsets for most documents.
        can_improve = upper_bound - subset_size * language_cost > best_score
        if not can_improve.any():
            break
        initial_shares = (shares * (ranks < subset_size))[can_improve]
        subset_shares, subset_log_likelihood = fit_mixture_weights(
            likelihoods[np.repeat(can_improve, span_counts)],
            span_counts[can_improve],
            initial_shares,
        )
        score = subset_log_likelihood - subset_size * language_cost[can_improve]
        is_better = score > best_score[can_improve]
        improved_rows = np.flatnonzero(can_improve)[is_better]
        best_shares[improved_rows], best_score[improved_rows] = (
            subset_shares[is_better],
            score[is_better],
        )
    return best_shares


def fit_mixture_weights(
    likelihoods: np.ndarray, span_counts: np.ndarray, initial_shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run expectation-maximisation on a batch of documents. Return shares and log-likelihoods; zero shares stay zero."""
    starts = np.cumsum(span_counts) - span_counts
    shares = initial_shares / initial_shares.sum(axis=1, keepdims=True)
    for _ in range(_EM_STEPS if (shares.max(axis=1) < 1).any() else 1):
        joint = likelihoods * np.repeat(shares, span_counts, axis=0)
        marginals = np.maximum(joint.sum(axis=1), np.finfo(float).tiny)
        shares = (
            np.add.reduceat(joint / marginals[:, None], starts) / span_counts[:, None]
        )
    return shares, np.add.reduceat(np.log(marginals), starts)


def _check_model_size(languages: Sized) -> None:
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(
            f"A model of over {MOST_LANGUAGES} languages is too large to broadcast"
        )


def _identify_batch(
    texts: pa.Array, languages: list[str], weights: np.ndarray, penalty: float
) -> pa.StructArray:
    labels = pa.array([*languages, UNDETERMINED])
    primary_lang = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    shares = np.zeros((len(texts), len(languages)))
    has_letters = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if languages and has_letters.any():
        log_likelihoods, span_counts = _span_log_likelihoods(
            texts.filter(has_letters), weights
        )
        shares[has_letters] = mixture = select_mixtures(
            log_likelihoods, span_counts, penalty
        ).round(6)
        primary_lang[has_letters] = mixture.argmax(axis=1)
        scores[has_letters] = (
            mixture.max(axis=1) * _confidence(log_likelihoods, span_counts, mixture)
        ).round(6)

    rows, columns = np.nonzero(shares)
    order = np.lexsort((-shares[rows, columns], rows))
    components = pa.StructArray.from_arrays(
        [labels.take(columns[order]), shares[rows, columns][order]], ["lang", "share"]
    )
    mixtures = pa.ListArray.from_arrays(row_offsets(rows, len(texts)), components)
    return pa.StructArray.from_arrays(
        [labels.take(primary_lang), scores, mixtures], ["lang_pred", "score", "mixture"]
    )


def _span_log_likelihoods(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's log-likelihood per language, and each text's span count (at least one)."""
    words, rows = split_tokens(texts, _NON_LETTERS)
    word_log_likelihoods = np.zeros((len(words.dictionary), weights.shape[1]))
    for features, word_ids in _ngrams(words.dictionary):
        _add_segment_sums(
            word_log_likelihoods, word_ids, weights.take(features, axis=0)
        )

    offsets = row_offsets(rows, len(texts))
    span_counts = np.maximum(-(-np.diff(offsets) // SPAN_WORDS), 1)
    span_ids = (np.cumsum(span_counts) - span_counts)[rows] + (
        np.arange(len(rows)) - offsets[rows]
    ) // SPAN_WORDS
    log_likelihoods = np.zeros((span_counts.sum(), weights.shape[1]))
    _add_segment_sums(
        log_likelihoods,
        span_ids,
        word_log_likelihoods.take(words.indices.to_numpy(), axis=0),
    )
    # All n-gram orders cover the same characters, so average them rather than treating them as independent.
    return log_likelihoods / len(NGRAM_ORDERS), span_counts


def _confidence(
    log_likelihoods: np.ndarray, span_counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each document's primary language, given the spans assigned to it."""
    primary_lang = shares.argmax(axis=1)
    span_lang = np.where(
        np.repeat(shares > 0, span_counts, axis=0), log_likelihoods, -np.inf
    ).argmax(axis=1)
    totals = np.add.reduceat(
        log_likelihoods * (span_lang == np.repeat(primary_lang, span_counts))[:, None],
        np.cumsum(span_counts) - span_counts,
    )
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    return odds[np.arange(len(span_counts)), primary_lang] / odds.sum(axis=1)


def _ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hashed features of the space-padded words and each feature's word index."""
    code_points = np.frombuffer(
        "".join(f" {word} " for word in words.to_pylist()).encode("utf-32-le"), "<u4"
    )
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy() + 2
    )
    for order in NGRAM_ORDERS:
        hashes, starts = window_hashes(code_points, word_ids, order)
        yield (hashes & np.uint64(NUM_FEATURES - 1)).astype(np.int64), word_ids[starts]


def _add_segment_sums(
    totals: np.ndarray, segment_ids: np.ndarray, values: np.ndarray
) -> None:
    """Sum the rows of ``values`` by segment and add them to ``totals`` in place. ``segment_ids`` must be sorted."""
    starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    totals[segment_ids[starts]] += np.add.reduceat(values, starts)
