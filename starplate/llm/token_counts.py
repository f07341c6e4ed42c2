"""Exact token counting, with long texts split into overlapping chunks and tokenized in parallel."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    every,
    expr,
    length,
    lit,
    octet_length,
    posexplode,
)

from starplate.llm.documents import digest
from starplate.llm.encoders import Encoder, broadcast_encoder
from starplate.llm.working import Store, stored, working_tables
from starplate.operators.joins import skew_join
from starplate.session import target_task_count

_GROWTH_FACTOR = 4
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())
_ENCODED_CHUNK_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "head": _BOUNDARIES_TYPE, "tail": _BOUNDARIES_TYPE}
)


def count_tokens(
    docs: DataFrame, tokenizer: str, chunk_chars: int = 32_768, overlap_chars: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each row of ``docs``.

    Counts match those from tokenizing the full text in one call. A text longer than ``chunk_chars`` is split into
    overlapping chunks, which are tokenized independently with offsets. Tokens near a chunk edge may be wrong, so
    adjacent chunks are merged at a stable boundary in their overlap: a position where both end a token and where
    the tokenizer splits regardless of context. If any overlap has no such boundary, the text is retried with larger
    overlaps, eventually falling back to a single chunk. Duplicate long texts are tokenized once.

    Null texts are treated as empty. Null IDs and duplicate rows are preserved. Empty input returns an empty result.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk")
    spark = docs.sparkSession
    encoder_factory = broadcast_encoder(spark, tokenizer)

    @arrow_udf("long")
    def count_text_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_factory()
        for batch in batches:
            yield pa.array(
                [len(encoder.ids(text.as_py())) for text in batch], pa.int64()
            )

    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = length("text") > chunk_chars
    short_docs = texts.filter(~is_long).withColumns(
        {"n_tokens": count_text_tokens("text"), "n_chunks": lit(1).cast("long")}
    )

    with working_tables(spark) as store:
        long_docs = store(texts.filter(is_long).withColumn("text_key", digest("text")))
        pending, counts = (
            long_docs.select("text_key", "text").dropDuplicates(["text_key"]),
            None,
        )
        while True:
            merged = store(
                _merge_chunk_counts(
                    _encode_chunks(
                        pending, encoder_factory, chunk_chars, overlap_chars, store
                    )
                )
            )
            counts = (
                merged
                if counts is None
                else counts.filter("aligned").unionByName(merged)
            )
            if merged.filter("NOT aligned").isEmpty():
                break
            pending = store(
                pending.join(merged.filter("NOT aligned"), "text_key", "left_semi")
            )
            overlap_chars *= _GROWTH_FACTOR
            chunk_chars = max(chunk_chars, 2 * overlap_chars)
        long_docs = stored(
            skew_join(long_docs.drop("text"), counts, ["text_key"]).drop(
                "text_key", "aligned"
            )
        )
    return short_docs.drop("text").unionByName(long_docs)


def _encode_chunks(
    texts: DataFrame,
    encoder_factory: Callable[[], Encoder],
    chunk_size: int,
    overlap: int,
    store: Store,
) -> DataFrame:
    """Split texts into overlapping chunks and tokenize each chunk.

    Returns ``text_key``, ``chunk_no``, ``n_tokens`` and the stable boundaries in the ``head`` and ``tail`` overlaps.
    """
    step = chunk_size - overlap

    @arrow_udf("array<string>")
    def split_into_chunks(batch: pa.Array) -> pa.Array:
        full_texts = (text.as_py() for text in batch)
        chunks = [
            [
                text[start : start + chunk_size]
                for start in range(0, max(len(text) - overlap, 1), step)
            ]
            for text in full_texts
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    @arrow_udf("struct<n_tokens: long, head: map<long, long>, tail: map<long, long>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_factory()
        for batch in batches:
            encoded = []
            for chunk in (value.as_py() for value in batch):
                token_ends = encoder.token_ends(chunk)
                head, tail = (
                    _find_stable_boundaries(
                        encoder, chunk, token_ends, start, start + overlap
                    )
                    for start in (0, step)
                )
                encoded.append((len(token_ends), head, tail))
            yield pa.array(encoded, _ENCODED_CHUNK_TYPE)

    chunks = texts.select(
        "text_key", posexplode(split_into_chunks("text")).alias("chunk_no", "chunk")
    )
    chunks = chunks.repartition(
        target_task_count(texts.sparkSession), "text_key", "chunk_no"
    )
    return store(
        chunks.withColumn("encoded", encode("chunk")).select(
            "text_key", "chunk_no", "encoded.*"
        )
    )


def _find_stable_boundaries(
    encoder: Encoder, chunk: str, token_ends: np.ndarray, start: int, stop: int
) -> list[tuple[int, int]]:
    """Return the offset from ``start`` and the preceding token count for each stable token boundary in an overlap."""
    search_start = start + encoder.context
    search_end = max(stop - encoder.context, 0)
    matches = regex.finditer(
        encoder.stable_boundary, chunk, pos=search_start, endpos=search_end
    )
    positions = np.array([match.start() for match in matches], np.int64)
    tokens_before = np.searchsorted(token_ends, positions, side="right")
    is_token_end = tokens_before > np.searchsorted(token_ends, positions, side="left")
    return list(
        zip(
            (positions[is_token_end] - start).tolist(),
            tokens_before[is_token_end].tolist(),
        )
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Merge chunk token counts into a total per text. The total is valid only if ``aligned`` is true.

    Before each splice boundary, the left chunk's tokens are kept and the right chunk's are dropped. Every chunk but
    the last therefore contributes the difference of those two counts, so no task needs all of a text's chunks.
    """
    next_chunks = chunks.selectExpr(
        "text_key", "chunk_no - 1 AS chunk_no", "head AS next_head"
    )
    pairs = chunks.join(next_chunks, ["text_key", "chunk_no"], "left")
    pairs = pairs.withColumn(
        "splice",
        expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
    )
    net_tokens = expr(
        "if(next_head IS NULL, n_tokens, tail[splice] - next_head[splice])"
    )
    return pairs.groupBy("text_key").agg(
        F.sum(net_tokens).alias("n_tokens"),
        count("*").alias("n_chunks"),
        every(net_tokens.isNotNull()).alias("aligned"),
    )
