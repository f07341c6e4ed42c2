"""String similarity self-join that finds all pairs within edit distance 2 without a cross join."""

from collections.abc import Iterator, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    flatten,
    levenshtein,
    when,
)

from starplate.operators.joins import skew_join
from starplate.session import materialize, repartition_across_tasks

MAX_EDITS = 2
_NUM_SEGMENTS = MAX_EDITS + 1

# The number of deletion signatures is quadratic in length, so longer strings always use segment signatures.
_MAX_LENGTH_FOR_DELETIONS = 64

# Hashes of a string of length ``n`` with positions ``i`` and ``j`` deleted. Positions past the end delete nothing.
_DELETION_SIGNATURES_SQL = """
    flatten(transform(sequence(1, n + 1), i -> transform(sequence(i + 1, n + 2), j ->
        xxhash64(concat(substr(text, 1, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))))))"""


def find_similar_texts(
    texts: DataFrame, blocking_keys: Sequence[str], large_block_threshold: int = 256
) -> DataFrame:
    """Pairs ``text_a < text_b`` of one block at most two edits apart, with their ``distance``.

    ``texts`` has one row per block and distinct ``text``. Only texts that share a signature are
    compared, and two kinds of signature each find every pair:

    * Two edits leave one third of a text intact, at almost the same position (Li et al., Pass-Join,
      2011). That takes few signatures, but names with a common part all meet.
    * Two such texts become equal by deleting up to two characters from each (Bocek et al., FastSS,
      2007). That takes more signatures, but only close texts meet. Blocks over ``crowd`` use it.
    """
    blocking_keys = list(blocking_keys)
    block_sizes = texts.groupBy(*blocking_keys).count().filter("count > 1")
    blocked_texts = skew_join(texts, block_sizes, blocking_keys).selectExpr(
        *blocking_keys,
        "text",
        "length(text) AS n",
        f"count > {large_block_threshold} AS crowded",
    )
    blocked_texts = materialize(repartition_across_tasks(blocked_texts))

    def explode_signatures(
        segment_signatures: Iterator[Column], text_alias: str
    ) -> DataFrame:
        """Return one row per text and signature, materialized because Spark's size estimate ignores the fan-out."""
        signatures = explode(array_distinct(_signatures(array(*segment_signatures))))
        return materialize(
            blocked_texts.select(
                *blocking_keys,
                col("text").alias(text_alias),
                signatures.alias("signature"),
            )
        )

    candidate_pairs = skew_join(
        explode_signatures(_probe_signatures(), "text_a"),
        explode_signatures(_index_signatures(), "text_b"),
        ["signature", *blocking_keys],
    )
    distance = levenshtein("text_a", "text_b", MAX_EDITS).alias("distance")
    scored_pairs = candidate_pairs.filter("text_a < text_b").select(
        *blocking_keys, "text_a", "text_b", distance
    )
    return scored_pairs.filter("distance >= 0").distinct()


def _signatures(segment_signatures: Column) -> Column:
    """Return a string's signatures. Near the length limit, both schemes are used to match strings on either side."""
    by_segments = when(
        expr(f"NOT crowded OR n > {_MAX_LENGTH_FOR_DELETIONS - MAX_EDITS}"),
        segment_signatures,
    )
    by_deletions = when(
        expr(f"crowded AND n <= {_MAX_LENGTH_FOR_DELETIONS}"),
        expr(_DELETION_SIGNATURES_SQL),
    )
    return flatten(array_compact(array(by_segments, by_deletions)))


def _index_signatures() -> Iterator[Column]:
    return (_segment_signature(segment) for segment in range(_NUM_SEGMENTS))


def _probe_signatures() -> Iterator[Column]:
    """Yield a signature for every segment that could be intact in a similar string.

    Edits before a segment shift its position, while edits after it only affect the string's length.
    """
    offsets = range(-MAX_EDITS, MAX_EDITS + 1)
    for segment, length_diff, shift in product(range(_NUM_SEGMENTS), offsets, offsets):
        if abs(shift) <= segment and abs(length_diff - shift) <= MAX_EDITS - segment:
            yield _segment_signature(segment, length_diff, shift)


def _segment_signature(segment: int, length_diff: int = 0, shift: int = 0) -> Column:
    """Hash a segment of ``text``, using the bounds for a string ``length_diff`` shorter, offset by ``shift``."""
    length = f"greatest(n - ({length_diff}), 0)"
    start, end = (
        f"int({length} * {boundary} DIV {_NUM_SEGMENTS})"
        for boundary in (segment, segment + 1)
    )
    return expr(
        f"xxhash64({length}, {segment}, substr(text, greatest({start} + {shift}, 0) + 1, {end} - {start}))"
    )
