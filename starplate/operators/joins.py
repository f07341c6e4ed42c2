"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    max_by,
    monotonically_increasing_id,
    struct,
)

from starplate.functions.sql import literals, quoted
from starplate.session import (
    broadcasts_disabled,
    fits_broadcast,
    materialize,
    target_task_count,
)

_SALT = "join_salt"
# Salts hash to arbitrary tasks, so many small buckets are needed to balance the load.
_SALTS_PER_TASK = 16

# Number of most frequent keys that ``long_tail_join`` and ``dictionary_encoded_join`` handle separately.
HEAD_KEYS = 1 << 15
# Longer values are not encoded, which bounds the size of the broadcast dictionary.
DICTIONARY_ENCODING_BYTES = 1 << 10


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: Mapping[str, str],
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add ``columns`` from ``other``, joining on a ``{left column: right column}`` mapping.

    Null keys never match, and a row with multiple matches is returned once per match.
    """
    lookup_df = other.selectExpr(
        *(f"{right_key} AS {quoted(left_key)}" for left_key, right_key in on.items()),
        *columns,
    )
    return skew_join(rows, lookup_df, list(on), how)


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``rows.join(other, keys, how)``, spreading the hot keys in ``rows`` across tasks.

    If ``other`` is under the broadcast threshold, ``rows`` is not shuffled at all. Otherwise
    one pass over the key columns finds the hot keys, so ``rows`` should be cheap to read twice.
    Rows with hot keys are salted, and the matching rows of ``other`` are replicated for each salt.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    Exact duplicates share a salt and are left for adaptive query execution to split.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    keys = list(keys)
    if fits_broadcast(other):
        return rows.join(broadcast(other), keys, how)
    hot_key_loads = _hot_keys(rows, keys)
    if not hot_key_loads:
        return rows.join(other, keys, how)

    salt_count = f"if({_key_hash(keys)} IN ({literals(hot_key_loads)}), {math.ceil(max(hot_key_loads.values()) * _SALTS_PER_TASK)}, 1)"
    hashable_columns = ", ".join(
        quoted(name) for name, data_type in rows.dtypes if "map<" not in data_type
    )
    salted = rows.selectExpr(
        "*", f"pmod(hash({hashable_columns}), {salt_count}) AS {_SALT}"
    )
    replicated = other.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS {_SALT}"
    )
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def long_tail_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner ``skew_join`` for data where frequent keys dominate ``rows`` and rare keys make ``other`` large.

    Frequent keys are joined separately. They match few rows of ``other``, so only rows with rare keys need a shuffle.
    """
    if broadcasts_disabled(rows.sparkSession) or fits_broadcast(other):
        return skew_join(rows, other, keys)
    head_hashes, hash_match = _frequent_keys(rows, keys)
    head_joined = skew_join(
        rows.join(head_hashes, hash_match, "semi"),
        materialize(other.join(head_hashes, hash_match, "semi")),
        keys,
    )
    return head_joined.union(
        skew_join(rows.join(head_hashes, hash_match, "anti"), other, keys)
    )


def dictionary_encoded_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Run an inner ``skew_join`` for materialized ``rows`` whose ``text_columns`` are dominated by a few values.

    Frequent values are encoded as integers before the shuffle and decoded after it. Others are shuffled unencoded.
    """
    if broadcasts_disabled(rows.sparkSession) or fits_broadcast(other):
        return skew_join(rows, other, keys)
    head_hashes, hash_match = _frequent_keys(rows, text_columns)
    quoted_columns = list(map(quoted, text_columns))
    byte_length = " + ".join(
        f"coalesce(octet_length(string({name})), 0)" for name in quoted_columns
    )
    frequent_values = (
        rows.select(*quoted_columns)
        .filter(f"{byte_length} <= {DICTIONARY_ENCODING_BYTES}")
        .join(head_hashes, hash_match, "semi")
        .distinct()
    )
    entries = frequent_values.select(
        struct(*quoted_columns).alias("spelled"),
        monotonically_increasing_id().alias("abbreviation"),
    )
    dictionary = broadcast(materialize(entries))

    encoded = (
        rows.withColumn("spelled", struct(*quoted_columns))
        .drop(*text_columns)
        .join(dictionary, "spelled", "left")
    )
    encoded = encoded.withColumn(
        "rare", expr("if(abbreviation IS NULL, spelled, NULL)")
    ).drop("spelled")
    joined = skew_join(encoded, other, keys).join(dictionary, "abbreviation", "left")
    decoded = joined.withColumns(
        {name: coalesce("spelled", "rare")[name] for name in text_columns}
    )
    return decoded.select(
        *map(quoted, dict.fromkeys([*keys, *rows.columns, *other.columns]))
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, day: str, valid_from: str
) -> DataFrame:
    """Add the columns of the latest version effective on or before each row's ``day``, or nulls if there is none.

    Each key must have at most one version per day. To avoid a range join, each key's distinct dates are unioned
    with its versions, resolved in a window whose size is bounded by the number of dates, and joined back.
    """
    attributes = [name for name in versions.columns if name != key]
    version_starts = versions.select(
        key, col(valid_from).alias(day), struct(*attributes).alias("in_force")
    )
    lookup_dates = rows.select(key, day).dropna().distinct()
    latest_version = max_by("in_force", f"in_force.{valid_from}").over(
        Window.partitionBy(key).orderBy(day)
    )
    timeline = version_starts.unionByName(
        lookup_dates, allowMissingColumns=True
    ).withColumn("answer", latest_version)
    effective_versions = timeline.filter("in_force IS NULL").select(
        key, day, "answer.*"
    )
    return skew_join(rows, effective_versions, [key, day], "left")


def _frequent_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Return a broadcast DataFrame of the most frequent key hashes and the condition for joining to it."""
    counts = (
        rows.groupBy(expr(f"{_key_hash(keys)} AS key_hash")).count().filter("count > 1")
    )
    head_hashes = broadcast(
        materialize(
            counts.orderBy(desc("count"), "key_hash")
            .limit(HEAD_KEYS)
            .select("key_hash")
        )
    )
    return head_hashes, expr(f"{_key_hash(keys)} = key_hash")


def _hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its row count, as a multiple of the average rows per task.

    A key is hot if it exceeds half that average, so there are fewer than two hot keys per task.
    """
    counts = rows.groupBy(expr(f"{_key_hash(keys)} AS key_hash")).count()
    rows_per_task = counts.agg(F.sum("count")).scalar() / target_task_count(
        rows.sparkSession
    )
    key_loads = counts.select("key_hash", (col("count") / rows_per_task).alias("tasks"))
    return dict(key_loads.filter("tasks > 0.5").collect())


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys as strings, so equal int and bigint keys get the same hash."""
    return f"xxhash64({', '.join(f'CAST({quoted(key)} AS STRING)' for key in keys)})"
