"""Reshaping between wide and long formats, and between duplicate rows and row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starplate.session import target_task_count

COPIES = "copies"


def unpivot_slots(
    df: DataFrame,
    slot_columns: Sequence[str],
    value_column: str,
    keep: Sequence[str] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Unpivot to one row per non-null slot, with the ``keep`` columns, a 1-based ``slot`` and ``value_column``.

    With ``keep_empty``, a row whose slots are all null is retained with a null slot and value. Null slots
    are filtered in the same generated loop that explodes them, so they are never materialized as rows.
    """
    slots_sql = ", ".join(slot_columns)
    explode_expr = f"posexplode(array({slots_sql})) AS (slot, {value_column})"
    if keep_empty:
        flagged = df.selectExpr("*", f"coalesce({slots_sql}) IS NULL AS all_empty")
        unpivoted = flagged.selectExpr(*keep, "all_empty", explode_expr)
        unpivoted = unpivoted.filter(
            f"{value_column} IS NOT NULL OR (all_empty AND slot = 0)"
        ).drop("all_empty")
    else:
        unpivoted = df.selectExpr(*keep, explode_expr).filter(
            f"{value_column} IS NOT NULL"
        )
    return unpivoted.withColumn(
        "slot", expr(f"CASE WHEN {value_column} IS NOT NULL THEN slot + 1 END")
    )


def pivot_slots(
    df: DataFrame, array_column: str, slot_columns: Sequence[str]
) -> DataFrame:
    """Expand ``array_column`` into ``slot_columns``, putting any remaining elements in ``overflow``."""
    return df.selectExpr(
        *(name for name in df.columns if name != array_column),
        *(
            f"get({array_column}, {index}) AS {slot}"
            for index, slot in enumerate(slot_columns)
        ),
        f"slice({array_column}, {len(slot_columns) + 1}, size({array_column})) AS overflow",
    )


def count_copies(
    df: DataFrame, columns: Sequence[str], count_column: str = COPIES
) -> DataFrame:
    """Group by ``columns`` and count the rows in each group.

    If the input already has a ``copies`` column, it is summed instead.
    """
    count_expr = f"sum({COPIES})" if COPIES in df.columns else "count(*)"
    return df.groupBy(*columns).agg(expr(f"{count_expr} AS {count_column}"))


def expand_copies(
    df: DataFrame, chunk: int = 1024, most: int | None = None
) -> DataFrame:
    """Replicate each row by the count in its ``copies`` column, which must be positive.

    Rows with up to ``chunk`` copies are expanded without a shuffle. The rest are read in a second scan, split into
    chunks and repartitioned across all tasks, so even a single row with a billion copies is written in parallel.
    ``most`` is a known upper bound on ``copies``. If it does not exceed ``chunk``, the second scan is skipped.
    """
    chunked = (
        df if most is not None and most <= chunk else _split_into_chunks(df, chunk)
    )
    return chunked.selectExpr("*", f"explode(sequence(1, int({COPIES}))) AS copy").drop(
        COPIES, "copy"
    )


def _split_into_chunks(df: DataFrame, chunk: int) -> DataFrame:
    chunks = df.filter(f"{COPIES} > {chunk}").selectExpr(
        "*", f"explode(sequence({COPIES}, 1L, -{chunk})) AS to_go"
    )
    repartitioned = chunks.withColumn(
        COPIES, expr(f"least(to_go, {chunk})")
    ).repartition(target_task_count(df.sparkSession))
    return df.filter(f"{COPIES} <= {chunk}").union(repartitioned.drop("to_go"))
