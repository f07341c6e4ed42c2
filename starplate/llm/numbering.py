"""Global row numbers, computed in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from starplate.llm.working import Store, stored, working_tables
from starplate.session import target_task_count

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], store: Store = stored
) -> tuple[DataFrame, int]:
    """Return ``df`` with a contiguous, zero-based ``row_number`` in the given order, and the total row count.

    Rows are range-partitioned, sorted and materialized in parallel. Each partition's row numbers are then offset by
    the sizes of the preceding partitions. Only those sizes, one per task, are collected and broadcast. Rows with
    equal sort keys may span several partitions.
    """
    spark = df.sparkSession
    with working_tables(spark) as temp_store:
        # Materialize the tie-breakers so that a retried task sends every row to the same partition.
        with_tiebreaker = temp_store(
            df.withColumn("tie", monotonically_increasing_id())
        )
        sorted_df = with_tiebreaker.repartitionByRange(
            target_task_count(spark), *order_by, "tie"
        ).sortWithinPartitions(*order_by)
        local_index = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
        sorted_df = store(
            sorted_df.drop("tie").withColumns(
                {"range_id": spark_partition_id(), "row_number": local_index}
            )
        )

    partition_sizes = dict(sorted_df.groupBy("range_id").count().collect())
    partition_offsets, total = [], 0
    for range_id in range(max(partition_sizes, default=0) + 1):
        partition_offsets.append(f"{total}L")
        total += partition_sizes.get(range_id, 0)
    global_index = expr(f"array({', '.join(partition_offsets)})[range_id] + row_number")
    return sorted_df.withColumn("row_number", global_index).drop("range_id"), total
