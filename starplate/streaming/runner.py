"""Run a streaming query until all available data is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starplate.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], object]

NO_BATCH = -1


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
    auxiliary_tables: Sequence[str] = (),
) -> DataFrame:
    """Call ``write_batch`` on each unprocessed micro-batch, then return the ``table`` it writes to.

    On restart, Spark replays an incomplete batch with the same ID, so ``write_batch`` must be
    idempotent. If the source has never had data, it is called with one empty batch (ID ``NO_BATCH``)
    so that ``table`` and ``auxiliary_tables`` are still created.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", warehouse.progress_path(table)
    ).start().awaitTermination()
    if not all(map(warehouse.exists, (table, *auxiliary_tables))):
        write_batch(warehouse.spark.createDataFrame([], stream_df.schema), NO_BATCH)
    return warehouse.read(table)


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a micro-batch's data in an append-only table."""
    return f"batch-{batch_id}"
