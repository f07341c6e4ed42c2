"""Stream CSV files as typed rows to sinks other than the warehouse."""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starplate.sources.csv_chunks import read_chunks, small_file_chunks
from starplate.sources.feeds import Feed
from starplate.sources.folder import Folder
from starplate.sources.landing import WHOLE_FILE_BYTES, stream_files
from starplate.streaming.ingest import rows_by_header
from starplate.streaming.runner import BatchWriter


def read_csv_stream(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    sink: BatchWriter,
    checkpoint_dir: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> StructType:
    """Pass each batch of new files to ``sink`` as typed rows with lineage, plus the batch ID. Return the row schema.

    Columns are matched by name, so no file is rejected. Files larger than ``whole_file_bytes`` are split across
    tasks. On restart, an incomplete batch is replayed with the same ID, so ``sink`` must be idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink(rows_by_header(read_chunks(batch_df), feed), batch_id)
        finally:
            batch_df.unpersist()

    files_df = stream_files(spark, source_dir, whole_file_bytes)
    writer = files_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return rows_by_header(small_file_chunks(files_df), feed).schema


def append_stream(
    spark: SparkSession,
    source_dir: str,
    feed: Feed,
    output_dir: str,
    checkpoint_dir: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Append rows from new files in ``source_dir`` to a Parquet directory exactly once, and return all its rows.

    Each batch is written to a hidden staging directory and then renamed, so readers never see partial writes.
    """
    target = Folder(spark, output_dir)
    if target.names("_spark_metadata"):
        raise ValueError(
            f"{output_dir} belongs to a Spark file sink, whose log would hide the new rows"
        )
    target.make()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_name = f".{uuid.uuid4().hex}.draft"
        partition_name = f"stream_batch={batch_id}"
        if not target.names(partition_name):
            batch_df.write.parquet(f"{output_dir}/{staging_name}")
            target.rename(staging_name, partition_name)

    schema = read_csv_stream(
        spark, source_dir, feed, append_batch, checkpoint_dir, whole_file_bytes
    )
    return spark.read.schema(schema).parquet(output_dir, recursiveFileLookup=True)
