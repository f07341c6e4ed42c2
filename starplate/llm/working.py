"""Shared storage for a job's intermediate results, released as soon as it is no longer needed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from starplate.llm.words import SLICE_BYTES
from starplate.session import materialize, scratch_path, tuned

Store = Callable[[DataFrame], DataFrame]

_STEP_SETTINGS = {
    # Shuffle files are unused once a step's result is stored. Without this, they remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python has several off-heap copies, and the default batch limit is 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory, keeping the result and removing its shuffle files."""
    with tuned(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits.

    The tables are written to a new scratch directory owned by this call. Only that directory is deleted.
    """
    scratch_dir = scratch_path(spark, "working")
    table_ids = count()

    def store(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with tuned(spark, _STEP_SETTINGS):
            rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield store
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
