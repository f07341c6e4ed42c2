"""Session defaults, shared scratch space and helpers for partition sizing and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache between streaming and batch jobs, and size it to hold everything a refresh needs.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so a filter on load time skips files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loading the ICU case mappings stalls every executor for seconds, and the JVM mappings are sufficient here.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# The default open cost adds 4 MB to each file's size and also acts as the minimum split size.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}

# Feed rows are about 10x larger in memory than in Parquet.
STORED_BYTES_PER_TASK = 32 << 20
# Narrow key-only rows can be 100x larger, so their tasks are sized by row count instead.
ROWS_PER_TASK = 1_000_000
MAX_SHUFFLE_PARTITIONS = 200_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Spark's size estimate is in the exabytes when the actual size is unknown.
_UNKNOWN_BYTES = 1 << 56


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``DEFAULT_SETTINGS`` apply only to unset keys and do not affect results."""
    builder = SparkSession.builder.appName("starplate").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(spark, DEFAULT_SETTINGS)
    return spark


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the performance ``settings`` that are not already set on the session."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tune_partitions_for(
    *tables: DataFrame, rows: int = 0
) -> AbstractContextManager[None]:
    """Return a context manager that tunes partitioning to the size of the given stored tables.

    Large tables start each shuffle with enough partitions to avoid spilling, and adaptive execution coalesces
    them if the shuffle turns out small. Small tables are still read by all cores. ``rows`` is the row count
    of the largest shuffle, for tables whose file size is a poor predictor of shuffle size.
    """
    spark = tables[0].sparkSession
    num_partitions = max(
        estimate_partition_count(*tables),
        min(rows // ROWS_PER_TASK, MAX_SHUFFLE_PARTITIONS),
    )
    return tuned(
        spark,
        (
            {_INITIAL_PARTITIONS_SETTING: str(num_partitions)}
            if num_partitions > target_task_count(spark)
            else SMALL_FILE_SETTINGS
        ),
    )


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def checkpoint_root(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        shared_dir = configured_dir.rstrip("/")
        # Reuse the subdirectory Spark creates at startup, unless other code has since redirected checkpoints.
        return (
            current_dir
            if current_dir and f"{shared_dir}/" in current_dir
            else f"{shared_dir}/{sc.applicationId}"
        )
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starplate-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec, or zstd if unset. Spark's default cannot compress hex keys."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and read them back, so they survive executor loss.

    Unlike ``checkpoint()``, Parquet allows column pruning downstream and gives Spark accurate
    size statistics for choosing broadcast joins.
    """
    path = scratch_path(rows.sparkSession, "rows")
    compressed_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def target_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size is a poor predictor of cost."""
    num_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(num_partitions), spark.sparkContext.defaultParallelism)


def estimate_partition_count(*tables: DataFrame) -> int:
    """Estimate how many partitions the stored tables need to use every core and avoid spilling."""
    stored_bytes = sum(
        size for size in map(estimated_bytes, tables) if size < _UNKNOWN_BYTES
    )
    num_cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        num_cores, min(stored_bytes // STORED_BYTES_PER_TASK, MAX_SHUFFLE_PARTITIONS)
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For a stored table this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcasts_disabled(spark: SparkSession) -> bool:
    """Return whether the session disables broadcast joins, even for tables of bounded size."""
    return spark._jconf.autoBroadcastJoinThreshold() < 0


def repartition_across_tasks(rows: DataFrame) -> DataFrame:
    """Hash-partition distinct rows across all tasks before a step that costs far more than its input size suggests."""
    return rows.repartition(target_task_count(rows.sparkSession), *rows.columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan before expensive per-row work, but only if it has fewer splits than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
