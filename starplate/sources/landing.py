"""Write CSV files to the landing directory and read new files as a stream."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit

from starplate.session import scratch_path, tune_partitions_for
from starplate.sources.folder import Folder, file_stream

WHOLE_FILE_BYTES = 32 << 20

# Spark interprets some file names as hidden files, glob patterns, URLs, compressed files or in-progress
# copies. These names are percent-encoded and prefixed on write, then decoded for the lineage columns.
_ESCAPE_PREFIX = "escaped~"
_COMPRESSION_EXTENSIONS = "bz2|deflate|gz|gzip|lz4|snappy|zst|zstd"
_NEEDS_ESCAPE_PATTERN = rf"\A(?:[._]|{_ESCAPE_PREFIX}|\Z)|[:/\\*?\[\]{{}}\x00-\x1f]|\.(?:_COPYING_|{_COMPRESSION_EXTENSIONS})\Z"


def deliver(files_df: DataFrame, landing_dir: str) -> None:
    """Write each (``file_name``, ``csv_text``) row as a file in ``landing_dir`` from the executors.

    Files are renamed into place once complete and existing files are skipped, so task retries and
    repeated deliveries are idempotent. The directory must be on storage shared by all nodes.
    """
    target = Folder(files_df.sparkSession, landing_dir)
    target_uri = target.make()
    arrow_path = re.sub(r"\Afile:(//)?", "", re.sub(r"\As3a:", "s3:", target_uri))

    def write_files(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        if "://" in arrow_path:
            fs, root = pyarrow.fs.FileSystem.from_uri(arrow_path)
        else:
            fs = pyarrow.fs.LocalFileSystem()
            root = arrow_path
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["csv_text"]):
                if re.search(_NEEDS_ESCAPE_PATTERN, name):
                    name = _ESCAPE_PREFIX + quote(name, safe="").replace(".", "%2E")
                if not fs.get_file_info(f"{root}/{name}").is_file:
                    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                    with fs.open_output_stream(temp_path) as output:
                        output.write(text.as_buffer())
                    fs.move(temp_path, f"{root}/{name}")
            if len(batch):
                yield pyarrow.record_batch({"file_name": [name]})

    written_df = files_df.select("file_name", "csv_text").mapInArrow(
        write_files, "file_name string"
    )
    with tune_partitions_for(files_df):
        sample_names = written_df.agg(F.min("file_name"), F.max("file_name")).first()
    if not all(target.names(name) for name in sample_names if name):
        raise FileNotFoundError(
            f"The executors wrote to {target_uri}, but their files are not there. Is it shared?"
        )


def create_landing_folder(files_df: DataFrame) -> str:
    """Write the files to a new directory in the session's shared scratch space and return its path."""
    landing_dir = scratch_path(files_df.sparkSession, "landing")
    deliver(files_df, landing_dir)
    return landing_dir


def read_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per file, in the schema expected by the file audits. Zero-byte files are skipped."""
    return with_file_lineage(
        spark.read.format("binaryFile").load(landing_dir)
    ).selectExpr(
        "source_file_name AS file_name",
        "modificationTime AS arrived_at",
        "CAST(content AS STRING) AS csv_text",
    )


def stream_files(
    spark: SparkSession, landing_dir: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Stream one row per new, non-empty file, with its ``path``, lineage columns and ``text``.

    Files larger than ``whole_file_bytes`` are not opened here and have a null ``text``; ``read_chunks``
    reads them in parallel.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = with_file_lineage(
        file_stream(spark).format("binaryFile").schema(schema).load(landing_dir)
    )
    id_columns = ["path", "source_file_path", "source_file_name"]
    small_df = files_df.filter(f"length <= {whole_file_bytes}").selectExpr(
        *id_columns, "CAST(content AS STRING) AS text"
    )
    large_df = files_df.filter(f"length > {whole_file_bytes}").selectExpr(
        *id_columns, "CAST(NULL AS STRING) AS text"
    )
    return small_df.union(large_df)


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Read the names of all files in a micro-batch from the stream's checkpoint.

    File scans skip zero-byte files, so the checkpoint's source log is the only record of them.
    """
    reader = spark.read.schema("path string, batchId bigint")
    log_df = reader.json(
        f"{checkpoint_dir}/sources/0/{{{batch_id},{batch_id}.compact}}"
    ).filter(f"batchId = {batch_id}")
    return log_df.select(
        _decode_file_name("substring_index(path, '/', -1)").alias("source_file_name")
    )


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Add the source file path and name to each row of a file scan."""
    return df.withColumns(
        {
            "source_file_path": expr("_metadata.file_path"),
            "source_file_name": _decode_file_name("_metadata.file_name"),
        }
    )


def with_load_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``load_dt``, set to the current timestamp or to ``at`` for a reproducible run."""
    return df.withColumn("load_dt", current_timestamp() if at is None else lit(at))


def _decode_file_name(encoded_name_sql: str) -> Column:
    name_sql = f"url_decode(replace({encoded_name_sql}, '+', '%2B'))"
    unescaped_sql = f"try_url_decode(substr({name_sql}, {len(_ESCAPE_PREFIX) + 1}))"
    return expr(
        f"coalesce(CASE WHEN startswith({name_sql}, '{_ESCAPE_PREFIX}') THEN {unescaped_sql} END, {name_sql})"
    )
