"""Read CSV files as chunks: rows that hold a file's ``header`` names and a subset of its ``records``.

Spark's CSV reader applies one schema to all files, cannot quarantine a single file, rewrites line
breaks inside quotes, and reads each multiline file in a single task. Storing the header with the
records lets each file be validated independently while very large files are still read in parallel.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, expr, length, lit, posexplode

from starplate.functions.csv import (
    ends_inside_quotes,
    first_record,
    split_fields,
    split_records,
)
from starplate.functions.sql import exprs
from starplate.operators.joins import skew_join
from starplate.session import materialize, target_task_count, repartition_small_scan
from starplate.sources.landing import with_file_lineage

LINES_PER_CHUNK = 2_000
LARGE_TEXT_BYTES = 4 << 20

_FILE_COLUMNS = ["source_file_path", "source_file_name"]
_SEGMENT_KEYS = ["source_file_path", "piece"]


def read_chunks(batch: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Read a micro-batch from ``stream_files`` as chunks.

    The batch's size in bytes bounds its number of large files. A file with no records has a null header.
    """
    file_flags = batch.groupBy("path").agg(
        *exprs("count(*) > 1 AS repeated", "bool_or(text IS NULL) AS large")
    )
    flagged_files = file_flags.filter("repeated OR large").collect()
    large_paths = sorted(file.path for file in flagged_files if file.large)
    if any(file.repeated for file in flagged_files):
        # Spark lists a batch's files more than once if any file name contains a character such as "[".
        batch = batch.dropDuplicates(["path"])
    chunks = small_file_chunks(batch)
    if large_paths:
        chunks = chunks.union(
            _parse_chunks(
                _read_large_files(batch.sparkSession, large_paths, lines_per_chunk)
            )
        )
    return chunks


def small_file_chunks(files: DataFrame) -> DataFrame:
    """Return one chunk per file from ``stream_files`` with non-null text. Supports streaming DataFrames."""
    raw_chunks = files.filter("text IS NOT NULL").select(
        *_FILE_COLUMNS, "text", first_record("text").alias("header_record")
    )
    return _parse_chunks(raw_chunks.withColumn("holds_header", lit(True)))


def _parse_chunks(raw_chunks: DataFrame) -> DataFrame:
    parsed = raw_chunks.withColumns(
        {"header": split_fields("header_record"), "records": split_records("text")}
    )
    return parsed.selectExpr(*_FILE_COLUMNS, "header", "holds_header", "records")


def explode_data_records(chunks: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode chunks into one row per data ``record``, retaining ``passthrough_columns``."""
    return chunks.selectExpr(
        *passthrough_columns,
        "explode(slice(records, if(holds_header, 2, 1), size(records))) AS record",
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add the ``header`` names parsed from each ``csv_text``, or null if the text has no records."""
    header_record = first_record("csv_text")
    return files.withColumn("header", header_record).withColumn(
        "header", split_fields("header")
    )


def explode_numbered_records(
    files: DataFrame, large_text_bytes: int = LARGE_TEXT_BYTES
) -> DataFrame:
    """Return ``file_name``, ``header``, ``record_number`` and ``record`` for each data record in ``files``.

    Records from large files are repartitioned across all tasks. Records from small files are not shuffled.
    """

    def explode_records(df: DataFrame) -> DataFrame:
        numbered_records = posexplode(split_records("csv_text")).alias(
            "record_number", "record"
        )
        return (
            with_header(df)
            .select("file_name", "header", numbered_records)
            .filter("record_number > 0")
        )

    small_file_records = explode_records(
        repartition_small_scan(
            files.filter(f"octet_length(csv_text) <= {large_text_bytes}")
        )
    )
    large_file_records = explode_records(
        files.filter(f"octet_length(csv_text) > {large_text_bytes}")
    )
    return small_file_records.union(
        large_file_records.repartition(
            target_task_count(files.sparkSession), "file_name", "record_number"
        )
    )


def _read_large_files(
    spark: SparkSession, paths: Sequence[str], lines_per_chunk: int
) -> DataFrame:
    """Read large files as text chunks of complete records, each with its file's ``header_record``.

    Files are split into segments at line breaks. If a boundary falls inside a quoted field, the rest of that
    record is appended to the segment where it began. Only those short fragments are shuffled again.
    """
    segments = materialize(_read_segments(spark, paths, lines_per_chunk))
    with_boundaries = segments.join(
        materialize(_resolve_record_boundaries(segments)), _SEGMENT_KEYS
    )
    continuations = (
        with_boundaries.filter("cut > 0")
        .groupBy("source_file_path", "owner")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(piece, left(text, cut) AS part))).part, '')"
            )
        )
    )
    # Prepend a newline so the first character is not mistaken for a byte-order mark.
    raw_chunks = with_boundaries.join(
        materialize(continuations.toDF(*_SEGMENT_KEYS, "ending")), _SEGMENT_KEYS, "left"
    ).selectExpr(
        *_FILE_COLUMNS,
        "holds_header",
        r"concat('\n', substr(text, cut + 1), coalesce(ending, '')) AS text",
    )
    headers = raw_chunks.filter("holds_header").select(
        "source_file_path", first_record("text").alias("header_record")
    )
    return skew_join(raw_chunks, materialize(headers), ["source_file_path"], "left")


def _read_segments(
    spark: SparkSession, paths: Sequence[str], lines_per_segment: int
) -> DataFrame:
    """Read each input split as segments of consecutive lines. Sorting by ``piece`` restores file order."""
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    lines = with_file_lineage(spark.read.text(escaped_paths, lineSep="\n")).selectExpr(
        *_FILE_COLUMNS,
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
    )
    return lines.groupBy(
        *_FILE_COLUMNS,
        expr(f"struct(split, line DIV {lines_per_segment} AS run) AS piece"),
    ).agg(
        *exprs(
            r"concat(array_join(sort_array(collect_list(struct(line, value))).value, '\n'), '\n') AS text",
            r"bool_or(value NOT IN ('', '\r')) AS filled",
        )
    )


def _resolve_record_boundaries(segments: DataFrame) -> DataFrame:
    """Count each segment's leading characters (``cut``) that continue a record from an earlier segment (``owner``).

    A segment's initial quote state is unknown, so it is parsed as starting both inside and outside quotes. If both
    parses end in the same state, the state is known from there on, and each later segment with ``open_if_fresh``
    toggles it. The window that tracks these toggles per file processes a few flags per segment and no text.
    """
    as_continuation = concat(lit('"'), "text")
    flags = segments.select(
        *_SEGMENT_KEYS,
        "filled",
        ends_inside_quotes("text").alias("open_if_fresh"),
        ends_inside_quotes(as_continuation).alias("open_if_continued"),
        (length(first_record(as_continuation)) - 1).alias("continued_length"),
        length("text").alias("length"),
    )
    preceding_window = (
        Window.partitionBy("source_file_path")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_toggle_counts = flags.withColumn(
        "flips", count_if("open_if_fresh").over(preceding_window)
    )
    toggles_at_sync_point = expr("if(open_if_fresh = open_if_continued, flips, 0)")
    with_sync_points = with_toggle_counts.withColumn(
        "settled", F.max(toggles_at_sync_point).over(preceding_window)
    )
    return with_sync_points.withColumn(
        "cut", expr("if((flips - settled) % 2 = 1, continued_length, 0)")
    ).select(
        *_SEGMENT_KEYS,
        "cut",
        F.max(expr("CASE WHEN cut < length THEN piece END"))
        .over(preceding_window)
        .alias("owner"),
        (col("filled") & (count_if("filled").over(preceding_window) == 0)).alias(
            "holds_header"
        ),
    )
