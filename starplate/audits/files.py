"""Pre-ingestion checks on CSV files. Each check takes a DataFrame with one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from starplate.functions.csv import (
    compatible_types_sql,
    narrowest_type_sql,
    split_fields,
    split_records,
    cast_field_sql,
)
from starplate.functions.sql import exprs, literal, literals
from starplate.operators.joins import skew_join
from starplate.session import materialize
from starplate.sources.csv_chunks import explode_numbered_records, with_header
from starplate.sources.feeds import LINEAGE_COLUMNS, Feed


def detect_header_drift(files: DataFrame, feed: Feed) -> DataFrame:
    """Compare each file's header with the feed's expected header and count the file's records."""
    expected_header = f"array({literals(feed.header)})"
    parsed = with_header(files).withColumn("records", size(split_records("csv_text")))
    return parsed.withColumn("names", expr("coalesce(header, array())")).selectExpr(
        "file_name",
        f"""CASE WHEN header IS NULL THEN 'empty'
                 WHEN {feed.is_standard("names")} THEN 'standard'
                 WHEN sort_array(names) = sort_array({expected_header}) THEN 'reordered'
                 ELSE 'changed' END AS status""",
        f"array_except({expected_header}, names) AS missing_columns",
        f"filter(names, name -> NOT array_contains({expected_header}, name)) AS added_columns",
        "bigint(greatest(records - 1, 0)) AS record_count",
    )


def malformed_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Return malformed records from files with the standard header, with the error type and all ``fields``."""
    cast_failures_sql = ", ".join(
        f"CASE WHEN get(fields, {index}) != '' AND {cast_field_sql(f'get(fields, {index})', data_type)} IS NULL "
        f"THEN struct({literal(name)} AS name, get(fields, {index}) AS value) END"
        for index, (name, data_type) in enumerate(feed.header.items())
        if data_type != "string"
    )
    records = (
        explode_numbered_records(files)
        .filter(feed.is_standard("header"))
        .withColumn("fields", split_fields("record"))
    )
    checked = records.selectExpr(
        "*",
        "size(fields) AS field_count",
        f"array_compact(array({cast_failures_sql})) AS misfits",
    )
    problem_sql = f"""CASE WHEN field_count < {len(feed.header)} THEN array('too_few_fields')
                       WHEN field_count > {len(feed.header)} THEN array('too_many_fields')
                       WHEN size(misfits) > 0 THEN array('bad_value') END"""
    # Use explode to drop valid records. A filter would be pushed down and split each record once per check.
    return checked.selectExpr(
        "file_name",
        "bigint(record_number) AS record_number",
        "field_count",
        f"explode({problem_sql}) AS problem",
        "misfits.name AS bad_columns",
        "misfits.value AS bad_values",
        "fields",
    )


def inferred_columns(files: DataFrame) -> DataFrame:
    """Infer each header column's narrowest compatible type and compute its mean ``position``.

    Each value produces a bitmask of compatible types. The masks are combined with bitwise AND, so
    partial aggregation reduces each task to one row per column before the shuffle.
    """
    records = explode_numbered_records(files).withColumn(
        "fields", split_fields("record")
    )
    cells = records.selectExpr(
        "inline(arrays_zip(header, fields)) AS (column_name, value)"
    )
    value_stats = (
        cells.filter("column_name IS NOT NULL AND value != ''")
        .groupBy("column_name")
        .agg(
            *exprs(
                f"bit_and({compatible_types_sql('value')}) AS fits",
                "count(*) AS value_count",
            )
        )
    )
    header_stats = (
        with_header(files)
        .selectExpr("header", "explode(array_distinct(header)) AS column_name")
        .groupBy("column_name")
        .agg(
            *exprs(
                "count(*) AS file_count",
                "avg(array_position(header, column_name)) AS position",
            )
        )
    )
    return header_stats.join(value_stats, "column_name", "left").selectExpr(
        "column_name",
        f"{narrowest_type_sql('fits')} AS inferred_type",
        "file_count",
        "coalesce(value_count, 0) AS value_count",
        "position",
    )


def build_inferred_feed(name: str, columns: DataFrame) -> Feed:
    """Build a feed for later ingestion from stored ``inferred_columns``, using the columns found in most files.

    Columns are ordered by position. Empty names, and names that collide case-insensitively with an earlier
    column or a lineage column, are left to ``extra_fields``.
    """
    majority_threshold = columns.agg(F.max("file_count")).scalar() / 2
    common_columns = columns.filter(col("file_count") > majority_threshold).orderBy(
        "position", "column_name"
    )
    header = {}
    used_names = {"", "extra_fields", *LINEAGE_COLUMNS}
    for row in common_columns.collect():
        if row.column_name.lower() not in used_names:
            header[row.column_name] = row.inferred_type
            used_names.add(row.column_name.lower())
    return Feed(name, header)


def find_resent_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file in the same ``feed``. Shuffles hashes rather than file contents."""
    content_keys = ["feed", "digest"]
    non_empty = files.filter("csv_text != ''")
    digests = materialize(
        non_empty.selectExpr(
            "feed", "file_name", "arrived_at", "unhex(sha2(csv_text, 256)) AS digest"
        )
    )
    groups = digests.groupBy(*content_keys).agg(
        *exprs(
            "min(struct(arrived_at, file_name)).file_name AS original_file_name",
            "count(*) AS copies",
        )
    )
    duplicates = skew_join(digests, groups.filter("copies > 1"), content_keys).filter(
        "file_name != original_file_name"
    )
    return duplicates.selectExpr(
        "feed", "file_name", "arrived_at", "original_file_name", "copies"
    )
