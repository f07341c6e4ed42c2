"""Ingest a feed with no declared schema, using schema inference and additive schema evolution."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform

from starplate.functions.csv import (
    compatible_types_sql,
    narrowest_type_sql,
    split_fields,
    cast_field_sql,
)
from starplate.functions.sql import exprs, literal, literals
from starplate.functions.text import ascii_lower
from starplate.sources.csv_chunks import explode_data_records
from starplate.sources.feeds import LINEAGE_COLUMNS
from starplate.sources.landing import with_load_time
from starplate.sources.warehouse import Warehouse
from starplate.streaming.ingest import FILE_LINEAGE, for_unread_files, load_files
from starplate.streaming.runner import batch_label

RESCUED_COLUMN = "rescued_values"

_FINISHED_RUNS = "finished_runs"
_COLUMNS_SCHEMA = "position int, column_name string, stored_name string, stored_type string, added_in_run int"


@dataclass(frozen=True, order=True)
class StoredColumn:
    """A mapping from an ASCII-lowercased header name to the table column that stores its values."""

    position: int
    column_name: str
    stored_name: str
    stored_type: str
    added_in_run: int


def ingest_inferred(warehouse: Warehouse, landing: str, table: str) -> DataFrame:
    """Append all unprocessed files to ``table``, inferring column names from headers and types from the data.

    Each run makes two passes. The first infers the narrowest type compatible with all values of each new column,
    so types do not depend on micro-batch boundaries. The second loads the rows. Each pass has its own
    checkpoint, and an interrupted run resumes with the same run number.

    Header matching ignores ASCII case, and duplicate headers use the first occurrence. Stored types never change:
    a later value that cannot be cast becomes null, and its raw text is kept in the row's ``rescued_values``.
    Existing rows are never rewritten and read as null in columns added later.
    """
    run_number = (
        int(warehouse.tags(schema_table_name(table)).get(_FINISHED_RUNS, 0)) + 1
    )
    profile_table = f"{table}_survey"

    def profile_batch(chunks_df: DataFrame, batch_id: int) -> None:
        warehouse.append(
            profile_table,
            _profile_new_columns(chunks_df, read_stored_columns(warehouse, table)),
            batch_label(batch_id),
        )

    def parse_batch(chunks_df: DataFrame) -> DataFrame:
        # Files that arrive between the two passes can still introduce new columns.
        late_profile_df = _profile_new_columns(
            chunks_df, read_stored_columns(warehouse, table)
        )
        return _parse_typed_rows(
            chunks_df, _extend_schema(warehouse, table, late_profile_df, run_number)
        )

    _extend_schema(
        warehouse,
        table,
        for_unread_files(warehouse, landing, profile_table, profile_batch),
        run_number,
    )
    df = load_files(warehouse, landing, table, parse_batch)
    warehouse.tag(schema_table_name(table), {_FINISHED_RUNS: str(run_number)})
    return df


def schema_table_name(table: str) -> str:
    """Return the name of the table where ``ingest_inferred`` stores the schema of ``table``."""
    return f"{table}_columns"


def read_stored_columns(warehouse: Warehouse, table: str) -> list[StoredColumn]:
    """Return the inferred columns of ``table`` in order, or an empty list before its first run."""
    if not warehouse.exists(schema_table_name(table)):
        return []
    return sorted(
        StoredColumn(*row) for row in warehouse.read(schema_table_name(table)).collect()
    )


def build_column_report(warehouse: Warehouse, table: str) -> DataFrame:
    """Report each inferred column's stored type, the run that added it, and its non-null, distinct and rescued counts."""
    stored_df = warehouse.read(table)
    types = dict(stored_df.dtypes)
    columns = [
        column
        for column in read_stored_columns(warehouse, table)
        if column.stored_name in types
    ]
    renamed_df = stored_df.toDF(
        *(f"column_{column.position}" for column in columns),
        RESCUED_COLUMN,
        *LINEAGE_COLUMNS,
    )

    def cell_sql(column: StoredColumn) -> str:
        # Adding zero normalizes -0.0 to 0.0 so they count as one distinct value.
        value_sql = f"column_{column.position}" + (
            " + 0D" if types[column.stored_name] == "double" else ""
        )
        return f"struct({column.position}, string({value_sql}), map_contains_key({RESCUED_COLUMN}, {literal(column.stored_name)}))"

    cell_type = "STRUCT<position: INT, value: STRING, rescued: BOOLEAN>"
    cells_df = renamed_df.selectExpr(
        f"inline(CAST(array({', '.join(map(cell_sql, columns))}) AS ARRAY<{cell_type}>))"
    )
    value_counts_df = cells_df.groupBy("position", "value", "rescued").count()
    aggregations = {
        "row_count": "sum(count)",
        "value_count": "sum(count) FILTER (WHERE value IS NOT NULL)",
        "distinct_count": "count(value)",
        "rescued_count": "sum(count) FILTER (WHERE rescued)",
    }
    stats_df = value_counts_df.groupBy("position").agg(
        *(expr(sql).alias(name) for name, sql in aggregations.items())
    )
    metadata_df = warehouse.spark.createDataFrame(
        [
            (
                column.position,
                column.column_name,
                types[column.stored_name],
                column.added_in_run,
            )
            for column in columns
        ],
        "position int, column_name string, stored_type string, added_in_run int",
    )
    return (
        metadata_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, list(aggregations))
    )


def _lowercase_header_names() -> Column:
    return transform("header", lambda name: ascii_lower(name))


def _names_sql(columns: Sequence[StoredColumn]) -> str:
    return f"CAST(array({literals(column.column_name for column in columns)}) AS ARRAY<STRING>)"


def _profile_new_columns(
    chunks_df: DataFrame, known: Sequence[StoredColumn]
) -> DataFrame:
    """Profile columns not in ``known``, returning rows for their header variants and rows for their compatible types.

    Only files with new columns are parsed, and each task partially aggregates its values to one row per column.
    """
    new_indexes_sql = "transform(array_except(names, known), name -> int(array_position(names, name)) - 1)"
    normalized_df = chunks_df.withColumns(
        {"names": _lowercase_header_names(), "known": expr(_names_sql(known))}
    )
    drifted_chunks_df = normalized_df.withColumn(
        "places", expr(new_indexes_sql)
    ).filter("size(places) > 0")
    header_variants_df = (
        drifted_chunks_df.selectExpr(
            "inline(transform(places, at -> (names[at], header[at], at))) AS (column_name, spelling, at)"
        )
        .groupBy("column_name", "spelling", "at")
        .agg(expr("count(*) AS uses"))
    )
    compatible_types_df = (
        explode_data_records(drifted_chunks_df, "names", "places")
        .withColumn("fields", split_fields("record"))
        .selectExpr(
            "inline(transform(places, at -> (names[at], get(fields, at)))) AS (column_name, value)"
        )
        .filter("value != ''")
        .groupBy("column_name")
        .agg(expr(f"bit_and({compatible_types_sql('value')}) AS fits"))
    )
    return header_variants_df.unionByName(compatible_types_df, allowMissingColumns=True)


def _extend_schema(
    warehouse: Warehouse, table: str, profile_df: DataFrame, run_number: int
) -> list[StoredColumn]:
    """Add new columns to the stored schema using their most common spelling and position, and return all columns.

    Underscores are appended to names that are empty or collide case-insensitively with another column.
    """
    columns = read_stored_columns(warehouse, table)
    grouped_profiles = profile_df.filter(
        f"NOT array_contains({_names_sql(columns)}, column_name)"
    ).groupBy("column_name")
    most_common_sql = "min(struct(-uses AS rarity, at, spelling)) FILTER (WHERE uses IS NOT NULL) AS usual"
    new_columns = grouped_profiles.agg(
        *exprs(most_common_sql, f"{narrowest_type_sql('bit_and(fits)')} AS stored_type")
    ).collect()
    used_names = {
        "",
        RESCUED_COLUMN,
        *LINEAGE_COLUMNS,
        *(column.stored_name.casefold() for column in columns),
    }
    for row in sorted(new_columns, key=lambda row: (row.usual.at, row.column_name)):
        stored_name = row.usual.spelling
        while stored_name.casefold() in used_names:
            stored_name += "_"
        used_names.add(stored_name.casefold())
        columns.append(
            StoredColumn(
                len(columns), row.column_name, stored_name, row.stored_type, run_number
            )
        )
    if new_columns or not warehouse.exists(schema_table_name(table)):
        schema_df = warehouse.spark.createDataFrame(
            list(map(astuple, columns)), _COLUMNS_SCHEMA
        )
        warehouse.replace(schema_table_name(table), schema_df.repartition(1))
    return columns


def _parse_typed_rows(
    chunks_df: DataFrame, columns: Sequence[StoredColumn]
) -> DataFrame:
    def raw_field_sql(column: StoredColumn) -> str:
        return f"get(fields, places[{column.position}])"

    def typed_field_sql(column: StoredColumn) -> str:
        return cast_field_sql(raw_field_sql(column), column.stored_type)

    failed_casts_sql = ", ".join(
        f"{literal(column.stored_name)}, if({typed_field_sql(column)} IS NULL, {raw_field_sql(column)}, NULL)"
        for column in columns
        if column.stored_type != "string"
    )
    field_indexes = expr(
        f"transform({_names_sql(columns)}, name -> int(array_position(names, name)) - 1)"
    )
    indexed_df = chunks_df.withColumn("names", _lowercase_header_names()).withColumn(
        "places", field_indexes
    )
    records_df = with_load_time(
        explode_data_records(indexed_df, *FILE_LINEAGE, "places")
    ).withColumn("fields", split_fields("record"))
    rescued_sql = f"map_filter(CAST(map({failed_casts_sql}) AS MAP<STRING, STRING>), (name, value) -> value != '')"
    typed_df = records_df.selectExpr(
        *map(typed_field_sql, columns), rescued_sql, *LINEAGE_COLUMNS
    )
    return typed_df.toDF(
        *(column.stored_name for column in columns), RESCUED_COLUMN, *LINEAGE_COLUMNS
    )
