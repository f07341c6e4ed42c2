"""Schemas and readers for the two inspection feeds.

A data directory holds two Parquet tables per feed. ``<feed>_inspections.parquet`` contains the rows
ingested so far, and ``<feed>_files.parquet`` contains the CSV files pending ingestion, one per row.
A warehouse can also serve as a data directory, with its bronze tables providing the ingested rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from starplate.functions.sql import literal, literals
from starplate.sources.folder import Folder, file_stream
from starplate.sources.warehouse import Warehouse

SLOT_COUNT = 25
LINEAGE_COLUMNS = {
    "load_dt": "timestamp",
    "source_file_path": "string",
    "source_file_name": "string",
}
FILES_SCHEMA = "file_name string, arrived_at timestamp, csv_text string"


def column_name(header_name: str) -> str:
    """Convert a header name to snake case, e.g. ``Violation Description - 1`` to ``violation_description_1``."""
    return header_name.lower().replace(" - ", "_").replace(" ", "_")


@dataclass(frozen=True)
class Feed:
    """A city's inspection feed. ``header`` maps its standard CSV header names, in order, to their data types."""

    name: str
    header: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types of ingested rows, including the lineage columns."""
        return {
            column_name(name): data_type for name, data_type in self.header.items()
        } | LINEAGE_COLUMNS

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def _inspections_table(self) -> str:
        return f"{self.name}_inspections.parquet"

    def is_standard(self, header_expr: str) -> str:
        """Return a SQL predicate checking that an array of names exactly matches the standard header."""
        return f"{header_expr} = array({literals(self.header)})"

    def with_header_names(self, df: DataFrame) -> DataFrame:
        """Rename columns to their original CSV header names, as stored in the bronze table."""
        return df.selectExpr(*self.columns).toDF(*self.header, *LINEAGE_COLUMNS)

    def has_inspections(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the data directory has a table of ingested rows for this feed."""
        return any(
            map(
                Folder(spark, data_dir).names,
                (self.bronze_table, self._inspections_table),
            )
        )

    def inspections(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the rows ingested so far."""
        warehouse = Warehouse(spark, data_dir)
        if warehouse.exists(self.bronze_table):
            return normalize_column_names(warehouse.read(self.bronze_table)).select(
                *self.columns
            )
        return spark.read.schema(self.schema).parquet(
            f"{data_dir}/{self._inspections_table}"
        )

    def inspection_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the ingested rows as a stream that picks up Parquet files as they are added to the table."""
        warehouse = Warehouse(spark, data_dir)
        if warehouse.exists(self.bronze_table):
            return normalize_column_names(warehouse.read_stream(self.bronze_table))
        # A file stream requires a directory or a glob. Using a glob also supports single-file tables.
        pattern = f"{data_dir}/{{{self._inspections_table}}}"
        return file_stream(spark).schema(self.schema).parquet(pattern)

    def files(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table of CSV files pending ingestion."""
        return spark.read.schema(FILES_SCHEMA).parquet(
            f"{data_dir}/{self.name}_files.parquet"
        )


# Long format: one row per violation of an inspection.
CHICAGO = Feed(
    "chicago",
    {
        "Inspection_ID": "bigint",
        "DBA_Name": "string",
        "New_DBA Name": "string",
        "AKA_Name": "string",
        "New_AKA Name": "string",
        "Address": "string",
        "New_Address": "string",
        "City": "string",
        "New_City": "string",
        "License": "bigint",
        "Facility_Name": "string",
        "Risk": "string",
        "State": "string",
        "Zip": "int",
        "Inspection_Date": "date",
        "Inspection_Type": "string",
        "Results": "string",
        "Violations": "string",
        "Latitude": "double",
        "Longitude": "double",
        "Location": "string",
        "FileName": "string",
        "Violation_Count": "int",
        "Valid_Coordinates": "string",
        "Valid_Zip": "string",
        "Violation_Code": "string",
        "Violation_Code2": "string",
        "Violation_Description": "string",
    },
)

# Wide format: one row per inspection, with numbered violation columns.
DALLAS = Feed(
    "dallas",
    {
        "Restaurant Name": "string",
        "Street Number": "int",
        "Street Name": "string",
        "Street Direction": "string",
        "Street Type": "string",
        "Street Unit": "string",
        "Street Address": "string",
        "Zip Code": "string",
        "Inspection Date": "date",
        "Inspection Type": "string",
        "Inspection Score": "int",
        "Inspection Year": "int",
        "Inspection Month": "int",
        **{
            f"Violation Description - {slot}": "string"
            for slot in range(1, SLOT_COUNT + 1)
        },
        "Lat Long Location": "string",
        "Has_Critical": "string",
        "Latitude": "double",
        "Longitude": "double",
        "FileName": "string",
    },
)

FEEDS = (CHICAGO, DALLAS)


def normalize_column_names(bronze_df: DataFrame) -> DataFrame:
    """Rename bronze columns to the snake case names used by the rest of the library."""
    return bronze_df.toDF(*map(column_name, bronze_df.columns))


def union_feeds(**tables: DataFrame) -> DataFrame:
    """Union per-feed DataFrames by column name, adding each keyword as a leading ``feed`` column."""
    labelled_dfs = (
        df.selectExpr(f"{literal(feed_name)} AS feed", "*")
        for feed_name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def for_each_feed(build_table: Callable[[Feed], DataFrame]) -> DataFrame:
    """Build the same table for each feed and union the results."""
    return union_feeds(**{feed.name: build_table(feed) for feed in FEEDS})
