"""Refresh a city's bronze, silver and gold tables from new CSV files."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    try_element_at,
)

from starplate.functions.sql import quoted
from starplate.operators.cleanse import pack_keys
from starplate.plans import chicago, dallas
from starplate.plans.star import FACT_DIMENSIONS, StarSchema, Transform
from starplate.session import materialize, run_concurrently, tune_partitions_for
from starplate.sources.feeds import normalize_column_names
from starplate.sources.warehouse import (
    BRONZE,
    BRONZE_PARTS,
    GOLD,
    QUARANTINE,
    Tags,
    Warehouse,
)
from starplate.streaming.ingest import file_log, ingest

STARS = {star.feed.name: star for star in (chicago.STAR, dallas.STAR)}


def refresh(
    warehouse: Warehouse,
    star: StarSchema,
    landing: str,
    history: DataFrame | None = None,
    *,
    database: str | None = None,
    quarantine: bool = False,
    incremental: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Append new files in ``landing`` to bronze, rebuild the seven downstream tables, and summarise all eight.

    * ``history`` holds rows that landed before this warehouse existed. It is ingested only once.
    * With ``database``, the tables are published there at the end, so SQL users never see a refreshed
      dimension while its fact table is still being built.
    * With ``quarantine``, rows rejected from silver are also stored.
    * With ``incremental``, only new bronze rows are cleansed. Duplicates never span loads, so silver
      matches a full rebuild as long as the rules have not changed.
    * With ``by_header``, files with changed headers are also loaded. Previously rejected files are not retried.
    """
    if history is not None:
        warehouse.append(
            star.bronze_table, star.feed.with_header_names(history), "history", BRONZE
        )
    with tune_partitions_for(
        ingest(warehouse, star.feed, landing, star.bronze_table, by_header=by_header)
    ):
        sync_table = partial(
            _sync_from_bronze, warehouse, star.bronze_table, incremental=incremental
        )
        sync_table(star.silver_table, star.silver, star.silver_tags)
        if quarantine:
            sync_table(star.quarantine_table, star.quarantine, QUARANTINE)
    bridge_df = store_gold(warehouse, star)
    if database is not None:
        for table in star.tables:
            warehouse.publish(table, database)
    # Materialise here: the caller's action would count the bridge keys in a fixed number of tasks and spill.
    with tune_partitions_for(*map(warehouse.read, star.tables), rows=bridge_df.count()):
        summary_df = materialize(summarize(warehouse, star.tables))
    return summary_df.orderBy(array_position(lit(star.tables), col("table_name")))


def refresh_cities(
    warehouse: Warehouse,
    landing_dirs: Mapping[str, str],
    histories: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run ``refresh`` concurrently for each city in ``landing_dirs``, accepting files with any header.

    The summary's ``changed_header_rows`` counts the bronze and silver rows from files with a non-standard
    header, which a strict refresh would have rejected. It is null for gold, which has no lineage.
    """

    def refresh_city(city: str) -> DataFrame:
        summary_df = refresh(
            warehouse,
            STARS[city],
            landing_dirs[city],
            (histories or {}).get(city),
            by_header=True,
        )
        counts = _count_changed_header_rows(warehouse, STARS[city])
        return summary_df.withColumn(
            "changed_header_rows", try_element_at(counts, col("table_name"))
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark, *(partial(refresh_city, city) for city in landing_dirs)
        ),
    )


def _count_changed_header_rows(warehouse: Warehouse, star: StarSchema) -> Column:
    """Map bronze and silver to their changed-header row counts, aggregating per file before joining the file log."""
    changed_files_df = warehouse.read(file_log(star.bronze_table)).filter(
        "NOT standard_header"
    )

    def count_rows(table: str) -> Column:
        counts_df = warehouse.read(table).groupBy("source_file_path").count()
        return (
            counts_df.join(changed_files_df, "source_file_path", "left_semi")
            .selectExpr("coalesce(sum(count), 0)")
            .scalar()
        )

    tables = (star.bronze_table, star.silver_table)
    return map_from_arrays(lit(list(tables)), array(*map(count_rows, tables)))


def _sync_from_bronze(
    warehouse: Warehouse,
    bronze_table: str,
    table: str,
    build: Transform,
    tags: Tags,
    incremental: bool,
) -> None:
    """Sync ``table`` with bronze, either by a full rebuild or by appending only the unprocessed parts."""
    parts = list(warehouse.parts(bronze_table))
    num_processed = (
        int(warehouse.tags(table).get(BRONZE_PARTS, 0)) if incremental else 0
    )
    df = build(
        normalize_column_names(warehouse.read(bronze_table, parts[num_processed:]))
    )
    tags = {**tags, BRONZE_PARTS: str(len(parts))}
    if num_processed == 0:
        warehouse.replace(table, df, tags)
    elif num_processed < len(parts):
        warehouse.append(table, df, f"bronze-{num_processed + 1}-to-{len(parts)}", tags)


def store_silver(
    warehouse: Warehouse, star: StarSchema, bronze_df: DataFrame
) -> DataFrame:
    """Rebuild silver from ``bronze_df``. All gold tables read the stored result, so cleansing runs only once."""
    with tune_partitions_for(bronze_df):
        return warehouse.replace(
            star.silver_table,
            star.silver(bronze_df),
            {**star.silver_tags, BRONZE_PARTS: "0"},
        )


def store_silver_and_quarantine(
    warehouse: Warehouse, star: StarSchema, bronze_df: DataFrame
) -> DataFrame:
    """Rebuild the silver and quarantine tables, and return the quarantined rows.

    Each branch filters before deduplicating, so together they shuffle little more than silver alone.
    """
    tags = {**QUARANTINE, BRONZE_PARTS: "0"}
    with tune_partitions_for(bronze_df):
        _, quarantine_df = run_concurrently(
            warehouse.spark,
            lambda: store_silver(warehouse, star, bronze_df),
            lambda: warehouse.replace(
                star.quarantine_table, star.quarantine(bronze_df), tags
            ),
        )
    return quarantine_df


def store_dimension(warehouse: Warehouse, star: StarSchema, subject: str) -> DataFrame:
    """Rebuild one dimension from the silver table."""
    silver_df = warehouse.read(star.silver_table)
    with tune_partitions_for(silver_df):
        return _store_gold_table(
            warehouse,
            star,
            star.dimension_table(subject),
            star.dimensions[subject](silver_df),
        )


def store_fact(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Rebuild the fact table together with its three dimensions, because inspection type keys can change."""
    silver_df = warehouse.read(star.silver_table)
    with tune_partitions_for(silver_df):
        dimension_jobs = (
            partial(store_dimension, warehouse, star, subject)
            for subject in FACT_DIMENSIONS
        )
        dimension_dfs = run_concurrently(warehouse.spark, *dimension_jobs)
        return _store_gold_table(
            warehouse, star, star.fact_table, star.fact(silver_df, *dimension_dfs)
        )


def store_gold(warehouse: Warehouse, star: StarSchema) -> DataFrame:
    """Rebuild all six gold tables from silver and return the bridge table, which is built last."""
    silver_df = warehouse.read(star.silver_table)

    def count_citations() -> DataFrame:
        return materialize(
            star.counted_citations(
                silver_df, store_dimension(warehouse, star, "violation")
            )
        )

    with tune_partitions_for(silver_df):
        fact_df, citations_df = run_concurrently(
            warehouse.spark, lambda: store_fact(warehouse, star), count_citations
        )
    with tune_partitions_for(silver_df, rows=citations_df.count() + fact_df.count()):
        return _store_gold_table(
            warehouse, star, star.bridge_table, star.linked(citations_df, fact_df)
        )


def _store_gold_table(
    warehouse: Warehouse, star: StarSchema, table: str, df: DataFrame
) -> DataFrame:
    """Overwrite a gold table and tag it with silver's count of processed bronze parts."""
    num_processed = warehouse.tags(star.silver_table).get(BRONZE_PARTS, "0")
    return warehouse.replace(table, df, {**GOLD, BRONZE_PARTS: num_processed})


def summarize(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return each table's quality tag, row count and the distinct count of its first column."""
    summaries = (
        _summarize_table(
            name, warehouse.read(name), lit(warehouse.tags(name).get("quality"))
        )
        for name in tables
    )
    return reduce(DataFrame.union, summaries)


def summarize_published(
    spark: SparkSession, database: str, tables: Sequence[str]
) -> DataFrame:
    """Return the same summary as ``summarize``, read from the published catalog tables and their properties."""

    def summarize_catalog_table(table: str) -> DataFrame:
        qualified_name = f"{quoted(database)}.{quoted(table)}"
        quality_df = (
            spark.sql(f"SHOW TBLPROPERTIES {qualified_name}")
            .filter("key = 'quality'")
            .select("value")
        )
        return _summarize_table(table, spark.table(qualified_name), quality_df.scalar())

    return reduce(DataFrame.union, map(summarize_catalog_table, tables))


def _summarize_table(table: str, df: DataFrame, quality: Column) -> DataFrame:
    key = df.columns[0]
    counts_df = pack_keys(df, key).agg(
        count("*").alias("row_count"), count_distinct(quoted(key)).alias("key_count")
    )
    return counts_df.select(
        lit(table).alias("table_name"), quality.cast("string").alias("quality"), "*"
    )
