"""Command-line interface. See ``python -m starplate --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

import starplate
from starplate import catalog
from starplate.audits.files import detect_header_drift, malformed_records
from starplate.audits.star import check_foreign_keys
from starplate.functions.dates import is_before
from starplate.jobs import incremental
from starplate.jobs.refresh import STARS, refresh, refresh_cities
from starplate.jobs.withdrawal import withdraw
from starplate.session import build_session, materialize, tune_partitions_for
from starplate.sources.feeds import CHICAGO, DALLAS, FEEDS, normalize_column_names
from starplate.sources.landing import read_files
from starplate.sources.warehouse import Warehouse
from starplate.streaming import monitors, tables
from starplate.streaming.inferred import ingest_inferred
from starplate.streaming.ingest import file_log, ingest

# Maps each job name to its function and input feeds.
MERGE_JOBS = {
    "chicago-inspections": (incremental.merge_chicago_inspections, [CHICAGO]),
    "chicago-violations": (incremental.merge_chicago_violations, [CHICAGO]),
    "license-history": (incremental.merge_license_history, [CHICAGO]),
    "dallas-inspections": (incremental.merge_dallas_inspections, [DALLAS]),
    "dallas-violations": (incremental.merge_dallas_violations, [DALLAS]),
    "dallas-silver": (incremental.backfill_dallas_silver, [DALLAS]),
    "restaurants": (incremental.merge_restaurants, [CHICAGO, DALLAS]),
    "type-keys": (incremental.append_type_keys, [CHICAGO, DALLAS]),
}
STREAM_JOBS = {
    "chicago-silver": (tables.append_chicago_silver, CHICAGO),
    "rule-metrics": (monitors.track_rule_metrics, CHICAGO),
    "license-status": (monitors.track_license_status, CHICAGO),
    "failure-alerts": (monitors.track_unresolved_failures, CHICAGO),
    "dallas-facts": (tables.append_dallas_facts, DALLAS),
    "rolling-scores": (monitors.track_rolling_scores, DALLAS),
}
KEYED_TABLES = {table.name: table for table in (*incremental.TABLES, *monitors.TABLES)}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starplate").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starplate", description=starplate.__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        if warehouse:
            command.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
        return command

    def add_landing_args(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("city", choices=STARS)
        command.add_argument(
            "--landing", required=True, help="folder in which the CSV files arrive"
        )
        return command

    add_landing_args(add_command("precheck", _precheck, warehouse=False))

    command = add_landing_args(add_command("ingest", _ingest))
    schema_mode = command.add_mutually_exclusive_group()
    schema_mode.add_argument(
        "--by-header",
        action="store_true",
        help="bind fields by name, into a table of their own",
    )
    schema_mode.add_argument(
        "--infer",
        action="store_true",
        help="infer and extend the schema, in a table of its own",
    )

    command = add_landing_args(add_command("refresh", _refresh))
    command.add_argument(
        "--by-header", action="store_true", help="also load files whose columns changed"
    )
    command.add_argument(
        "--history", help="Parquet table of rows landed earlier, to start bronze from"
    )
    command.add_argument(
        "--database", help="catalog database in which to publish the tables"
    )
    command.add_argument(
        "--quarantine",
        action="store_true",
        help="also store the rows that silver drops",
    )
    command.add_argument(
        "--incremental",
        action="store_true",
        help="cleanse only new rows; omit after changing a rule",
    )

    command = add_command("refresh-all", _refresh_all)
    for city in STARS:
        command.add_argument(
            f"--{city}",
            required=True,
            help=f"folder in which {city.title()}'s CSV files arrive",
        )

    command = add_command("withdraw", _withdraw)
    command.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="first load time to take back",
    )
    command.add_argument(
        "--until",
        required=True,
        type=datetime.fromisoformat,
        help="first later load time to keep",
    )
    command.add_argument(
        "--city", action="append", choices=STARS, help="only this city's loads"
    )
    command.add_argument(
        "--output",
        help="new folder for the report as Parquet; without it, the first rows are shown",
    )

    command = add_command("merge", _merge)
    command.add_argument("job", choices=MERGE_JOBS)
    command.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="skip earlier loads, as in 2025-01-01T00:00Z",
    )

    add_command("stream", _stream).add_argument("job", choices=STREAM_JOBS)
    add_command("compact", _compact).add_argument("table", choices=KEYED_TABLES)
    command = add_command("read", _read)
    command.add_argument("table")
    command.add_argument(
        "--output",
        help="new folder for the rows as Parquet; without it, the first rows are shown",
    )
    add_command("verify", _verify).add_argument("city", choices=STARS)
    add_command("status", _status)
    add_command("unused", _unused)

    command = add_command("run", _run, warehouse=False)
    command.add_argument("query", choices=catalog.queries(), metavar="query")
    command.add_argument(
        "--data", required=True, help="warehouse or data folder to read"
    )
    command.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )

    add_command("list", _list, warehouse=False)
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _precheck(options: argparse.Namespace) -> None:
    """Summarize header drift and malformed records in a landing directory without ingesting it."""
    files = read_files(_get_session(), options.landing)
    feed = STARS[options.city].feed
    for grouped_issues in (
        detect_header_drift(files, feed).groupBy(
            "status", "missing_columns", "added_columns"
        ),
        malformed_records(files, feed).groupBy("problem", "bad_columns"),
    ):
        grouped_issues.count().orderBy("count", ascending=False).show(truncate=80)


def _ingest(options: argparse.Namespace) -> None:
    """Append a city's new CSV files to bronze."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    star = STARS[options.city]
    table = star.bronze_table + (
        "_inferred" if options.infer else "_by_header" if options.by_header else ""
    )
    if options.infer:
        ingest_inferred(warehouse, options.landing, table)
    else:
        ingest(
            warehouse, star.feed, options.landing, table, by_header=options.by_header
        )
    _show_rejected_files(warehouse, file_log(table))


def _refresh(options: argparse.Namespace) -> None:
    """Load a city's new CSV files and rebuild its silver and gold tables."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    star = STARS[options.city]
    history = warehouse.spark.read.parquet(options.history) if options.history else None
    refresh_kwargs = {
        name: getattr(options, name)
        for name in ("database", "quarantine", "incremental", "by_header")
    }
    refresh(warehouse, star, options.landing, history, **refresh_kwargs).show(
        truncate=False
    )
    if options.quarantine:
        failures = warehouse.read(star.quarantine_table).selectExpr(
            "explode(failed_rules) AS failed_rule"
        )
        failures.groupBy("failed_rule").count().show(truncate=False)
    _show_rejected_files(warehouse, file_log(star.bronze_table))


def _refresh_all(options: argparse.Namespace) -> None:
    """Load both cities' new CSV files, allowing header drift, and rebuild their silver and gold tables."""
    landing_dirs = {city: getattr(options, city) for city in STARS}
    refresh_cities(Warehouse(_get_session(), options.warehouse), landing_dirs).show(
        truncate=False
    )


def _withdraw(options: argparse.Namespace) -> None:
    """Roll back the loads in a time range and restore the deliveries they superseded."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    _write_or_show(
        withdraw(warehouse, options.since, options.until, options.city), options.output
    )


def _show_rejected_files(warehouse: Warehouse, log_table: str) -> None:
    rejected = warehouse.read(log_table).filter("status = 'refused'")
    if not rejected.isEmpty():
        print(f"Refused files, newest first. All are in {log_table}.")
        rejected.orderBy("met_at", ascending=False).select(
            "source_file_name", "reason", "met_at"
        ).show(truncate=False)


def _merge(options: argparse.Namespace) -> None:
    """Merge bronze loads into an incrementally maintained table."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    job, feeds = MERGE_JOBS[options.job]
    bronze_dfs = [
        normalize_column_names(warehouse.read(feed.bronze_table)) for feed in feeds
    ]
    if options.since:
        bronze_dfs = [
            bronze.filter(~is_before("load_dt", options.since)) for bronze in bronze_dfs
        ]
    with tune_partitions_for(*bronze_dfs):
        job(warehouse, *bronze_dfs)


def _stream(options: argparse.Namespace) -> None:
    """Update a streaming table with new bronze rows."""
    job, feed = STREAM_JOBS[options.job]
    warehouse = Warehouse(_get_session(), options.warehouse)
    with tune_partitions_for(warehouse.read(feed.bronze_table)):
        job(warehouse, normalize_column_names(warehouse.read_stream(feed.bronze_table)))


def _compact(options: argparse.Namespace) -> None:
    """Compact a keyed table's loads into a single part for faster reads."""
    KEYED_TABLES[options.table].compact(Warehouse(_get_session(), options.warehouse))


def _read(options: argparse.Namespace) -> None:
    """Show or export a stored table. Keyed tables are merged on read to give their current rows."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    keyed_table = KEYED_TABLES.get(options.table)
    _write_or_show(
        keyed_table.read(warehouse) if keyed_table else warehouse.read(options.table),
        options.output,
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _verify(options: argparse.Namespace) -> None:
    """Check the foreign keys of a city's gold tables and fail if there are orphan rows."""
    report = materialize(
        check_foreign_keys(
            Warehouse(_get_session(), options.warehouse), STARS[options.city]
        )
    )
    report.show(truncate=False)
    if not report.filter("orphan_rows > 0").isEmpty():
        raise SystemExit("Some rows point nowhere. Run the refresh again.")


def _status(options: argparse.Namespace) -> None:
    """List the stored tables with their tags."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    for table in warehouse.tables():
        metadata = {**warehouse.tags(table), "parts": len(warehouse.parts(table))}
        print(table, *(f"{name}={value}" for name, value in metadata.items()))


def _unused(options: argparse.Namespace) -> None:
    """List directories no longer referenced by any table. Nothing is deleted."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _run(options: argparse.Namespace) -> None:
    """Run a built-in query on a warehouse or data directory."""
    spark = _get_session()
    bronze_dfs = [
        feed.inspections(spark, options.data)
        for feed in FEEDS
        if feed.has_inspections(spark, options.data)
    ]
    with tune_partitions_for(*bronze_dfs) if bronze_dfs else nullcontext():
        _write_or_show(
            catalog.queries()[options.query](spark, options.data), options.output
        )


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries with their descriptions."""
    for package in catalog.PACKAGES:
        print(f"\n{package}")
        for name, query in catalog.queries(package).items():
            print(f"  {name}: {inspect.getdoc(query)}")
