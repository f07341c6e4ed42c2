"""Streaming metrics, statuses and alerts that handle arbitrarily late and out-of-order data."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starplate.functions.dates import utc_date
from starplate.functions.sql import exprs
from starplate.operators.cleanse import FINGERPRINT
from starplate.operators.joins import skew_join
from starplate.operators.quality import expectation_report
from starplate.plans import chicago, dallas
from starplate.session import materialize
from starplate.sources.keyed_table import KeyedTable, Step
from starplate.sources.warehouse import GOLD, SILVER, Warehouse
from starplate.streaming.runner import batch_label, process_available_batches
from starplate.streaming.tables import filter_new_rows

WINDOW_WEEKS = 4
DAYS_TO_RESOLVE = 30

_PASSED_CONDITION = f"violation_score_chicago IN {chicago.PASSING_SCORES}"
_FAILED_CONDITION = f"violation_score_chicago = {chicago.FAIL}"
_PERIOD_KEYS = ["license", "period"]
_FAILURE_KEYS = ["license", "inspection_id", "inspection_date", "period"]
_DEADLINE_SQL = f"date_add(inspection_date, {DAYS_TO_RESOLVE})"


def _aggregate_by(keys: list[str], **agg_functions: str) -> Step:
    """Return a step that groups by ``keys`` and applies the given aggregate function to each named column."""
    aggregates = [
        f"{function}({column}) AS {column}"
        for column, function in agg_functions.items()
    ]
    return lambda df: df.groupBy(*keys).agg(*exprs(*aggregates))


def _filter_overdue_failures(failures: DataFrame) -> DataFrame:
    overdue_df = failures.filter(
        ~col("resolved") & (expr(_DEADLINE_SQL) < failures.agg(F.max("today")).scalar())
    )
    return overdue_df.selectExpr(
        "license", "inspection_id", "inspection_date", f"{_DEADLINE_SQL} AS deadline"
    )


ROLLING_SCORES = KeyedTable(
    "dallas_rolling_scores",
    _aggregate_by(
        ["zip", "window_start"], row_count="sum", score_sum="sum", critical_rows="sum"
    ),
    lambda df: df.selectExpr(
        "zip",
        "window_start",
        "row_count",
        "score_sum / row_count AS mean_score",
        "critical_rows",
    ),
)
LICENSE_STATUS = KeyedTable(
    "chicago_license_status",
    _aggregate_by(
        ["license"], latest="max", last_pass_date="max", last_fail_date="max"
    ),
    lambda df: df.selectExpr(
        "license",
        "latest.inspection_date AS last_date",
        "latest.inspection_id AS last_inspection_id",
        "latest.results AS last_results",
        "last_pass_date",
        "last_fail_date",
    ),
)
# A sentinel row with null keys stores ``today``, the latest inspection date seen so far.
FAILURE_ALERTS = KeyedTable(
    "chicago_failure_alerts",
    _aggregate_by(_FAILURE_KEYS, resolved="max", today="max"),
    _filter_overdue_failures,
)
TABLES = (ROLLING_SCORES, LICENSE_STATUS, FAILURE_ALERTS)


def track_rule_metrics(
    warehouse: Warehouse, bronze: DataFrame, table: str = "chicago_rule_metrics"
) -> DataFrame:
    """Count the raw Chicago rows that fail each quality rule, per load date. State is one row per date."""
    dated_df = chicago.standardize(bronze).withColumn("load_date", utc_date("load_dt"))
    metrics_df = expectation_report(
        dated_df, chicago.RULES, by=["load_date"]
    ).selectExpr(
        "load_date",
        "rule",
        "passed + failed AS checked",
        "failed",
        "failed / (passed + failed) AS failed_share",
    )
    return process_available_batches(
        metrics_df,
        warehouse,
        table,
        lambda batch_df, _: warehouse.replace(table, batch_df, GOLD),
        "complete",
    )


def track_rolling_scores(
    warehouse: Warehouse, bronze: DataFrame, table: str = ROLLING_SCORES.name
) -> DataFrame:
    """Maintain counts and mean scores per ZIP code over four-week sliding windows starting each Monday.

    Windows store sums, so a late row updates its four windows regardless of their age. A narrow
    table of already counted rows is used to deduplicate across batches.
    """
    dedup_table = f"{table}_rows"
    scores_table = replace(ROLLING_SCORES, name=table)
    scores_df = dallas.STAR.fingerprinted_rows(bronze).selectExpr(
        FINGERPRINT,
        "load_dt",
        "zip",
        "trunc(inspection_date, 'week') AS week",
        "inspection_score",
        "has_critical_any",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        warehouse.append(
            dedup_table,
            filter_new_rows(warehouse, dedup_table, batch_df, [FINGERPRINT]),
            label,
            SILVER,
        )
        weekly_df = (
            warehouse.read(dedup_table, [label])
            .groupBy("zip", "week")
            .agg(
                *exprs(
                    "count(*) AS row_count",
                    "sum(inspection_score) AS score_sum",
                    "count_if(has_critical_any) AS critical_rows",
                )
            )
        )
        window_starts = ", ".join(
            f"date_sub(week, {7 * weeks_back})" for weeks_back in range(WINDOW_WEEKS)
        )
        window_sums_df = scores_table.resolve(
            weekly_df.selectExpr(
                "*", f"explode(array({window_starts})) AS window_start"
            )
        )
        scores_table.merge(warehouse, window_sums_df, batch_id)

    process_available_batches(scores_df, warehouse, table, write_batch)
    return scores_table.read(warehouse)


def track_license_status(
    warehouse: Warehouse, bronze: DataFrame, table: str = LICENSE_STATUS.name
) -> DataFrame:
    """Upsert each license's latest result and last pass and fail dates. Merging by max is order-independent."""
    status_table = replace(LICENSE_STATUS, name=table)
    updates_df = _filter_licensed_rows(bronze).selectExpr(
        "license",
        "struct(inspection_date, inspection_id, load_dt, source_file_path, results) AS latest",
        f"CASE WHEN {_PASSED_CONDITION} THEN inspection_date END AS last_pass_date",
        f"CASE WHEN {_FAILED_CONDITION} THEN inspection_date END AS last_fail_date",
    )
    process_available_batches(
        updates_df,
        warehouse,
        table,
        lambda batch_df, _: status_table.merge(
            warehouse, status_table.resolve(batch_df)
        ),
    )
    return status_table.read(warehouse)


def track_unresolved_failures(
    warehouse: Warehouse, bronze: DataFrame, table: str = FAILURE_ALERTS.name
) -> DataFrame:
    """Alert on failed inspections with no pass by the deadline, retracting the alert if that pass arrives late.

    Dates are bucketed into periods of ``DAYS_TO_RESOLVE`` days. A failure is resolved by the last pass
    in its own period or the first pass in the next, so only two dates are stored per license and period.
    Each batch checks only its own failures and the unresolved failures in periods its passes affect.
    """
    alerts_table = replace(FAILURE_ALERTS, name=table)
    periods_table = KeyedTable(
        f"{table}_periods",
        _aggregate_by(_PERIOD_KEYS, last_pass="max", next_pass="min"),
        tags=SILVER,
    )
    period = expr(f"floor(unix_date(inspection_date) / {DAYS_TO_RESOLVE})")
    inspections_df = (
        _filter_licensed_rows(bronze)
        .withColumn("period", period)
        .select(*_FAILURE_KEYS, "violation_score_chicago")
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduped_df = materialize(batch_df.distinct())
        stack_sql = (
            "stack(2, period, inspection_date, NULL, period - 1, NULL, inspection_date)"
        )
        passes_df = deduped_df.filter(_PASSED_CONDITION).selectExpr(
            "license", f"{stack_sql} AS (period, last_pass, next_pass)"
        )
        periods_table.merge(warehouse, periods_table.resolve(passes_df))

        failures_df = deduped_df.filter(_FAILED_CONDITION).select(*_FAILURE_KEYS)
        if warehouse.exists(table):
            unresolved_df = (
                warehouse.read(table).filter("NOT resolved").select(*_FAILURE_KEYS)
            )
            failures_df = failures_df.unionByName(
                skew_join(
                    unresolved_df,
                    passes_df.select(*_PERIOD_KEYS),
                    _PERIOD_KEYS,
                    "left_semi",
                )
            )
        failures_df = materialize(failures_df.distinct())
        joined_df = skew_join(
            failures_df,
            periods_table.read(warehouse, only=failures_df.select(*_PERIOD_KEYS)),
            _PERIOD_KEYS,
            "left",
        )
        resolved_sql = f"(last_pass > inspection_date OR next_pass <= {_DEADLINE_SQL}) IS TRUE AS resolved"
        max_date_df = deduped_df.selectExpr("max(inspection_date) AS today")
        alerts_table.merge(
            warehouse,
            joined_df.selectExpr(*_FAILURE_KEYS, resolved_sql).unionByName(
                max_date_df, allowMissingColumns=True
            ),
        )

    process_available_batches(inspections_df, warehouse, table, write_batch)
    return alerts_table.read(warehouse)


def _filter_licensed_rows(bronze: DataFrame) -> DataFrame:
    return chicago.STAR.valid_rows(bronze).filter(
        "license IS NOT NULL AND inspection_id IS NOT NULL"
    )
