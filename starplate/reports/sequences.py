"""Reports on each business's sequence of inspections over time.

Inspections can be heavily skewed towards one license, so no window sorts all of a business's raw rows.
Rows are first aggregated per business and day, which bounds each window partition by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, desc, expr, product

from starplate.functions.dates import quarter_end, quarter_number
from starplate.functions.sql import exprs
from starplate.operators.joins import skew_join
from starplate.plans.chicago import COMPLETED_SCORES, PASSING_SCORES
from starplate.session import materialize

LOOKBACK_DAYS = 365
OVERDUE_AFTER_DAYS = 365

_LICENSE_DAY_KEYS = ["license", "inspection_date"]
_OUTCOME_COLUMNS = ["inspection_id", *_LICENSE_DAY_KEYS, "results", "score", "failed"]
_COMPLETED_CONDITION = f"license IS NOT NULL AND score IN {COMPLETED_SCORES}"
# Sort descending so that aggregates over all later days are running aggregates, which take linear time.
_NEWEST_FIRST_SPEC = "PARTITION BY license ORDER BY inspection_date DESC"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_LATER_DAYS_WINDOW = f"OVER ({_NEWEST_FIRST_SPEC} {_PRECEDING_ROWS_FRAME})"
_LATER_BLOCKS_WINDOW = f"OVER (PARTITION BY license, inspection_date ORDER BY block DESC {_PRECEDING_ROWS_FRAME})"


def find_failure_follow_ups(inspections: DataFrame) -> DataFrame:
    """Return the license's next visit and the days until its next pass for each failed inspection."""
    return _join_follow_ups(materialize(inspections.selectExpr(*_OUTCOME_COLUMNS)))


def _join_follow_ups(visits: DataFrame) -> DataFrame:
    daily_visits = (
        visits.filter("license IS NOT NULL")
        .groupBy(*_LICENSE_DAY_KEYS)
        .agg(
            *exprs(
                "min(struct(inspection_date, inspection_id, results)) AS first_visit",
                f"min(inspection_date) FILTER (WHERE score IN {PASSING_SCORES}) AS passed_on",
            )
        )
    )
    follow_ups = daily_visits.selectExpr(
        *_LICENSE_DAY_KEYS,
        f"min(first_visit) {_LATER_DAYS_WINDOW} AS next",
        f"min(passed_on) {_LATER_DAYS_WINDOW} AS next_pass",
    )
    return skew_join(
        visits.filter("failed"), follow_ups, _LICENSE_DAY_KEYS, "left"
    ).selectExpr(
        "inspection_id",
        *_LICENSE_DAY_KEYS,
        "next.inspection_id AS next_inspection_id",
        "next.results AS next_results",
        "datediff(next.inspection_date, inspection_date) AS days_to_next",
        "datediff(next_pass, inspection_date) AS days_to_pass",
    )


def compute_time_to_pass(inspections: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of each year's failures with no pass after ``days`` days.

    Averaging only resolved failures would understate the time to pass. Unresolved failures are instead
    right-censored: they stay in the risk set (``waiting``) until the feed's latest inspection date.
    """
    visits = materialize(inspections.selectExpr(*_OUTCOME_COLUMNS))
    as_of_date = visits.agg(F.max("inspection_date")).scalar()
    failures = (
        _join_follow_ups(visits)
        .filter("license IS NOT NULL")
        .withColumn("today", as_of_date)
    )
    durations = failures.selectExpr(
        "year(inspection_date) AS year",
        "coalesce(days_to_pass, datediff(today, inspection_date)) AS days",
        "days_to_pass IS NOT NULL AS ended",
    )
    event_counts = durations.groupBy("year", "days").agg(
        *exprs("count_if(ended) AS passed", "count_if(NOT ended) AS still_open")
    )
    risk_table = event_counts.selectExpr(
        "*",
        "sum(passed + still_open) OVER (PARTITION BY year ORDER BY days DESC) AS waiting",
    )
    survival_probability = product(expr("(waiting - passed) / waiting")).over(
        Window.partitionBy("year").orderBy("days")
    )
    return risk_table.withColumn("unresolved_share", survival_probability)


def find_failure_streaks(
    inspections: DataFrame, ids_per_block: int = 1 << 20
) -> DataFrame:
    """Find streaks of two or more consecutive failures per license.

    Failures are grouped into streaks by their next passing inspection. That pass is looked up in the same block
    of inspection IDs, then in later blocks of the same day, then on later days. This spreads even a single
    skewed license and day across tasks. ``ids_per_block`` does not affect the result.
    """
    pass_expr = (
        "CASE WHEN NOT failed THEN struct(inspection_date, inspection_id) END AS pass"
    )
    visits = materialize(
        inspections.filter(_COMPLETED_CONDITION).selectExpr(
            *_LICENSE_DAY_KEYS, "inspection_id", pass_expr
        )
    )
    visits, block_keys = visits.selectExpr(
        "*", f"inspection_id DIV {ids_per_block} AS block"
    ), [*_LICENSE_DAY_KEYS, "block"]
    partial_streaks = (
        visits.withColumn(
            "near_pass",
            F.min("pass").over(
                Window.partitionBy(*block_keys).orderBy(desc("inspection_id"))
            ),
        )
        .filter("pass IS NULL")
        .groupBy(*block_keys, "near_pass")
        .agg(*exprs("min(inspection_id) AS first_id", "count(*) AS failures"))
    )
    block_passes, daily_passes = (
        visits.groupBy(*keys).agg(expr("min(pass) AS pass"))
        for keys in (block_keys, _LICENSE_DAY_KEYS)
    )
    same_day_passes = block_passes.selectExpr(
        *block_keys, f"min(pass) {_LATER_BLOCKS_WINDOW} AS pass_today"
    )
    next_passes = same_day_passes.join(
        daily_passes.selectExpr(
            *_LICENSE_DAY_KEYS, f"min(pass) {_LATER_DAYS_WINDOW} AS later_pass"
        ),
        _LICENSE_DAY_KEYS,
    )
    streaks = (
        partial_streaks.join(next_passes, block_keys)
        .groupBy(
            "license", expr("coalesce(near_pass, pass_today, later_pass) AS next_pass")
        )
        .agg(
            *exprs(
                "min(struct(inspection_date, first_id)).first_id AS first_inspection_id",
                "min(inspection_date) AS first_date",
                "max(inspection_date) AS last_date",
                "sum(failures) AS failures",
            )
        )
    )
    return streaks.filter("failures > 1").selectExpr(
        "* EXCEPT (next_pass)", "next_pass.inspection_date AS ended_on"
    )


def compute_repeat_violation_rates(inspections: DataFrame) -> DataFrame:
    """Compute how often each violation code is cited again at the license's next visit.

    The set of codes collected per visit is bounded by the size of the violation catalogue.
    """
    citations = inspections.filter(_COMPLETED_CONDITION).selectExpr(
        *_LICENSE_DAY_KEYS, "explode_outer(codes) AS code"
    )
    visits = citations.groupBy(*_LICENSE_DAY_KEYS).agg(
        expr("collect_set(code) AS codes")
    )
    visit_pairs = visits.selectExpr(
        "codes", f"lag(codes) OVER ({_NEWEST_FIRST_SPEC}) AS next_codes"
    )
    counts = (
        visit_pairs.selectExpr("next_codes", "explode(codes) AS violation_code")
        .groupBy("violation_code")
        .agg(
            *exprs(
                "count(*) AS cited",
                "count(next_codes) AS followed",
                "count_if(array_contains(next_codes, violation_code)) AS repeated",
            )
        )
    )
    return counts.selectExpr("*", "try_divide(repeated, followed) AS repeat_rate")


def compute_score_trend(inspections: DataFrame) -> DataFrame:
    """Compare each Dallas score with the same restaurant's scores over the preceding year."""
    restaurant_day_keys = ["restaurant_key", "inspection_date"]
    scores = materialize(
        inspections.selectExpr(
            "inspection_fact_key", *restaurant_day_keys, "inspection_score"
        )
    )
    daily_stats = scores.groupBy(*restaurant_day_keys).agg(
        *exprs(
            "count(*) AS visits",
            "sum(inspection_score) AS total",
            "min(inspection_score) AS lowest",
        )
    )
    window_spec = "PARTITION BY restaurant_key ORDER BY unix_date(inspection_date)"
    lookback_window = (
        f"OVER ({window_spec} RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING)"
    )
    rolling_stats = daily_stats.selectExpr(
        *restaurant_day_keys,
        f"sum(visits) {lookback_window} AS visits",
        f"sum(total) {lookback_window} AS total",
        f"min(lowest) {lookback_window} AS lowest",
        f"lag(inspection_date) OVER ({window_spec}) AS previous",
    )
    return skew_join(scores, rolling_stats, restaurant_day_keys).selectExpr(
        *scores.columns,
        "coalesce(visits, 0) AS prior_inspections",
        "total / visits AS prior_mean_score",
        "(inspection_score < lowest) IS TRUE AS new_low",
        "datediff(inspection_date, previous) AS days_since_previous",
    )


def find_overdue_licenses(inspections: DataFrame) -> DataFrame:
    """Find open businesses with no completed inspection for over a year, as of the feed's latest inspection."""
    daily_visits = materialize(
        inspections.groupBy(*_LICENSE_DAY_KEYS).agg(
            *exprs(
                "max(struct(inspection_id, results, dba_name, address, zip, risk)) AS last_visit",
                f"max(inspection_date) FILTER (WHERE score IN {COMPLETED_SCORES}) AS completed_on",
                "count(*) AS visits",
            )
        )
    )
    licensed_visits = daily_visits.filter("license IS NOT NULL")
    licenses = (
        licensed_visits.selectExpr(
            "*", "max(completed_on) OVER (PARTITION BY license) AS last_completed"
        )
        .groupBy("license", "last_completed")
        .agg(
            *exprs(
                "max_by(last_visit, inspection_date) AS latest",
                "coalesce(last_completed, min(inspection_date)) AS waiting_since",
                "sum(if(inspection_date <= last_completed, 0, visits)) AS attempts_since",
            )
        )
    )
    as_of_date = daily_visits.agg(F.max("inspection_date")).scalar()
    with_days_waiting = licenses.withColumn(
        "days_waiting", datediff(as_of_date, "waiting_since")
    )
    overdue = with_days_waiting.filter(
        f"days_waiting > {OVERDUE_AFTER_DAYS} AND upper(latest.results) != 'OUT OF BUSINESS'"
    )
    return overdue.selectExpr(
        "license",
        "latest.dba_name",
        "latest.address",
        "latest.zip",
        "latest.risk",
        "last_completed",
        "days_waiting",
        "attempts_since",
    )


def build_risk_snapshots(history: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count licenses per ZIP code and risk class at the end of every quarter up to the latest inspection.

    Each license version contributes +1 in its start quarter and -1 in its end quarter. A running sum
    of these deltas gives every snapshot without a range join between versions and dates.
    """
    versions = history.withColumns(
        {"start": quarter_number("valid_from"), "end": quarter_number("valid_to")}
    )
    is_new_expr = (
        "start = min(start) OVER (PARTITION BY license) AND NOT start <=> end AS is_new"
    )
    deltas = versions.selectExpr("*", is_new_expr).selectExpr(
        "zip",
        "risk",
        "stack(2, start, 1, is_new, end, -1, false) AS (quarter, change, is_new)",
    )
    quarterly_deltas = (
        deltas.filter("quarter IS NOT NULL")
        .groupBy("zip", "risk", "quarter")
        .agg(*exprs("sum(change) AS change", "count_if(is_new) AS new_licenses"))
    )
    quarter_window = "OVER (PARTITION BY zip, risk ORDER BY quarter)"
    running_totals = quarterly_deltas.selectExpr(
        "*",
        f"sum(change) {quarter_window} AS licenses",
        f"lead(quarter) {quarter_window} - 1 AS until",
    )
    last_quarter = inspections.agg(F.max(quarter_number("inspection_date"))).scalar()
    active_ranges = running_totals.filter("licenses > 0").withColumn(
        "until", coalesce("until", last_quarter)
    )
    snapshots = active_ranges.selectExpr(
        "*", "explode(sequence(quarter, until)) AS snapshot"
    )
    return snapshots.withColumn("snapshot_date", quarter_end("snapshot")).selectExpr(
        "snapshot_date",
        "zip",
        "risk",
        "licenses",
        "if(snapshot = quarter, new_licenses, 0) AS new_licenses",
    )
