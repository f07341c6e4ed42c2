"""Checks on bronze rows for timeliness, data quality rule failures and internal consistency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from starplate.functions.dates import utc_date
from starplate.functions.sql import exprs, labels_where
from starplate.functions.text import ascii_upper
from starplate.operators.cleanse import distinct_rows, with_fingerprint
from starplate.operators.quality import Rules, expectation_report, passes_all
from starplate.plans import chicago, dallas
from starplate.plans.star import StarSchema
from starplate.sources.feeds import union_feeds

LATE_AFTER_DAYS = 30

# Number of preceding load dates in the baseline, and the alert threshold in standard deviations above it.
BASELINE_LOADS = 8
ALERT_SIGMAS = 4

# Categorical columns of each feed, whose distributions should change only slowly.
CODED_COLUMNS = {
    "chicago": [
        "inspection_type",
        "results",
        "risk",
        "facility_name",
        "violation_code",
        "violation_description",
    ],
    "dallas": ["inspection_type", "has_critical", "inspection_score"],
}


def with_load_lag(bronze: DataFrame) -> DataFrame:
    """Add ``lag``, the number of days from inspection to load. It is negative for future-dated rows."""
    return bronze.withColumn("lag", datediff(utc_date("load_dt"), "inspection_date"))


def summarize_deliveries(bronze: DataFrame) -> DataFrame:
    """Summarize the row count, date range and load lag of each ingested file."""
    return (
        with_load_lag(bronze)
        .groupBy("source_file_path")
        .agg(
            *exprs(
                "max(load_dt) AS loaded_at",
                "count(*) AS row_count",
                "min(inspection_date) AS first_date",
                "max(inspection_date) AS last_date",
                f"count_if(lag > {LATE_AFTER_DAYS}) AS late_rows",
                "count_if(lag < 0) AS future_rows",
                "count_if(inspection_date IS NULL) AS undated_rows",
                "max(lag) AS max_lag_days",
            )
        )
    )


def summarize_rule_outcomes(
    chicago_bronze: DataFrame, dallas_bronze: DataFrame
) -> DataFrame:
    """Count passes and failures for all twelve rules over the distinct rows that reach validation."""
    return union_feeds(
        chicago=_count_rule_outcomes(
            with_fingerprint(chicago.standardize(chicago_bronze)), chicago.RULES
        ),
        dallas=_count_rule_outcomes(
            dallas.STAR.plausible(with_fingerprint(dallas.standardize(dallas_bronze))),
            dallas.RULES,
        ),
    )


def _count_rule_outcomes(fingerprinted: DataFrame, rules: Rules) -> DataFrame:
    rule_results = distinct_rows(
        fingerprinted, *(f"{rule} AS {name}" for name, rule in rules.items())
    )
    return expectation_report(rule_results, {name: name for name in rules})


def find_violation_count_mismatches(chicago_rows: DataFrame) -> DataFrame:
    """Find inspections, per source file, whose distinct violation count does not match the declared count."""
    digests = chicago_rows.filter("inspection_id IS NOT NULL").selectExpr(
        "*", "unhex(sha2(violations, 256)) AS text"
    )
    violation_counts = digests.groupBy("inspection_id", "source_file_path").agg(
        *exprs(
            "min(violation_count) AS declared_min",
            "max(violation_count) AS declared_max",
            "count(DISTINCT text) AS found_count",
        )
    )
    problem_sql = """CASE WHEN declared_min IS NULL THEN 'undeclared'
                      WHEN declared_min != declared_max THEN 'conflicting'
                      WHEN found_count < declared_min THEN 'too_few_rows'
                      WHEN found_count > declared_min THEN 'too_many_rows' END AS problem"""
    return violation_counts.selectExpr("*", problem_sql).filter("problem IS NOT NULL")


def count_field_mismatches(dallas_bronze: DataFrame) -> DataFrame:
    """Count silver rows per month whose source critical flag, year or month conflicts with their text or date."""
    silver = dallas.STAR.silver_columns(
        dallas_bronze,
        "trunc(inspection_date, 'month') AS month_start",
        "inspection_year",
        "inspection_month",
        "has_critical_any IS TRUE AS critical",
        "trim(has_critical_flag_original) AS flag",
    )
    period_missing = "(inspection_year IS NULL OR inspection_month IS NULL)"
    period_mismatch = "(inspection_year != year(month_start) OR inspection_month != month(month_start))"
    return (
        silver.withColumn("flag", ascii_upper("flag"))
        .groupBy("month_start")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count_if(critical AND flag = 'NO') AS flag_missed",
                "count_if(NOT critical AND flag = 'YES') AS flag_unfounded",
                "count_if(flag IS NULL OR flag NOT IN ('YES', 'NO')) AS flag_unknown",
                f"count_if({period_missing}) AS period_missing",
                f"count_if(NOT {period_missing} AND {period_mismatch}) AS period_wrong",
            )
        )
    )


def unusual_loads(star: StarSchema, bronze: DataFrame) -> DataFrame:
    """Compare each load date's volume and rejections with a rolling baseline and list anomalies in ``alerts``.

    Alerts fire when volume is under half or over twice the baseline, when rejections exceed the expected
    count by more than ``ALERT_SIGMAS`` standard deviations, or when the gap since the previous load is over
    twice the longest recent gap. No alerts fire until the baseline window is full. The window runs over
    daily aggregates, so its input is bounded by the number of calendar days.
    """
    rows = star.derive(star.standardize(bronze)).withColumn(
        "load_date", utc_date("load_dt")
    )
    daily_counts = rows.groupBy("load_date").agg(
        *exprs(
            "count(*) AS landed_rows",
            f"count_if(({passes_all(star.all_tests)}) IS NOT TRUE) AS rejected_rows",
        )
    )
    baseline_window = f"OVER (ORDER BY load_date ROWS BETWEEN {BASELINE_LOADS} PRECEDING AND 1 PRECEDING)"
    with_gaps = daily_counts.selectExpr(
        "*",
        "datediff(load_date, lag(load_date) OVER (ORDER BY load_date)) AS days_waited",
    )
    with_baseline = with_gaps.selectExpr(
        "*",
        f"max(days_waited) {baseline_window} AS longest_wait",
        f"avg(landed_rows) {baseline_window} AS usual_rows",
        # Laplace smoothing keeps the rate strictly between 0 and 1.
        f"(sum(rejected_rows) {baseline_window} + 1) / (sum(landed_rows) {baseline_window} + 2) AS rate",
        f"count(*) {baseline_window} = {BASELINE_LOADS} AS has_past",
    )
    rejection_threshold = (
        f"landed_rows * rate + {ALERT_SIGMAS} * sqrt(landed_rows * rate * (1 - rate))"
    )
    alerts = {
        "volume_down": "has_past AND landed_rows * 2 < usual_rows",
        "volume_up": "has_past AND landed_rows > usual_rows * 2",
        "rejections_up": f"has_past AND rejected_rows > {rejection_threshold}",
        "after_gap": "has_past AND days_waited > longest_wait * 2",
    }
    return with_baseline.withColumn("alerts", labels_where(alerts)).selectExpr(
        "load_date",
        "days_waited",
        "landed_rows",
        "usual_rows",
        "rejected_rows",
        "landed_rows * rate AS usual_rejected",
        "alerts",
    )
