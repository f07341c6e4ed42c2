"""Row-level tests for the silver layer and star schema, including cases that duplicate or drop rows."""

from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr, lit
from starplate.jobs import refresh
from starplate.plans import chicago, dallas
from starplate.plans.star import FACT_DIMENSIONS
from starplate.sources.feeds import CHICAGO, DALLAS, normalize_column_names
from tests import awkward
from tests.compare import assert_same_rows
from tests.rows import bronze, chicago_row, dallas_row, file_lineage


def build_star_tables(star, bronze_df):
    silver_df = star.silver(bronze_df)
    tables = {
        name: build_dimension(silver_df)
        for name, build_dimension in star.dimensions.items()
    }
    fact_df = star.fact(silver_df, *(tables[name] for name in FACT_DIMENSIONS))
    return tables | {
        "silver": silver_df,
        "fact": fact_df,
        "bridge": star.bridge(silver_df, fact_df, tables["violation"]),
    }


@pytest.fixture
def long_feed(spark):
    return lambda *rows: build_star_tables(chicago.STAR, bronze(spark, CHICAGO, rows))


@pytest.fixture
def wide_feed(spark):
    return lambda *rows: build_star_tables(dallas.STAR, bronze(spark, DALLAS, rows))


def digest(text):
    return sha256(text.encode()).hexdigest()


def csv_text(feed, rows):
    fields = list(feed.columns)[: len(feed.header)]
    records = (
        ["" if row.get(name) is None else str(row[name]) for name in fields]
        for row in rows
    )
    return "\n".join(map(awkward.csv_line, [list(feed.header), *records]))


def test_deduplication_is_scoped_to_source_file(long_feed):
    overridden_row = chicago_row(dba_name="cafe a", new_dba_name="CAFE A")
    silver_df = long_feed(
        chicago_row(),
        chicago_row(),
        overridden_row,
        chicago_row(**file_lineage("b.csv")),
    )["silver"]
    assert_same_rows(silver_df.select("source_file_name"), [("a.csv",), ("b.csv",)])


def test_result_scoring_ignores_case_but_not_whitespace(long_feed):
    scores = {
        "pass": 90,
        "Pass w/Conditions": 80,
        "Fail": 70,
        "No Entry": 0,
        "Pass ": None,
    }
    silver_df = long_feed(*(chicago_row(results=result) for result in scores))["silver"]
    assert_same_rows(
        silver_df.select("results", "violation_score_chicago"), scores.items()
    )


def test_chicago_surrogate_keys_match_for_numeric_and_string_columns(spark):
    bronze_df = bronze(
        spark, CHICAGO, [chicago_row(), chicago_row(inspection_id=2, license=None)]
    )
    cast_df = bronze_df.withColumns(
        {
            "license": expr("string(license)"),
            "violation_code": expr("int(violation_code)"),
        }
    )
    for df in (bronze_df, cast_df):
        tables = build_star_tables(chicago.STAR, df)
        expected = [
            (digest(f"{license}||CAFE A||1 MAIN ST||60601"),)
            for license in ("100", "NA")
        ]
        assert_same_rows(tables["restaurant"].select("restaurant_key"), expected)
        bridge_key = digest(digest("1|20210101") + "||" + digest("3"))
        assert_same_rows(
            tables["bridge"].select("inspection_violation_key"), [(bridge_key,)]
        )


@pytest.mark.parametrize("change", [{"risk": "Low"}, {"dba_name": "CAFE Z"}])
def test_conflicting_restaurant_attributes_double_fact_rows(long_feed, change):
    assert (
        long_feed(chicago_row(), chicago_row(inspection_id=2, **change))["fact"].count()
        == 4
    )


def test_chicago_bridge_grows_quadratically_and_skips_null_inspection_ids(long_feed):
    tables = long_feed(
        *(chicago_row(violation_code=code) for code in "123"),
        chicago_row(inspection_id=None),
    )
    assert tables["fact"].filter("inspection_fact_key IS NULL").count() == 1
    assert tables["bridge"].count() == 9


def test_scores_must_be_plausible_and_at_most_100(wide_feed):
    cases = [
        (90, 3),
        (90, 4),
        (89, 25),
        (None, 3),
        (None, 4),
        (100, 0),
        (101, 0),
        (-5, 0),
    ]
    silver_df = wide_feed(
        *(dallas_row(*["x"] * count, inspection_score=score) for score, count in cases)
    )["silver"]
    assert_same_rows(
        silver_df.select("inspection_score", "violation_count"),
        [(90, 3), (89, 25), (100, 0), (-5, 0)],
    )


def test_critical_flag_is_null_when_no_violation_matches_and_any_is_null(wide_feed):
    rows = [
        dallas_row(),
        dallas_row("", ""),
        dallas_row(*["x"] * 25),
        dallas_row(*[None] * 24, "URGENT"),
    ]
    silver_df = wide_feed(*rows)["silver"]
    expected = [(0, None), (2, None), (25, False), (1, True)]
    assert_same_rows(silver_df.select("violation_count", "has_critical_any"), expected)


def test_dallas_inspections_in_same_month_share_violations(wide_feed):
    tables = wide_feed(
        dallas_row("A", "A"), dallas_row("B", inspection_date=date(2021, 3, 20))
    )
    fact_keys = [
        digest(f"{digest('CAFE B||2 ELM ST||75201')}|{day}|Routine")
        for day in (20210304, 20210320)
    ]
    fact_df = tables["fact"].select("inspection_fact_key", "source_file_name")
    assert_same_rows(fact_df, [(key, "wide_export") for key in fact_keys])
    bridge_df = tables["bridge"].select("inspection_fact_key", "violation_desc")
    assert_same_rows(bridge_df, [(key, text) for key in fact_keys for text in "AAB"])


def test_fiscal_year_label_produces_fact_but_no_bridge_rows(spark):
    tables = build_star_tables(
        dallas.STAR,
        bronze(spark, DALLAS, [dallas_row("A")]).withColumn(
            "inspection_year", lit("FY2021")
        ),
    )
    assert (tables["fact"].count(), tables["bridge"].count()) == (1, 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    dates_df = chicago.STAR.valid_rows(CHICAGO.inspections(spark, small_data)).select(
        "inspection_date"
    )
    scan_metadata = (
        dates_df._jdf.queryExecution().sparkPlan().collectLeaves().head().metadata()
    )
    assert "EqualTo(valid_zip,Valid)" in scan_metadata.apply("PushedFilters")
    assert "violations" not in scan_metadata.apply("ReadSchema")


def test_incremental_refresh_processes_only_new_files_and_matches_full_refresh(
    warehouse, tmp_path, stop_once_at
):
    star = chicago.STAR
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_and_refresh(filename):
        (landing_dir / filename).write_text(
            csv_text(CHICAGO, [chicago_row(), chicago_row(), chicago_row(zip=None)])
        )
        refresh.refresh(
            warehouse, star, str(landing_dir), quarantine=True, incremental=True
        )

    land_and_refresh("a.csv")
    initial_parts = warehouse.parts(star.silver_table)
    stop_once_at(star.silver_table)
    with pytest.raises(InterruptedError):
        land_and_refresh("b.csv")
    land_and_refresh("c.csv")

    bronze_df = normalize_column_names(warehouse.read(star.bronze_table))
    assert initial_parts.items() < warehouse.parts(star.silver_table).items()
    assert_same_rows(warehouse.read(star.silver_table), star.silver(bronze_df))
    assert_same_rows(warehouse.read(star.quarantine_table), star.quarantine(bronze_df))
    assert (
        warehouse.read(star.fact_table).count() == 3
        and len(warehouse.unused_folders(star.silver_table)) == 1
    )
