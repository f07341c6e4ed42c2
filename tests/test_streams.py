"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starplate import plain_sql
from starplate.functions.dates import is_before
from starplate.jobs import refresh
from starplate.plans import dallas
from starplate.sources.feeds import CHICAGO, DALLAS
from starplate.sources.folder import BATCH_BYTES_SETTING
from starplate.sources.warehouse import Warehouse
from starplate.streaming import monitors, tables
from starplate.streaming.queries import DIMENSIONS_AS_OF
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import chicago_row, write_rows

ROWS = {"chicago": awkward.chicago_rows(), "dallas": awkward.dallas_rows()}


@pytest.mark.parametrize(
    ("job", "feed", "statement"),
    [
        (tables.append_chicago_silver, CHICAGO, "stream_silver_chicago"),
        (tables.append_dallas_facts, DALLAS, "stream_dallas_facts"),
        (monitors.track_rule_metrics, CHICAGO, "stream_rule_metrics"),
        (monitors.track_rolling_scores, DALLAS, "stream_dallas_rolling_scores"),
        (monitors.track_license_status, CHICAGO, "stream_license_status"),
        (monitors.track_unresolved_failures, CHICAGO, "stream_unresolved_failures"),
    ],
)
def test_stream_handles_out_of_order_rows_restart_and_replay(
    spark, warehouse, tmp_path, awkward_data, stop_once_at, job, feed, statement
):
    if job is tables.append_dallas_facts:
        history_df = DALLAS.inspections(spark, awkward_data).filter(
            is_before("load_dt", DIMENSIONS_AS_OF)
        )
        refresh.store_silver(warehouse, dallas.STAR, history_df)
        refresh.store_fact(warehouse, dallas.STAR)

    def run_stream():
        return job(warehouse, feed.inspection_stream(spark, str(tmp_path)), "result")

    shuffled_rows = random.Random(4).sample(ROWS[feed.name], len(ROWS[feed.name]))
    table_path = tmp_path / f"{feed.name}_inspections.parquet"
    write_rows(table_path / "first.parquet", feed, shuffled_rows[::2])
    run_stream()
    write_rows(table_path / "second.parquet", feed, shuffled_rows[1::2])
    stop_once_at("result")
    with pytest.raises(StreamingQueryException):
        run_stream()
    stop_once_at("result", after=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert_matches_sql(run_stream(), plain_sql.statement(statement), awkward_data)


def test_backlog_split_into_micro_batches_matches_batch_result(
    spark, tmp_path, awkward_data
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    for i in range(3):
        write_rows(
            tmp_path / "dallas_inspections.parquet" / f"{i}.parquet",
            DALLAS,
            ROWS["dallas"][i::3],
        )
    scores_df = monitors.track_rolling_scores(
        warehouse, DALLAS.inspection_stream(session, str(tmp_path))
    )
    assert len(warehouse.parts(monitors.ROLLING_SCORES.name)) == 3
    assert_matches_sql(
        scores_df, plain_sql.statement("stream_dallas_rolling_scores"), awkward_data
    )


def test_late_arriving_pass_retracts_alert(spark, warehouse, tmp_path):
    def ingest_batch(name, *rows):
        write_rows(
            tmp_path / "chicago_inspections.parquet" / f"{name}.parquet", CHICAGO, rows
        )
        return monitors.track_unresolved_failures(
            warehouse, CHICAGO.inspection_stream(spark, str(tmp_path))
        )

    other_license_row = chicago_row(
        inspection_id=2, license=200, inspection_date=date(2021, 6, 1)
    )
    alerts_df = ingest_batch("first", chicago_row(results="Fail"), other_license_row)
    assert_same_rows(alerts_df, [(100, 1, date(2021, 1, 1), date(2021, 1, 31))])
    assert (
        ingest_batch(
            "late", chicago_row(inspection_id=3, inspection_date=date(2021, 1, 31))
        ).count()
        == 0
    )
