"""Tests for code paths specific to large or skewed inputs: shuffle and salted joins, map-side reduction and retries."""

import random
import re
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from starplate import catalog, session
from starplate.jobs import refresh
from starplate.operators.joins import skew_join
from starplate.operators.latest import top_row_per_key
from starplate.plans import chicago, dallas
from starplate.reports.sequences import find_failure_streaks
from starplate.sources.feeds import CHICAGO, DALLAS
from starplate.sources.landing import deliver
from tests.compare import assert_same_rows
from tests.rows import (
    bronze,
    chicago_row,
    dallas_row,
    files_table,
    table,
    write_data_folder,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_salts_only_when_shuffling_hot_key(spark):
    def is_salted(key_expr: str, right_row_count: int) -> bool:
        left_df = spark.range(9000).selectExpr("id", f"{key_expr} AS key")
        return "join_salt" in get_executed_plan(
            skew_join(left_df, spark.range(right_row_count).toDF("key"), ["key"])
        )

    assert is_salted("if(id < 3000, 0, id)", right_row_count=10**9)
    assert not is_salted("if(id < 3000, 0, id)", right_row_count=10)
    assert not is_salted("id", right_row_count=10**9)


def test_superseded_rows_are_dropped_before_shuffle(spark):
    latest_df = top_row_per_key(
        spark.range(1000).selectExpr("id DIV 900 AS key", "id"), ["key"], ["id"]
    )
    _, pre_shuffle_plan = get_executed_plan(latest_df).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert_same_rows(latest_df, [(0, 899), (1, 999)])


def test_bridge_keeps_all_links_for_inspection_with_many_fact_rows(spark, tmp_path):
    uncoded_rows = [
        chicago_row(violation_code=None, violations=f"note {i}") for i in range(2500)
    ]
    data_dir = write_data_folder(
        tmp_path, [*uncoded_rows, chicago_row(), chicago_row(inspection_id=2)]
    )
    bridge_df = catalog.queries()["fact_chicago_inspection_violation"](spark, data_dir)
    assert_same_rows(
        bridge_df.groupBy("inspection_violation_key").count().select("count"),
        [(2501,), (1,)],
    )


@pytest.mark.parametrize("star", [chicago.STAR, dallas.STAR], ids=["chicago", "dallas"])
def test_bridge_uses_single_salted_join_for_hot_key(
    spark, warehouse, without_broadcast, stored_plans, star
):
    rows = [
        (
            chicago_row(inspection_id=max(i, 299), violation_code=str(i))
            if star is chicago.STAR
            else dallas_row(f"text {i}", restaurant_name=str(max(i, 299)))
        )
        for i in range(900)
    ]
    refresh.store_silver(warehouse, star, bronze(spark, star.feed, rows))
    assert refresh.store_gold(warehouse, star).count() == 300 * 300 + 600
    (join_node,) = re.findall(rf"Join \[{star.link[0]}#.*", "".join(stored_plans))
    assert "join_salt" in join_node


def test_failure_streaks_span_id_blocks_within_a_day(spark):
    rng = random.Random(1)
    visits = sorted(
        (date(2021, 1, rng.randint(1, 3)), i, rng.random() < 0.8)
        for i in range(-90, 300)
    )
    runs = [list(run) for _, run in groupby(visits, key=lambda visit: visit[2])]
    expected = [
        (
            1,
            run[0][1],
            run[0][0],
            run[-1][0],
            len(run),
            next_run[0][0] if next_run else None,
        )
        for run, next_run in zip(runs, [*runs[1:], None])
        if run[0][2] and len(run) > 1
    ]
    df = table(
        spark, visits, inspection_date="date", inspection_id="bigint", failed="boolean"
    )
    df = df.selectExpr("*", "1L AS license", f"{chicago.FAIL} AS score")
    assert_same_rows(find_failure_streaks(df, ids_per_block=8), expected)


def test_key_audit_counts_bridge_too_large_to_materialize(spark, tmp_path):
    rows = [
        dallas_row(
            *["leak"] * 25,
            inspection_date=date(2021, 3, 1) + timedelta(i % 20),
            filename=str(i),
        )
        for i in range(20_000)
    ]
    audit_df = catalog.queries()["gold_key_audit"](
        spark, write_data_folder(tmp_path, dallas=rows)
    )
    bridge_audit_df = audit_df.filter(col("table_name") == dallas.STAR.bridge_table)
    assert_same_rows(
        bridge_audit_df.select("row_count", "distinct_keys"), [(25 * 20_000**2, 20)]
    )


def test_shuffle_partitions_scale_with_stored_input_size_only_during_job(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(session, "STORED_BYTES_PER_TASK", 100)
    df = CHICAGO.inspections(spark, small_data)
    default_tasks = session.target_task_count(spark)
    with session.tune_partitions_for(df):
        tasks = session.target_task_count(spark)
        assert (
            tasks > default_tasks
            and f", {tasks}), ENSURE_REQUIREMENTS"
            in get_executed_plan(chicago.dim_restaurant(df))
        )
    with session.tune_partitions_for(spark.createDataFrame([], DALLAS.schema)):
        assert session.target_task_count(spark) == default_tasks


def test_tuning_preserves_user_config(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    open_cost_key = "spark.sql.files.openCostInBytes"
    with session.tuned(spark, {partitions_key: "99", open_cost_key: "1k"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(open_cost_key)) == (
            "8",
            "1k",
        )
    assert (spark.conf.get(partitions_key), spark.conf.get(open_cost_key, None)) == (
        "8",
        None,
    )


def test_retried_tasks_write_each_file_and_row_exactly_once(spark, warehouse, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    file_contents = {f"{i}.csv": f"Name\n{i}\n" for i in range(6)}
    files_df = spark.createDataFrame(files_table(file_contents)).coalesce(2)
    flaky_df = files_df.mapInArrow(fail_first_attempt, files_df.schema)

    deliver(flaky_df, str(tmp_path / "landing"))
    assert {
        file.name: file.read_text() for file in (tmp_path / "landing").glob("[!.]*")
    } == file_contents
    assert_same_rows(warehouse.replace("files", flaky_df), files_df)
