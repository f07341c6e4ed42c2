"""Tests for replacing, appending to, merging and publishing warehouse tables."""

import pytest
from pyspark.sql.functions import expr

from starplate.session import materialize, scratch_path
from starplate.sources.warehouse import GOLD, Warehouse
from tests.rows import table


def test_replace_preserves_tags_and_existing_snapshots(spark, warehouse):
    snapshot_df = warehouse.replace("numbers", spark.range(3), GOLD)
    warehouse.replace("numbers", snapshot_df.filter("id > 0"))
    reopened = Warehouse(spark, warehouse.root)
    assert (snapshot_df.count(), reopened.read("numbers").count()) == (3, 2)
    assert reopened.tags("numbers") == GOLD


def test_interrupted_write_leaves_table_unchanged(spark, warehouse, stop_once_at):
    warehouse.replace("numbers", spark.range(3))
    stop_once_at("numbers")
    with pytest.raises(InterruptedError):
        warehouse.replace("numbers", spark.range(9))
    assert warehouse.read("numbers").count() == 3


def test_append_is_idempotent_per_label(spark, warehouse):
    for label in ("a", "b", "a"):
        warehouse.append("numbers", spark.range(2), label)
    assert warehouse.read("numbers").count() == 4


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="numbers"):
        warehouse.read("numbers")


def test_replace_parts_rejects_overwriting_unlisted_part(spark, warehouse):
    parity = expr("string(id % 2)")
    warehouse.replace_parts("numbers", spark.range(4), parity, [])
    with pytest.raises(ValueError, match="not to be replaced"):
        warehouse.replace_parts("numbers", spark.range(2), parity, ["0"])
    assert warehouse.read("numbers").count() == 4


def test_publish_exposes_rows_and_tags_in_catalog(spark, warehouse):
    for label in ("a", "b"):
        warehouse.append("numbers", spark.range(2).toDF("Raw Name - 1"), label, GOLD)
        warehouse.publish("numbers", "published")
    assert spark.table("published.numbers").columns == ["Raw Name - 1"]
    assert spark.table("published.numbers").count() == 4
    assert ("quality", "gold") in spark.sql(
        "SHOW TBLPROPERTIES published.numbers"
    ).collect()


def test_unused_folders_match_replaced_paths(spark, warehouse):
    parity = expr("string(id % 2)")
    warehouse.replace("numbers", spark.range(4))
    replaced_paths = [warehouse.parts("numbers")["all"]]
    warehouse.replace_parts("numbers", spark.range(4), parity, ["all"])
    replaced_paths.append(warehouse.parts("numbers")["0"])
    warehouse.replace_parts("numbers", spark.range(1), parity, ["0"])
    warehouse.append("numbers", spark.range(1), "more")
    assert warehouse.unused_folders("numbers") == sorted(replaced_paths)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.sparkContext.getCheckpointDir())
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_cluster_checkpoint_config_takes_precedence(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert materialize(session.range(3)).count() == 3
    assert list(tmp_path.rglob("*.parquet"))
