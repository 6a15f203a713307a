"""Whole tables aren't shuffled where a few short rows tell what is needed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import dedup
from salesmart.plans import erasure
from salesmart.sources.warehouse import Warehouse


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to every executor."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("few", [100, 0])
def test_rows_with_repeated_and_null_keys_are_kept_once(spark, monkeypatch, few):
    monkeypatch.setattr(dedup, "BROADCAST_ROWS", few)
    rows = [(3, "a", "1", "x"), (1, "a", "1", "y"), (2, "a", None, "z"), (5, "a", None, "w"), (4, None, None, "v"), (6, "b", "1", "u")]
    df = spark.createDataFrame(rows, "line_no long, k string, l string, v string")
    with dedup.rare_repeats_first_per_key(df, ["k", "l"]) as kept:
        assert sorted(r.v for r in kept.collect()) == ["u", "v", "y", "z"]


def test_warehouse_tables_are_compressed_with_zstd(spark, warehouse_root):
    written = Warehouse(spark, warehouse_root, in_catalog=False).replace("bronze", "t", spark.range(10))
    assert all(".zstd." in path for path in spark.read.parquet(written.path).inputFiles())


def test_erasing_a_few_rows_shuffles_no_table(spark, large_tables):
    table = spark.range(1000).select(F.col("id").cast("string").alias("order_id"), "id")
    with dedup.sent_if_few(spark.createDataFrame([("7",)], "order_id string")) as gone:
        left = erasure._without(table, "order_id", gone)
        assert "Exchange hashpartitioning" not in plan(left)
        assert left.count() == 999
