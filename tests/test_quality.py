"""Quality operators on small invented tables, and the properties of curation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.dedup import first_per_key
from salesmart.operators.mart import MART_COLUMNS, MART_SCHEMA
from salesmart.plans import jobs
from salesmart.sources.exports import EXPORT_NAMES, read_export


def test_three_copies_give_surplus_two_and_listing_three(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, "a", None), (3, "a", None), (4, "b", "x")], "line_no long, k string, v string"
    )
    surplus = quality.surplus_rows(df, ["k", "v"]).first().surplus_rows
    assert surplus == 2
    listing = quality.duplicate_row_listing(df, exclude=("line_no",)).collect()
    assert sorted(tuple(r) for r in listing) == [("a", None), ("a", None)]
    repeated = quality.repeated_key_rows(df, ["k"]).collect()
    assert sorted(r.line_no for r in repeated) == [1, 2, 3]


def test_null_keys_count_as_one_value(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a")], "line_no long, k string")
    [row] = quality.key_check({"t": (df, ["k"])}).collect()
    assert (row.row_count, row.null_keys, row.surplus_keys) == (3, 2, 1)
    kept = first_per_key(df, ["k"]).collect()
    assert sorted((r.line_no, r.k) for r in kept) == [(1, None), (3, "a")]


def test_first_per_key_is_idempotent_and_partition_independent(spark):
    rows = [(i, f"k{i % 7}", f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "line_no long, k string, v string")
    once = sorted(first_per_key(df, ["k"]).collect())
    twice = sorted(first_per_key(first_per_key(df, ["k"]), ["k"]).collect())
    shuffled = sorted(first_per_key(df.repartition(13), ["k"]).collect())
    assert once == twice == shuffled
    assert [r.line_no for r in once] == list(range(7))


def mart_rows(spark, rows):
    return spark.createDataFrame(rows, MART_SCHEMA)


GOOD = ("u1", "SP", "x", 1, 1.0, dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2), 3, 1.0, "a")


@pytest.mark.parametrize(
    "broken, rule",
    [
        ([GOOD, GOOD], "duplicate_key"),
        ([GOOD, (None,) + GOOD[1:]], "null_key"),
        ([GOOD, ("u2",) + GOOD[1:5] + (dt.datetime(2018, 2, 1), dt.datetime(2018, 1, 1)) + GOOD[7:]], "first_after_last"),
    ],
)
def test_gate_fails_only_on_the_broken_rule(spark, broken, rule):
    with pytest.raises(quality.QualityGateError, match=rule):
        quality.quality_gate(spark, mart_rows(spark, broken), MART_COLUMNS)


def test_gate_reports_negative_recency_without_failing(spark):
    row = GOOD[:7] + (-2,) + GOOD[8:]
    report = {r.rule: (r.severity, r.violations) for r in quality.quality_gate(spark, mart_rows(spark, [row]), MART_COLUMNS).collect()}
    assert report["negative_recency"] == ("warning", 1)
    assert all(v == 0 for k, (_, v) in report.items() if k != "negative_recency")


def test_gate_fails_on_missing_column(spark):
    df = mart_rows(spark, [GOOD]).drop("total_gasto")
    with pytest.raises(quality.QualityGateError, match="missing_columns=1"):
        quality.quality_gate(spark, df, MART_COLUMNS)


def test_rule_violations_on_empty_mart(spark):
    got = {r.rule: r.violations for r in quality.rule_violations(mart_rows(spark, [])).collect()}
    assert got == {"first_after_last": 0, "negative_recency": 0}


def test_token_census_counts_exact_tokens_only(spark):
    df = spark.createDataFrame(
        [(1, "NA", "x"), (2, "NA", ""), (3, "Na", None), (4, " NA", "null")], "line_no long, a string, b string"
    )
    got = sorted(tuple(r) for r in quality.null_token_census({"t": df}).collect())
    assert got == [("t", "a", "NA", 2), ("t", "b", "", 1), ("t", "b", "null", 1)]


def test_missing_columns_allows_extras(spark):
    got = quality.missing_columns(spark, {"t": ["a", "b"]}, {"t": ["a", "c"]}).collect()
    assert [tuple(r) for r in got] == [("t", "b")]


def test_preview_in_file_order(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(30, 0, -1)], "line_no long, v string").repartition(5)
    assert [r.line_no for r in quality.preview(df, 10).collect()] == list(range(1, 11))


def test_layer_report_figures(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "")], "k string, v string")
    got = {r.column_name: tuple(r)[2:] for r in quality.layer_report({"t": df}).collect()}
    assert got == {"k": ("string", 3, 0, 1), "v": ("string", 3, 2, 1)}


def test_missing_required_column_of_an_export_is_reported(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    jobs.build_customer_mart(spark, source)
    for name in EXPORT_NAMES:
        df = read_export(spark, source, name)
        (df.drop("price") if name == "shop_order_items" else df).limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = jobs.missing_required_columns(spark, str(tmp_path)).collect()
    assert [tuple(r)[:2] for r in rows] == [("shop_order_items", "price")]


def test_custom_curation_leaves_silver_orders_alone(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    jobs.curate_orders(spark, source)
    before = spark.table("silver.shop_orders").groupBy("order_status").count().collect()
    jobs.curate_orders_with_transform(spark, source)
    assert sorted(spark.table("silver.shop_orders").groupBy("order_status").count().collect()) == sorted(before)
