"""Column functions: missing-value tokens, timestamps, money, ZIPs and categories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.functions import (
    line_total,
    normalize_category,
    null_tokens,
    parse_money,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    sanitize_zip,
    timestamp_type_map,
    whole_days,
)


def values(spark, data, expr, schema="v string"):
    df = spark.createDataFrame([(x,) for x in data], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_tokens_become_null_and_look_alikes_stay(spark):
    data = ["NA", "null", "None", "", "nan", "#N/A", "<NA>", "Na", "none", " NA", "-", "abc", None]
    got = values(spark, data, null_tokens)
    assert got[:7] == [None] * 7
    assert got[7:] == ["Na", "none", " NA", "-", "abc", None]


def test_strict_timestamps(spark):
    data = ["2018-01-02", "2018-01-02 10:11:12", "2018-01-02T10:11:12", "2018-01-02 10:11:12.5", None]
    got = values(spark, data, lambda c: parse_timestamp_strict(c, "v"))
    assert got == [
        dt.datetime(2018, 1, 2),
        dt.datetime(2018, 1, 2, 10, 11, 12),
        dt.datetime(2018, 1, 2, 10, 11, 12),
        dt.datetime(2018, 1, 2, 10, 11, 12, 500000),
        None,
    ]


@pytest.mark.parametrize("bad", ["x", "2018", "2018-1-2", "2018-01-02 10:11:12Z", "2018-13-01"])
def test_strict_timestamp_fails_on_other_text(spark, bad):
    with pytest.raises(PySparkException):
        values(spark, [bad], lambda c: parse_timestamp_strict(c, "v"))


def test_lenient_timestamps_give_null(spark):
    got = values(spark, ["x", "2018-1-2", "2018-01-02"], parse_timestamp_lenient)
    assert got == [None, None, dt.datetime(2018, 1, 2)]


def test_money(spark):
    data = ["1e2", "1,5", "NaN", "Infinity", "139,90", "R$ 5,90", " 12.5 ", ".5", "-0.125", "1e16", "abc", None]
    got = values(spark, data, parse_money)
    assert got == [
        Decimal("100.00"), None, None, None, None, None, Decimal("12.50"), Decimal("0.50"),
        Decimal("-0.13"), None, None, None,
    ]


def test_line_total_counts_missing_parts_as_zero(spark):
    df = spark.createDataFrame([("10.00", "2.00"), ("abc", "20.00"), (None, None)], "p string, f string")
    got = [r[0] for r in df.select(line_total(F.col("p"), F.col("f"))).collect()]
    assert got == [Decimal("12.00"), Decimal("20.00"), Decimal("0.00")]


def test_zip(spark):
    # Full-width digits are kept as written.
    data = ["CEP 12345-678", "1234567", "1310", "01310", "０１３１０", None]
    assert values(spark, data, sanitize_zip) == ["12345", "12345", None, "01310", "０１３１０", None]


def test_category(spark):
    data = ["\tAÇÃO ", "Cama Mesa", " beleza　", " \n ", "ILUMINAÇÃO_LED", None]
    assert values(spark, data, normalize_category) == ["ação", "cama mesa", "beleza", "", "iluminação_led", None]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_whole_days_floor_in_every_zone(spark, zone):
    pairs = [
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00", 0),
        ("2018-01-01 23:00:00", "2018-02-07 10:00:00", 36),
        ("2018-02-15 12:00:00", "2018-02-15 11:00:00", -1),
        ("2018-11-03 00:30:00", "2018-11-04 01:10:00", 1),
        ("2018-01-05 00:00:00", "2018-01-01 00:00:00", -4),
        ("2018-01-05 00:00:01", "2018-01-01 00:00:00", -5),
    ]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        got = [r[0] for r in df.select(whole_days(F.col("a"), F.col("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [d for _, _, d in pairs]


def test_type_map_by_name():
    got = timestamp_type_map(["order_id", "order_approved_at", "order_purchase_timestamp", "x_date"])
    assert got == {
        "order_id": "string",
        "order_approved_at": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "x_date": "timestamp_ntz",
    }


def test_line_ends_after_values_are_refused(spark):
    df = spark.createDataFrame([(f"2018-01-01 10:00:00{end}", f"5{end}") for end in ("\n", "\r", "\r\n")], "t string, m string")
    assert all(r == (None, None) for r in df.select(parse_timestamp_lenient(F.col("t")), parse_money(F.col("m"))).collect())
    for row in df.collect():
        with pytest.raises(PySparkException):
            df.where(F.col("t") == row.t).select(parse_timestamp_strict(F.col("t"))).collect()
