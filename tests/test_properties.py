"""Properties of the mart: independent of partitioning and time zone; spend laws hold."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.operators import audit
from salesmart.operators.curate import curate
from salesmart.operators.lines import order_lines_exact
from salesmart.operators.specs import SPECS
from salesmart.plans import jobs
from salesmart.plans.gold import mart_from_silver
from salesmart.sources.exports import to_bronze


def test_mart_does_not_depend_on_partitions_or_time_zone(spark, data_dir):
    folder = f"{data_dir}/odd"
    base = sorted(jobs._mart(spark, folder).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        other = sorted(jobs._mart(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_spend_laws(spark, data_dir):
    silver = jobs.silver_tables(spark, f"{data_dir}/odd")
    lines = order_lines_exact(silver["shop_orders"], silver["shop_customers"], silver["shop_order_items"], None)
    row = audit.spend_reconciliation(mart_from_silver(silver), lines).first()
    assert row.mart_spend == row.attributed_spend
    assert round(row.all_spend - row.attributed_spend - row.unattributed_spend, 6) == 0


def test_bad_date_in_kept_row_fails_curation(spark):
    # An invented order whose purchase time is unreadable text.
    raw = spark.createDataFrame(
        [(1, "o1", "c1", "delivered", "yesterday", None, None, None, None)],
        "line_no bigint, order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string",
    )
    with pytest.raises(PySparkException, match="unparseable timestamp"):
        curate(to_bronze(raw), SPECS["shop_orders"]).collect()


def test_silver_orders_types_every_date(spark, data_dir):
    silver = jobs.silver_tables(spark, f"{data_dir}/sf0.001")["shop_orders"]
    types = dict(silver.dtypes)
    assert {types[c] for c in types if "date" in c or "timestamp" in c or c.endswith("_at")} == {"timestamp_ntz"}
    assert silver.where(F.col("order_id").isNull()).count() <= 1
