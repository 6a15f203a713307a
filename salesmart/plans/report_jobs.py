"""Sales, customer and logistics reports over a folder of raw exports.

Each job takes ``(spark, source_dir)`` like those of :mod:`salesmart.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import comments, market, reports
from salesmart.operators.mart import first_account_persons
from salesmart.plans.jobs import build_customer_mart, silver_tables
from salesmart.sources.exports import read_bronze


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return reports.payment_totals(s["shop_payments"], s["shop_order_items"])


def seller_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seller_sales(silver_tables(spark, source_dir)["shop_order_items"])


def category_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return reports.category_sales_by_month(s["shop_orders"], s["shop_order_items"], s["shop_products"], s["shop_category_translation"])


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the customer mart, then score the stored rows: they are read twice."""
    return reports.customer_rfm(build_customer_mart(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    persons = first_account_persons(read_bronze(spark, source_dir, "shop_customers"))
    return reports.customer_cohorts(silver_tables(spark, source_dir)["shop_orders"], persons)


def freight_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return reports.freight_by_route(
        s["shop_order_items"], s["shop_orders"], read_bronze(spark, source_dir, "shop_customers"), s["shop_sellers"], s["shop_geolocation"]
    )


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return reports.review_score_by_delay(s["shop_reviews"], s["shop_orders"])


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.products_bought_together(silver_tables(spark, source_dir)["shop_order_items"])


def later_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.later_corrections({name: read_bronze(spark, source_dir, name) for name in reports.CORRECTED_TABLES})


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return market.price_history(s["shop_order_items"], s["shop_orders"])


def product_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.product_abc(silver_tables(spark, source_dir)["shop_order_items"])


def installment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.installment_mix(silver_tables(spark, source_dir)["shop_payments"])


def seller_delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return market.seller_delivery_times(s["shop_order_items"], s["shop_orders"])


def delivery_promise(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.delivery_promise(silver_tables(spark, source_dir)["shop_orders"], read_bronze(spark, source_dir, "shop_customers"))


def nearest_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the customer mart, then look for a seller near everyone in it."""
    s, mart = silver_tables(spark, source_dir), build_customer_mart(spark, source_dir)
    return market.nearest_seller(mart, s["shop_customers"], s["shop_order_items"], s["shop_products"], s["shop_sellers"], s["shop_geolocation"])


def review_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    return comments.review_phrases(silver_tables(spark, source_dir)["shop_reviews"])


def spend_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the customer mart, then add it up by city: its cities are read twice."""
    return market.spend_by_city(build_customer_mart(spark, source_dir), read_bronze(spark, source_dir, "shop_geolocation"))
