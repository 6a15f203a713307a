"""Each job against its reference SQL on DuckDB, over the small and the odd tables."""

from __future__ import annotations

from collections import Counter

import pytest

from salesmart.operators import audit, comments, lines, market, mart, quality, reports, specs, topk
from salesmart.plans import jobs, report_jobs

from .conftest import duckdb_over

def nearest_distances(spark, folder):
    """Of sellers at equal distances any may be named, so only the distances are compared."""
    return report_jobs.nearest_seller(spark, folder).select("customer_unique_id", "distance_km")


CASES = {
    "bronze_landing": (jobs.land_bronze, jobs.BRONZE_LANDING_SQL),
    "bronze_orders": (jobs.land_bronze_orders, jobs.BRONZE_ORDERS_SQL),
    "silver_refresh": (jobs.refresh_silver_layer, jobs.SILVER_REFRESH_SQL),
    "full_refresh": (jobs.refresh_all_layers, jobs.FULL_REFRESH_SQL),
    "order_lines": (jobs.order_lines, lines.ORDER_LINES_SQL),
    "customer_mart": (jobs.build_customer_mart, mart.CUSTOMER_MART_SQL),
    "customer_mart_all_ids": (jobs.build_customer_mart_all_ids, mart.CUSTOMER_MART_ALL_IDS_SQL),
    "top_spenders_sp": (jobs.top_spenders_sp, topk.TOP_SPENDERS_SP_SQL),
    "sql_top_spenders": (jobs.sql_top_spenders_sp, topk.TOP_SPENDERS_SP_SQL),
    "top_spenders_each_state": (jobs.top_spenders_each_state, topk.TOP_SPENDERS_EACH_STATE_SQL),
    "customer_location": (jobs.customer_location, mart.CUSTOMER_LOCATION_SQL),
    "orders_with_person": (jobs.orders_with_person, lines.ORDERS_WITH_PERSON_SQL),
    "order_item_fanout": (jobs.order_item_fanout, lines.ORDER_ITEM_FANOUT_SQL),
    "item_categories": (jobs.item_categories, lines.ITEM_CATEGORIES_SQL),
    "customer_summary": (jobs.customer_summary, mart.CUSTOMER_SUMMARY_SQL),
    "reference_date": (jobs.reference_date, mart.REFERENCE_DATE_SQL),
    "category_spend": (jobs.category_spend, mart.CATEGORY_SPEND_SQL),
    "delivery_time": (jobs.delivery_time, mart.DELIVERY_TIME_SQL),
    "recency": (jobs.recency, mart.RECENCY_SQL),
    "top_category": (jobs.top_category, mart.TOP_CATEGORY_SQL),
    "customers_in_state": (jobs.customers_in_sp, topk.CUSTOMERS_IN_STATE_SQL),
    "table_profile": (jobs.bronze_profile, quality.TABLE_PROFILE_SQL),
    "null_counts": (jobs.silver_and_gold_null_counts, quality.NULL_COUNTS_SQL),
    "duplicate_row_count": (jobs.duplicate_row_counts, quality.DUPLICATE_ROW_COUNT_SQL),
    "duplicate_row_listing": (jobs.geolocation_duplicates, quality.DUPLICATE_ROW_LISTING_SQL),
    "missing_columns": (jobs.missing_required_columns, quality.MISSING_COLUMNS_SQL),
    "key_check": (jobs.key_checks, quality.KEY_CHECK_SQL),
    "repeated_key_rows": (jobs.repeated_order_rows, quality.REPEATED_KEY_ROWS_SQL),
    "key_frequencies": (jobs.order_key_frequencies, quality.KEY_FREQUENCIES_SQL),
    "mart_rule_violations": (jobs.mart_rule_violations, quality.MART_RULE_VIOLATIONS_SQL),
    "mart_quality_gate": (jobs.mart_quality_gate, quality.MART_QUALITY_GATE_SQL),
    "bronze_layer_report": (jobs.bronze_layer_report, quality.BRONZE_LAYER_REPORT_SQL),
    "silver_layer_report": (jobs.silver_layer_report, quality.SILVER_LAYER_REPORT_SQL),
    "gold_layer_report": (jobs.gold_layer_report, quality.GOLD_LAYER_REPORT_SQL),
    "table_preview": (jobs.bronze_orders_preview, quality.TABLE_PREVIEW_SQL),
    "unattributed_orders": (jobs.unattributed_orders, audit.UNATTRIBUTED_ORDERS_SQL),
    "spend_reconciliation": (jobs.spend_reconciliation, audit.SPEND_RECONCILIATION_SQL),
    "relationship_orphans": (jobs.relationship_orphans, audit.RELATIONSHIP_ORPHANS_SQL),
    "custom_transform_curation": (jobs.curate_orders_with_transform, jobs.CURATE_ORDERS_WITH_TRANSFORM_SQL),
    "null_token_census": (jobs.token_census, quality.NULL_TOKEN_CENSUS_SQL),
    "parse_order_timestamps": (jobs.parse_order_timestamps, jobs.PARSE_ORDER_TIMESTAMPS_SQL),
    "lenient_timestamps": (jobs.lenient_timestamps, jobs.LENIENT_TIMESTAMPS_SQL),
    "timestamp_type_map": (jobs.order_type_map, jobs.TIMESTAMP_TYPE_MAP_SQL),
    "parse_money": (jobs.parse_item_money, lines.PARSE_MONEY_SQL),
    "line_totals": (jobs.item_line_totals, lines.LINE_TOTALS_SQL),
    "delivery_days": (jobs.delivery_days, lines.DELIVERY_DAYS_SQL),
    "sanitize_zip": (jobs.zip_prefixes, jobs.SANITIZE_ZIP_SQL),
    "normalize_category": (jobs.category_names, jobs.NORMALIZE_CATEGORY_SQL),
    "delivered_item_rows": (jobs.delivered_item_rows, lines.DELIVERED_ITEM_ROWS_SQL),
    "silver_orders": (jobs.curate_orders, specs.SILVER_ORDERS_SQL),
    "silver_customers": (jobs.curate_customers, specs.SILVER_CUSTOMERS_SQL),
    "silver_products": (jobs.curate_products, specs.SILVER_PRODUCTS_SQL),
    "silver_order_items": (jobs.curate_order_items, specs.SILVER_ORDER_ITEMS_SQL),
    "silver_geolocation": (jobs.curate_geolocation, specs.SILVER_GEOLOCATION_SQL),
    "silver_payments": (jobs.curate_payments, specs.SILVER_PAYMENTS_SQL),
    "silver_reviews": (jobs.curate_reviews, specs.SILVER_REVIEWS_SQL),
    "silver_sellers": (jobs.curate_sellers, specs.SILVER_SELLERS_SQL),
    "silver_category_translation": (jobs.curate_category_translation, specs.SILVER_CATEGORY_TRANSLATION_SQL),
    "payment_totals": (report_jobs.payment_totals, reports.PAYMENT_TOTALS_SQL),
    "seller_sales": (report_jobs.seller_sales, reports.SELLER_SALES_SQL),
    "category_sales_by_month": (report_jobs.category_sales_by_month, reports.CATEGORY_SALES_BY_MONTH_SQL),
    "customer_rfm": (report_jobs.customer_rfm, reports.CUSTOMER_RFM_SQL),
    "customer_cohorts": (report_jobs.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    "freight_by_route": (report_jobs.freight_by_route, reports.FREIGHT_BY_ROUTE_SQL),
    "review_score_by_delay": (report_jobs.review_score_by_delay, reports.REVIEW_SCORE_BY_DELAY_SQL),
    "products_bought_together": (report_jobs.products_bought_together, reports.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "later_corrections": (report_jobs.later_corrections, reports.LATER_CORRECTIONS_SQL),
    "price_history": (report_jobs.price_history, market.PRICE_HISTORY_SQL),
    "product_abc": (report_jobs.product_abc, market.PRODUCT_ABC_SQL),
    "installment_mix": (report_jobs.installment_mix, market.INSTALLMENT_MIX_SQL),
    "seller_delivery_times": (report_jobs.seller_delivery_times, market.SELLER_DELIVERY_TIMES_SQL),
    "delivery_promise": (report_jobs.delivery_promise, market.DELIVERY_PROMISE_SQL),
    "spend_by_city": (report_jobs.spend_by_city, market.SPEND_BY_CITY_SQL),
    "review_phrases": (report_jobs.review_phrases, comments.REVIEW_PHRASES_SQL),
    "nearest_seller": (nearest_distances, market.NEAREST_SELLER_DISTANCE_SQL),
}

# The odd tables carry NULLs, repeated rows and repeated keys; these jobs exercise them most.
ODD_CASES = [
    "customer_mart", "customer_mart_all_ids", "order_lines", "top_spenders_each_state",
    "key_check", "duplicate_row_count", "null_token_census", "unattributed_orders",
    "relationship_orphans", "silver_orders", "silver_customers", "silver_products",
    "silver_order_items", "silver_geolocation", "repeated_key_rows", "bronze_layer_report",
    "payment_totals", "seller_sales", "category_sales_by_month", "customer_rfm", "customer_cohorts",
    "freight_by_route", "review_score_by_delay", "products_bought_together", "later_corrections",
    "price_history", "product_abc", "installment_mix", "seller_delivery_times", "delivery_promise", "spend_by_city", "nearest_seller",
    "review_phrases",
]


def normalise(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def compare(spark, folder, name, tmp_path):
    spark.conf.set("spark.salesmart.warehouse", str(tmp_path / "warehouse"))
    try:
        job, sql = CASES[name]
        got = normalise(job(spark, folder).collect())
    finally:
        spark.conf.unset("spark.salesmart.warehouse")
    expected = normalise(duckdb_over(folder).sql(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, data_dir, name, tmp_path):
    compare(spark, f"{data_dir}/sf0.001", name, tmp_path)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, data_dir, name, tmp_path):
    compare(spark, f"{data_dir}/odd", name, tmp_path)
