"""The nine silver table recipes, and reference SQL for each silver table.

The SQL constants state what each table holds independently of the DataFrame code, in a
dialect DuckDB runs over the raw exports registered as views under their export names.
Tests compare the curated tables with them.
"""

from __future__ import annotations

from salesmart.functions.text import normalize_category, sanitize_zip
from salesmart.functions.timestamps import parse_timestamp_strict
from salesmart.operators.curate import TableSpec

ORDER_DATE_COLUMNS: tuple[str, ...] = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _strict_timestamp(c, name):
    return parse_timestamp_strict(c, name)


def _zip5(c, name):
    return sanitize_zip(c)


def _category(c, name):
    return normalize_category(c)


ORDERS = TableSpec(
    name="shop_orders",
    key=("order_id",),
    derive={c: _strict_timestamp for c in ORDER_DATE_COLUMNS},
    required=("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"),
)
CUSTOMERS = TableSpec(
    name="shop_customers",
    key=("customer_unique_id",),
    derive={"customer_zip_code_prefix": _zip5},
    required=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
)
PRODUCTS = TableSpec(
    name="shop_products",
    key=("product_id",),
    derive={"product_category_name": _category},
    required=("product_id", "product_category_name"),
)
ORDER_ITEMS = TableSpec(
    name="shop_order_items",
    key=("order_id", "order_item_id"),
    required=("order_id", "order_item_id", "product_id", "price", "freight_value"),
)
GEOLOCATION = TableSpec(
    name="shop_geolocation",
    key=("geolocation_zip_code_prefix",),
    required=("geolocation_zip_code_prefix",),
)
PAYMENTS = TableSpec(
    name="shop_payments",
    key=("order_id", "payment_sequential"),
    required=("order_id", "payment_sequential"),
)
REVIEWS = TableSpec(name="shop_reviews", key=("review_id",), required=("review_id",))
SELLERS = TableSpec(name="shop_sellers", key=("seller_id",), required=("seller_id",))
CATEGORY_TRANSLATION = TableSpec(
    name="shop_category_translation",
    key=("product_category_name",),
    required=("product_category_name",),
)

SPECS: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        CUSTOMERS,
        GEOLOCATION,
        ORDER_ITEMS,
        PAYMENTS,
        REVIEWS,
        ORDERS,
        PRODUCTS,
        SELLERS,
        CATEGORY_TRANSLATION,
    )
}

# The columns of each export after ``line_no``, in export order.
EXPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state",
    ),
    "shop_geolocation": (
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ),
    "shop_order_items": (
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value",
    ),
    "shop_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ),
    "shop_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ),
    "shop_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "shop_products": (
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    ),
    "shop_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "shop_category_translation": ("product_category_name", "product_category_name_english"),
}

# Spark type names of the silver columns that are not text.
SILVER_TYPES: dict[str, str] = {c: "timestamp_ntz" for c in ORDER_DATE_COLUMNS}

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB). Raw exports are views named after the exports.

# The missing-value tokens as an SQL list, in the order of salesmart.functions.MISSING_TOKENS.
MISSING_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

TIMESTAMP_SQL_PATTERN = r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?'"


def _n(column: str) -> str:
    return f"CASE WHEN {column} IN {MISSING_TOKENS_SQL} THEN NULL ELSE {column} END AS {column}"


def _ts(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, {TIMESTAMP_SQL_PATTERN}) "
        f"THEN CAST({column} AS TIMESTAMP) END AS {column}"
    )


BRONZE_ORDERS_SQL = f"""
SELECT line_no, {_n('order_id')}, {_n('customer_id')}, {_n('order_status')},
       {_n('order_purchase_timestamp')}, {_n('order_approved_at')},
       {_n('order_delivered_carrier_date')}, {_n('order_delivered_customer_date')},
       {_n('order_estimated_delivery_date')}
FROM shop_orders"""

BRONZE_CUSTOMERS_SQL = f"""
SELECT line_no, {_n('customer_id')}, {_n('customer_unique_id')},
       {_n('customer_zip_code_prefix')}, {_n('customer_city')}, {_n('customer_state')}
FROM shop_customers"""

BRONZE_ORDER_ITEMS_SQL = f"""
SELECT line_no, {_n('order_id')}, {_n('order_item_id')}, {_n('product_id')},
       {_n('seller_id')}, {_n('shipping_limit_date')}, {_n('price')}, {_n('freight_value')}
FROM shop_order_items"""

BRONZE_PRODUCTS_SQL = f"""
SELECT line_no, {_n('product_id')}, {_n('product_category_name')},
       {_n('product_name_lenght')}, {_n('product_description_lenght')},
       {_n('product_photos_qty')}, {_n('product_weight_g')}, {_n('product_length_cm')},
       {_n('product_height_cm')}, {_n('product_width_cm')}
FROM shop_products"""

BRONZE_GEOLOCATION_SQL = f"""
SELECT line_no, {_n('geolocation_zip_code_prefix')}, {_n('geolocation_lat')},
       {_n('geolocation_lng')}, {_n('geolocation_city')}, {_n('geolocation_state')}
FROM shop_geolocation"""

BRONZE_PAYMENTS_SQL = f"""
SELECT line_no, {_n('order_id')}, {_n('payment_sequential')}, {_n('payment_type')},
       {_n('payment_installments')}, {_n('payment_value')}
FROM shop_payments"""

BRONZE_REVIEWS_SQL = f"""
SELECT line_no, {_n('review_id')}, {_n('order_id')}, {_n('review_score')},
       {_n('review_comment_title')}, {_n('review_comment_message')},
       {_n('review_creation_date')}, {_n('review_answer_timestamp')}
FROM shop_reviews"""

BRONZE_SELLERS_SQL = f"""
SELECT line_no, {_n('seller_id')}, {_n('seller_zip_code_prefix')}, {_n('seller_city')},
       {_n('seller_state')}
FROM shop_sellers"""

BRONZE_CATEGORY_TRANSLATION_SQL = f"""
SELECT line_no, {_n('product_category_name')}, {_n('product_category_name_english')}
FROM shop_category_translation"""

# White space stripped from categories: Unicode White_Space plus U+001C-U+001F.
OUTER_SPACE_SQL_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

SILVER_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {_ts('order_purchase_timestamp')}, {_ts('order_approved_at')},
       {_ts('order_delivered_carrier_date')}, {_ts('order_delivered_customer_date')},
       {_ts('order_estimated_delivery_date')}
FROM ({BRONZE_ORDERS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1"""

SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id,
       NULLIF(regexp_extract(customer_zip_code_prefix, '\\p{{Nd}}{{5}}'), '')
           AS customer_zip_code_prefix,
       customer_city, customer_state
FROM ({BRONZE_CUSTOMERS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY line_no) = 1"""

SILVER_PRODUCTS_SQL = f"""
SELECT product_id,
       lower(regexp_replace(product_category_name,
             '^{OUTER_SPACE_SQL_CLASS}+|{OUTER_SPACE_SQL_CLASS}+$', '', 'g'))
           AS product_category_name,
       product_name_lenght, product_description_lenght, product_photos_qty,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM ({BRONZE_PRODUCTS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1"""

SILVER_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
       freight_value
FROM ({BRONZE_ORDER_ITEMS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) = 1"""

SILVER_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       geolocation_state
FROM ({BRONZE_GEOLOCATION_SQL}) b
QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY line_no) = 1"""

SILVER_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM ({BRONZE_PAYMENTS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY line_no) = 1"""

SILVER_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM ({BRONZE_REVIEWS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1"""

SILVER_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM ({BRONZE_SELLERS_SQL}) b
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY line_no) = 1"""

SILVER_CATEGORY_TRANSLATION_SQL = f"""
SELECT product_category_name, product_category_name_english
FROM ({BRONZE_CATEGORY_TRANSLATION_SQL}) b
QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY line_no) = 1"""

BRONZE_SQL: dict[str, str] = {
    "shop_customers": BRONZE_CUSTOMERS_SQL,
    "shop_geolocation": BRONZE_GEOLOCATION_SQL,
    "shop_order_items": BRONZE_ORDER_ITEMS_SQL,
    "shop_payments": BRONZE_PAYMENTS_SQL,
    "shop_reviews": BRONZE_REVIEWS_SQL,
    "shop_orders": BRONZE_ORDERS_SQL,
    "shop_products": BRONZE_PRODUCTS_SQL,
    "shop_sellers": BRONZE_SELLERS_SQL,
    "shop_category_translation": BRONZE_CATEGORY_TRANSLATION_SQL,
}

SILVER_SQL: dict[str, str] = {
    "shop_customers": SILVER_CUSTOMERS_SQL,
    "shop_geolocation": SILVER_GEOLOCATION_SQL,
    "shop_order_items": SILVER_ORDER_ITEMS_SQL,
    "shop_payments": SILVER_PAYMENTS_SQL,
    "shop_reviews": SILVER_REVIEWS_SQL,
    "shop_orders": SILVER_ORDERS_SQL,
    "shop_products": SILVER_PRODUCTS_SQL,
    "shop_sellers": SILVER_SELLERS_SQL,
    "shop_category_translation": SILVER_CATEGORY_TRANSLATION_SQL,
}

# CTE prefix naming the nine silver tables by role, for the queries built on them.
SILVER_CTES_SQL = "WITH " + ",\n".join(
    f"silver_{name.removeprefix('shop_')} AS ({sql})" for name, sql in SILVER_SQL.items()
)
