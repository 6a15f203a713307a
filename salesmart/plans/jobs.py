"""Jobs over a folder of raw exports.

Each job takes ``(spark, source_dir)`` - the session and the folder holding the nine
Parquet exports - and returns a DataFrame. Jobs that write layer tables put them in the
warehouse under the cluster's shared folder (:func:`salesmart.session.warehouse_root`)
and return what they wrote. Everything else is a lazy plan over the exports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from salesmart.functions.money import parse_money
from salesmart.functions.text import normalize_category, sanitize_zip
from salesmart.functions.timestamps import (
    parse_timestamp_lenient,
    parse_timestamp_strict,
    timestamp_type_map,
)
from salesmart.operators import audit, lines, mart, quality, specs, topk
from salesmart.operators.curate import curate
from salesmart.operators.mart import MART_COLUMNS, MART_TABLE
from salesmart.operators.specs import ORDER_DATE_COLUMNS, SPECS
from salesmart.plans.bronze import BRONZE, land_exports, landing_report
from salesmart.plans.erasure import ERASED_TABLES, erase_persons
from salesmart.plans.gold import GOLD, mart_from_silver, write_mart
from salesmart.plans.pipeline import refresh_repeatedly, run_pipeline
from salesmart.plans.silver import SILVER, curate_all, read_layer, refresh_report, refresh_silver, refresh_table
from salesmart.plans.sql import sql_top_spenders
from salesmart.session import warehouse_root
from salesmart.sources.exports import EXPORT_NAMES, read_bronze, read_bronze_all, read_export
from salesmart.sources.warehouse import Warehouse


MART_SOURCES = ("shop_orders", "shop_customers", "shop_order_items", "shop_products")


def warehouse_for(spark: SparkSession) -> Warehouse:
    """The warehouse under the session's shared folder."""
    return Warehouse(spark, warehouse_root(spark))


def silver_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All nine silver tables as lazy plans over the exports (nothing is written)."""
    return curate_all(read_bronze_all(spark, source_dir))


def _mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_from_silver(silver_tables(spark, source_dir))


def _exact_lines(silver: dict[str, DataFrame], with_category: bool = True) -> DataFrame:
    return lines.order_lines_exact(
        silver["shop_orders"],
        silver["shop_customers"],
        silver["shop_order_items"],
        silver["shop_products"] if with_category else None,
    )


def _written_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = warehouse_for(spark)
    write_mart(warehouse, _mart(spark, source_dir))
    return warehouse.read(GOLD, MART_TABLE)


# ----------------------------------------------------------------------- layers
def land_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all nine exports as bronze tables; one status row per export."""
    return landing_report(spark, land_exports(spark, source_dir, warehouse_for(spark)))


def land_bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the orders export alone and return the written bronze table."""
    warehouse = warehouse_for(spark)
    land_exports(spark, source_dir, warehouse, names=("shop_orders",))
    return warehouse.read(BRONZE, "shop_orders")


def refresh_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land bronze, then curate all nine bronze tables into silver; rows in and out."""
    warehouse = warehouse_for(spark)
    land_exports(spark, source_dir, warehouse)
    bronze = read_layer(warehouse, BRONZE, EXPORT_NAMES)
    return refresh_report(spark, refresh_silver(warehouse, bronze))


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze, silver and gold in order; one row per written table."""
    return run_pipeline(spark, source_dir, warehouse_for(spark))


def refresh_under_readers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all layers three times in a warehouse of their own, removing each replaced version
    at once; rows and stored versions per table."""
    warehouse = Warehouse(spark, f"{warehouse_root(spark)}-refreshed-{uuid.uuid4().hex}")
    return refresh_repeatedly(spark, source_dir, warehouse, times=3, keep_seconds=0)


def rebuild_silver(warehouse: Warehouse) -> list:
    """Curate the stored bronze tables into silver. Fails if one of them is missing."""
    return refresh_silver(warehouse, read_layer(warehouse, BRONZE, EXPORT_NAMES))


def rebuild_mart(warehouse: Warehouse) -> DataFrame:
    """Build the customer mart from the stored silver tables and return the written table."""
    write_mart(warehouse, mart_from_silver(read_layer(warehouse, SILVER, MART_SOURCES)))
    return warehouse.read(GOLD, MART_TABLE)


def rebuild_from_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the exports, then rebuild silver from the stored bronze tables alone, and the mart
    from the stored silver tables alone."""
    warehouse = warehouse_for(spark)
    land_exports(spark, source_dir, warehouse)
    rebuild_silver(warehouse)
    return rebuild_mart(warehouse)


def erase_top_spenders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the layers behind the mart in a warehouse of their own, then erase the ten biggest
    spenders of SP from them; rows before and after per table."""
    warehouse = Warehouse(spark, f"{warehouse_root(spark)}-erased-{uuid.uuid4().hex}", in_catalog=False)
    names = (*ERASED_TABLES, "shop_products")
    land_exports(spark, source_dir, warehouse, names=names)
    refresh_silver(warehouse, read_layer(warehouse, BRONZE, names))
    write_mart(warehouse, mart_from_silver(read_layer(warehouse, SILVER, names)))
    found = topk.top_spenders(warehouse.read(GOLD, MART_TABLE), "SP").select("customer_unique_id").collect()  # ten rows
    return erase_persons(warehouse, spark.createDataFrame(found, "customer_unique_id string"))


def _silver_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        warehouse = warehouse_for(spark)
        refresh_table(warehouse, SPECS[name], read_bronze(spark, source_dir, name))
        return warehouse.read(SILVER, name)

    job.__name__ = f"curate_{name}"
    job.__doc__ = f"Curate bronze {name} into its silver table and return the written table."
    return job


curate_orders = _silver_job("shop_orders")
curate_customers = _silver_job("shop_customers")
curate_products = _silver_job("shop_products")
curate_order_items = _silver_job("shop_order_items")
curate_geolocation = _silver_job("shop_geolocation")
curate_payments = _silver_job("shop_payments")
curate_reviews = _silver_job("shop_reviews")
curate_sellers = _silver_job("shop_sellers")
curate_category_translation = _silver_job("shop_category_translation")


def lower_case_status(bronze_orders: DataFrame) -> DataFrame:
    """A caller table function: order status trimmed and lower-cased before curation."""
    return bronze_orders.withColumn("order_status", F.lower(F.trim(F.col("order_status"))))


def curate_orders_with_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate orders with a caller-supplied table function applied before deduplication, into a
    table of their own; the silver orders stay as they are."""
    warehouse, name = warehouse_for(spark), "shop_orders_lower_case"
    bronze = read_bronze(spark, source_dir, "shop_orders")
    refresh_table(warehouse, SPECS["shop_orders"], bronze, lower_case_status, name)
    return warehouse.read(SILVER, name)


# ----------------------------------------------------------------------- the mart
def build_customer_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer mart, replace the gold table, and return the written table."""
    return _written_mart(spark, source_dir)


def build_customer_mart_all_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer mart with orders attributed through every account of a person."""
    silver = silver_tables(spark, source_dir)
    bronze_customers = read_bronze(spark, source_dir, "shop_customers")
    return mart_from_silver(silver, identity="all_ids", bronze_customers=bronze_customers)


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return lines.order_lines(s["shop_orders"], s["shop_customers"], s["shop_order_items"], s["shop_products"])


def orders_with_person(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return lines.orders_with_person(s["shop_orders"], s["shop_customers"])


def order_item_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return lines.order_item_fanout(s["shop_orders"], s["shop_order_items"])


def item_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return lines.item_categories(s["shop_order_items"], s["shop_products"])


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.customer_summary(_exact_lines(silver_tables(spark, source_dir), with_category=False))


def reference_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.reference_date(silver_tables(spark, source_dir)["shop_orders"])


def category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.category_spend(_exact_lines(silver_tables(spark, source_dir)))


def delivery_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.delivery_time(_exact_lines(silver_tables(spark, source_dir), with_category=False))


def recency(spark: SparkSession, source_dir: str) -> DataFrame:
    s = silver_tables(spark, source_dir)
    return mart.recency(_exact_lines(s, with_category=False), s["shop_orders"])


def top_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.top_category(mart.category_spend_exact(_exact_lines(silver_tables(spark, source_dir))))


def customer_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart.customer_location(silver_tables(spark, source_dir)["shop_customers"])


def delivered_item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.delivered_item_rows(order_lines(spark, source_dir))


def delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.delivery_days(silver_tables(spark, source_dir)["shop_orders"])


# ----------------------------------------------------------------------- reports
def top_spenders_sp(spark: SparkSession, source_dir: str) -> DataFrame:
    return topk.top_spenders(mart_from_silver(silver_tables(spark, source_dir), state="SP"), "SP", 10)


def top_spenders_each_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return topk.top_spenders_each_state(_mart(spark, source_dir), 10)


def customers_in_sp(spark: SparkSession, source_dir: str) -> DataFrame:
    return topk.customers_in_state(mart_from_silver(silver_tables(spark, source_dir), state="SP"), "SP")


def sql_top_spenders_sp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the gold mart, then ask the SQL question with bound parameters."""
    warehouse = warehouse_for(spark)
    write_mart(warehouse, _mart(spark, source_dir))
    return sql_top_spenders(spark, warehouse, "SP", 10)


# ----------------------------------------------------------------------- scalars
def parse_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_bronze(spark, source_dir, "shop_orders")
    return orders.select(
        "line_no", "order_id", *[parse_timestamp_strict(F.col(c), c).alias(c) for c in ORDER_DATE_COLUMNS]
    )


def lenient_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_bronze(spark, source_dir, "shop_orders")
    return orders.select(
        "line_no",
        "order_id",
        *[
            parse_timestamp_lenient(F.col(c)).alias(c)
            for c in ("order_purchase_timestamp", "order_delivered_customer_date")
        ],
    )


def order_type_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """The orders type map from column names; reads only the export's schema."""
    columns = [c for c in read_export(spark, source_dir, "shop_orders").columns if c != "line_no"]
    types = timestamp_type_map(columns)
    schema = StructType(
        [
            StructField("position", IntegerType()),
            StructField("column_name", StringType()),
            StructField("spark_type", StringType()),
        ]
    )
    return spark.createDataFrame([(i, c, types[c]) for i, c in enumerate(columns, start=1)], schema)


def parse_item_money(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.money_columns(silver_tables(spark, source_dir)["shop_order_items"])


def item_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.item_line_totals(silver_tables(spark, source_dir)["shop_order_items"])


def zip_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_bronze(spark, source_dir, "shop_customers").select(
        F.col("customer_zip_code_prefix").alias("raw_zip")
    )
    distinct = raw.where(F.col("raw_zip").isNotNull()).distinct()
    return distinct.select("raw_zip", sanitize_zip(F.col("raw_zip")).alias("zip5"))


def category_names(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_bronze(spark, source_dir, "shop_products").select(
        F.col("product_category_name").alias("raw_category")
    )
    distinct = raw.where(F.col("raw_category").isNotNull()).distinct()
    return distinct.select("raw_category", normalize_category(F.col("raw_category")).alias("category"))


# ----------------------------------------------------------------------- quality
def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_export(spark, source_dir, name) for name in EXPORT_NAMES}


def bronze_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_profile(read_bronze_all(spark, source_dir))


def silver_and_gold_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_tables(spark, source_dir)
    gold = {MART_TABLE: mart_from_silver(silver)}
    return quality.null_counts(silver, SILVER).unionByName(quality.null_counts(gold, GOLD))


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = read_bronze_all(spark, source_dir)
    silver = curate_all(bronze)
    gold = {MART_TABLE: mart_from_silver(silver)}
    return (
        quality.duplicate_row_count(bronze, BRONZE, exclude=("line_no",))
        .unionByName(quality.duplicate_row_count(silver, SILVER))
        .unionByName(quality.duplicate_row_count(gold, GOLD))
    )


def geolocation_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_row_listing(read_bronze(spark, source_dir, "shop_geolocation"), exclude=("line_no",))


def required_columns() -> dict[str, tuple[str, ...]]:
    """Required columns by table: the raw exports' and the gold mart's."""
    required = {name: SPECS[name].required for name in EXPORT_NAMES}
    required[MART_TABLE] = MART_COLUMNS
    return required


def missing_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns that the raw tables or the written mart lack. The mart is built only if
    none is stored and the raw tables are complete; else there is nothing to check it on."""
    required = required_columns()
    actual = {name: df.columns for name, df in _raw_tables(spark, source_dir).items()}
    warehouse = warehouse_for(spark)
    if warehouse.exists(GOLD, MART_TABLE):
        actual[MART_TABLE] = warehouse.read(GOLD, MART_TABLE).columns
    elif all(set(required[name]) <= set(columns) for name, columns in actual.items()):
        actual[MART_TABLE] = _written_mart(spark, source_dir).columns
    else:
        del required[MART_TABLE]
    return quality.missing_columns(spark, required, actual)


def key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze = read_bronze_all(spark, source_dir)
    tables = {name: (df, SPECS[name].key) for name, df in bronze.items()}
    tables[MART_TABLE] = (mart_from_silver(curate_all(bronze)), ("customer_unique_id",))
    return quality.key_check(tables)


def repeated_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_key_rows(read_bronze(spark, source_dir, "shop_orders"), ["order_id"])


def order_key_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.key_frequencies(read_bronze(spark, source_dir, "shop_orders"), "order_id")


def mart_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rule_violations(_mart(spark, source_dir))


def mart_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_gate(spark, _written_mart(spark, source_dir), MART_COLUMNS)


def bronze_layer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.layer_report(read_bronze_all(spark, source_dir), exclude=("line_no",))


def silver_layer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.layer_report(silver_tables(spark, source_dir))


def gold_layer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.layer_report({MART_TABLE: _written_mart(spark, source_dir)})


def bronze_orders_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.preview(read_bronze(spark, source_dir, "shop_orders"), 10, ("line_no",))


def token_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_token_census(_raw_tables(spark, source_dir))


# ----------------------------------------------------------------------- audits
def unattributed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    bronze_customers = read_bronze(spark, source_dir, "shop_customers")
    silver_orders = curate(read_bronze(spark, source_dir, "shop_orders"), SPECS["shop_orders"])
    silver_customers = curate(bronze_customers, SPECS["shop_customers"])
    return audit.unattributed_orders(silver_orders, silver_customers, bronze_customers)


def spend_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    silver = silver_tables(spark, source_dir)
    return audit.spend_reconciliation(mart_from_silver(silver), _exact_lines(silver, with_category=False))


def relationship_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.relationship_orphans(silver_tables(spark, source_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.

def _count(relation: str) -> str:
    return f"CAST((SELECT count(*) FROM {relation}) AS BIGINT)"


BRONZE_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CASE WHEN count(*) = 0 THEN 'skipped' ELSE 'loaded' END AS status, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {n}"
    for n in EXPORT_NAMES
)

BRONZE_ORDERS_SQL = specs.BRONZE_ORDERS_SQL

SILVER_REFRESH_SQL = f"{specs.SILVER_CTES_SQL}\n" + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, {_count(n)} AS bronze_rows, "
    f"{_count('silver_' + n.removeprefix('shop_'))} AS silver_rows, "
    f"{_count(n)} - {_count('silver_' + n.removeprefix('shop_'))} AS dropped_rows"
    for n in EXPORT_NAMES
)

FULL_REFRESH_SQL = f"{mart.MART_CTES_SQL}\n" + " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{n}' AS table_name, {_count(n)} AS row_count" for n in EXPORT_NAMES]
    + [
        f"SELECT 'silver', '{n}', {_count('silver_' + n.removeprefix('shop_'))}"
        for n in EXPORT_NAMES
    ]
    + [f"SELECT 'gold', '{MART_TABLE}', {_count('mart')}"]
)

_TS = specs.TIMESTAMP_SQL_PATTERN


def _lenient_ts(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, {_TS}) THEN TRY_CAST({column} AS TIMESTAMP) END AS {column}"


PARSE_ORDER_TIMESTAMPS_SQL = f"""WITH bronze_orders AS ({specs.BRONZE_ORDERS_SQL})
SELECT line_no, order_id, {', '.join(_lenient_ts(c) for c in ORDER_DATE_COLUMNS)}
FROM bronze_orders"""

LENIENT_TIMESTAMPS_SQL = f"""WITH bronze_orders AS ({specs.BRONZE_ORDERS_SQL})
SELECT line_no, order_id, {_lenient_ts('order_purchase_timestamp')},
       {_lenient_ts('order_delivered_customer_date')}
FROM bronze_orders"""

TIMESTAMP_TYPE_MAP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name,
       CASE WHEN column_name LIKE '%timestamp%' OR column_name LIKE '%date%'
            THEN 'timestamp_ntz' ELSE 'string' END AS spark_type
FROM information_schema.columns
WHERE table_name = 'shop_orders' AND column_name <> 'line_no'"""

SANITIZE_ZIP_SQL = f"""WITH bronze_customers AS ({specs.BRONZE_CUSTOMERS_SQL})
SELECT raw_zip, NULLIF(regexp_extract(raw_zip, '\\p{{Nd}}{{5}}'), '') AS zip5
FROM (SELECT DISTINCT customer_zip_code_prefix AS raw_zip FROM bronze_customers
      WHERE customer_zip_code_prefix IS NOT NULL) z"""

NORMALIZE_CATEGORY_SQL = f"""WITH bronze_products AS ({specs.BRONZE_PRODUCTS_SQL})
SELECT raw_category,
       lower(regexp_replace(raw_category,
             '^{specs.OUTER_SPACE_SQL_CLASS}+|{specs.OUTER_SPACE_SQL_CLASS}+$', '', 'g')) AS category
FROM (SELECT DISTINCT product_category_name AS raw_category FROM bronze_products
      WHERE product_category_name IS NOT NULL) c"""

CURATE_ORDERS_WITH_TRANSFORM_SQL = specs.SILVER_ORDERS_SQL.replace(
    "SELECT order_id, customer_id, order_status,",
    "SELECT order_id, customer_id, lower(trim(order_status, ' ')) AS order_status,",
    1,
)
