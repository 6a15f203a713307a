"""Order lines: silver orders joined to their person, items and product category.

All joins are left outer equi-joins on one text column with SQL equality, so a NULL key
matches nothing. Catalyst and adaptive execution choose broadcast or sort-merge joins from
runtime sizes and split skewed partitions (a hot product or seller, or many NULL keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import line_total, parse_money
from salesmart.functions.timestamps import whole_days
from salesmart.operators.specs import BRONZE_CUSTOMERS_SQL, SILVER_CTES_SQL

LINE_AMOUNT = "line_amount"


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each silver order with the person of every silver customer row of its account.

    An order without a match keeps one row with a NULL person.
    """
    persons = customers.select("customer_id", "customer_unique_id")
    return orders.join(persons, "customer_id", "left").select(
        "order_id", "customer_id", "customer_unique_id", "order_purchase_timestamp"
    )


def order_item_fanout(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item of each silver order; an order without items keeps one row."""
    item_cols = items.select("order_id", "order_item_id", "product_id", "price", "freight_value")
    return orders.select("order_id").join(item_cols, "order_id", "left")


def item_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each silver item with the normalised category of its product (NULL if none)."""
    categories = products.select("product_id", "product_category_name")
    return items.select("order_id", "order_item_id", "product_id").join(
        categories, "product_id", "left"
    ).select("order_id", "order_item_id", "product_id", "product_category_name")


def money_columns(items: DataFrame) -> DataFrame:
    """Each silver item with price and freight parsed as ``decimal(18,2)`` amounts."""
    return items.select(
        "order_id",
        "order_item_id",
        parse_money(F.col("price")).alias("price"),
        parse_money(F.col("freight_value")).alias("freight_value"),
    )


def item_line_totals(items: DataFrame) -> DataFrame:
    """Each silver item with ``line_total`` = price + freight, unreadable parts as 0."""
    return items.select(
        "order_id",
        "order_item_id",
        line_total(F.col("price"), F.col("freight_value")).cast("double").alias("line_total"),
    )


def order_lines_exact(
    orders: DataFrame,
    persons: DataFrame,
    items: DataFrame,
    products: DataFrame | None,
) -> DataFrame:
    """Order lines with the line amount kept as an exact decimal (``line_amount``).

    ``persons`` maps ``customer_id`` to ``customer_unique_id``. ``products`` may be None
    when the category is not needed, which saves the product join.
    """
    line_items = items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        line_total(F.col("price"), F.col("freight_value")).alias(LINE_AMOUNT),
    )
    lines = (
        orders.select(
            "order_id",
            "customer_id",
            "order_status",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
        )
        .join(persons.select("customer_id", "customer_unique_id"), "customer_id", "left")
        .join(line_items, "order_id", "left")
        .withColumn(LINE_AMOUNT, F.coalesce(F.col(LINE_AMOUNT), F.lit(0).cast("decimal(18,2)")))
    )
    if products is not None:
        lines = lines.join(
            products.select("product_id", "product_category_name"), "product_id", "left"
        )
    else:
        lines = lines.withColumn("product_category_name", F.lit(None).cast("string"))
    return lines.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_item_id",
        "product_id",
        "seller_id",
        "product_category_name",
        LINE_AMOUNT,
    )


def order_lines(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Wide order lines: order, person, item, category and ``line_total`` (double).

    An order without items keeps one row with a line total of 0; status is ignored.
    """
    lines = order_lines_exact(orders, customers, items, products)
    return lines.withColumn("line_total", F.col(LINE_AMOUNT).cast("double")).drop(LINE_AMOUNT)


def delivered_item_rows(lines: DataFrame) -> DataFrame:
    """Order lines with a delivery date, whatever the status, with whole delivery days."""
    return lines.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        "order_item_id",
        "customer_unique_id",
        "order_status",
        whole_days(
            F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
        ).alias("delivery_days"),
    )


def delivery_days(orders: DataFrame) -> DataFrame:
    """Whole days from purchase to delivery for every order that has both times."""
    return orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        whole_days(
            F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
        ).alias("delivery_days"),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.

MONEY_SQL_PATTERN = r"'\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'"


def money_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, {MONEY_SQL_PATTERN}) "
        f"THEN TRY_CAST({column} AS DECIMAL(18,2)) END"
    )


LINE_AMOUNT_SQL = f"(coalesce({money_sql('price')}, 0) + coalesce({money_sql('freight_value')}, 0))"

WHOLE_DAYS_SQL = (
    "CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000) AS INTEGER)"
)

# Accounts to persons: the silver customers, or the first bronze row of every account.
SILVER_PERSONS_CTE_SQL = """
persons AS (SELECT customer_id, customer_unique_id FROM silver_customers)"""

FIRST_ACCOUNT_PERSONS_CTE_SQL = f"""
persons AS (
  SELECT customer_id, customer_unique_id FROM ({BRONZE_CUSTOMERS_SQL}) b
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1)"""

ORDER_LINES_OVER_PERSONS_CTE_SQL = f"""
order_lines AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status,
         o.order_purchase_timestamp, o.order_delivered_customer_date,
         i.order_item_id, i.product_id, i.seller_id, p.product_category_name,
         CAST(coalesce({LINE_AMOUNT_SQL}, 0) AS DECIMAL(18,2)) AS line_amount
  FROM silver_orders o
  LEFT JOIN persons c ON o.customer_id = c.customer_id
  LEFT JOIN silver_order_items i ON o.order_id = i.order_id
  LEFT JOIN silver_products p ON i.product_id = p.product_id
)"""

ORDER_LINES_CTE_SQL = f"{SILVER_PERSONS_CTE_SQL}, {ORDER_LINES_OVER_PERSONS_CTE_SQL}"

ORDER_LINES_SQL = f"""{SILVER_CTES_SQL}, {ORDER_LINES_CTE_SQL}
SELECT order_id, customer_id, customer_unique_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_item_id, product_id, seller_id,
       product_category_name, CAST(line_amount AS DOUBLE) AS line_total
FROM order_lines"""

ORDERS_WITH_PERSON_SQL = f"""{SILVER_CTES_SQL}
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_purchase_timestamp
FROM silver_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id"""

ORDER_ITEM_FANOUT_SQL = f"""{SILVER_CTES_SQL}
SELECT o.order_id, i.order_item_id, i.product_id, i.price, i.freight_value
FROM silver_orders o LEFT JOIN silver_order_items i ON o.order_id = i.order_id"""

ITEM_CATEGORIES_SQL = f"""{SILVER_CTES_SQL}
SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name
FROM silver_order_items i LEFT JOIN silver_products p ON i.product_id = p.product_id"""

PARSE_MONEY_SQL = f"""{SILVER_CTES_SQL}
SELECT order_id, order_item_id, {money_sql('price')} AS price,
       {money_sql('freight_value')} AS freight_value
FROM silver_order_items"""

LINE_TOTALS_SQL = f"""{SILVER_CTES_SQL}
SELECT order_id, order_item_id, CAST({LINE_AMOUNT_SQL} AS DOUBLE) AS line_total
FROM silver_order_items"""

DELIVERY_DAYS_SQL = f"""{SILVER_CTES_SQL}
SELECT order_id,
       {WHOLE_DAYS_SQL.format(start='order_purchase_timestamp', end='order_delivered_customer_date')}
           AS delivery_days
FROM silver_orders
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL"""

DELIVERED_ITEM_ROWS_SQL = f"""{SILVER_CTES_SQL}, {ORDER_LINES_CTE_SQL}
SELECT order_id, order_item_id, customer_unique_id, order_status,
       {WHOLE_DAYS_SQL.format(start='order_purchase_timestamp', end='order_delivered_customer_date')}
           AS delivery_days
FROM order_lines
WHERE order_delivered_customer_date IS NOT NULL"""
