"""The gold customer mart and its parts.

The mart has one row per person (``customer_unique_id``) with orders, spend, first and
last purchase, recency, mean delivery days and top category. Money is summed as exact
decimals and returned as double, so results do not depend on partitioning.

Plan shape: the order lines are joined once. One aggregate with grouping sets gives figures per
(person, order) and spend per (person, category), with map-side partial aggregation, so even a
person holding a large share of all orders is spread over reducers; a second one brings them
together per person. Its result and the person's location are hash-partitioned on the person,
so their join needs no further shuffle of it.
The reference date is a global aggregate, one row by construction, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesmart.functions.timestamps import whole_days
from salesmart.operators.dedup import first_per_key
from salesmart.operators.lines import (
    FIRST_ACCOUNT_PERSONS_CTE_SQL,
    LINE_AMOUNT,
    ORDER_LINES_CTE_SQL,
    ORDER_LINES_OVER_PERSONS_CTE_SQL,
    WHOLE_DAYS_SQL,
    order_lines_exact,
)
from salesmart.operators.specs import SILVER_CTES_SQL

PERSON = "customer_unique_id"
MART_TABLE = "dm_vendas_clientes"

MART_SCHEMA = StructType(
    [
        StructField("customer_unique_id", StringType()),
        StructField("estado_cliente", StringType()),
        StructField("cidade_cliente", StringType()),
        StructField("total_pedidos", IntegerType()),
        StructField("total_gasto", DoubleType()),
        StructField("data_primeira_compra", TimestampNTZType()),
        StructField("data_ultima_compra", TimestampNTZType()),
        StructField("dias_desde_ultima_compra", IntegerType()),
        StructField("avg_delivery_time_days", DoubleType()),
        StructField("categoria_mais_comprada", StringType()),
    ]
)
MART_COLUMNS: tuple[str, ...] = tuple(MART_SCHEMA.fieldNames())


def reference_date(orders: DataFrame) -> DataFrame:
    """One row: the latest purchase over all silver orders, with or without a person."""
    return orders.agg(F.max("order_purchase_timestamp").alias("reference_date"))


def _person_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col(PERSON).isNotNull())


def _delivery_days(lines: DataFrame):
    return whole_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))


def person_order_figures(lines: DataFrame) -> DataFrame:
    """Per (person, order): spend, purchase time and delivery-day sum and count.

    The first of two aggregation levels. Grouping by the order as well as the person
    spreads a person with very many orders over many reducers, and it turns the distinct
    order count into a plain count at the second level.
    """
    days = _delivery_days(lines)
    return _person_lines(lines).groupBy(PERSON, "order_id").agg(
        F.sum(LINE_AMOUNT).alias("_spend"),
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_delivered"),
    )


def _person_figures(orders: DataFrame) -> list:
    delivered = F.sum("_delivered")
    return [
        F.count("order_id").cast("int").alias("total_pedidos"),
        F.sum("_spend").cast("double").alias("total_gasto"),
        F.min("_first").alias("data_primeira_compra"),
        F.max("_last").alias("data_ultima_compra"),
        F.when(delivered > 0, F.sum("_days").cast("double") / delivered).alias(
            "avg_delivery_time_days"
        ),
    ]


def customer_summary(lines: DataFrame) -> DataFrame:
    """Per person: distinct orders, total spend, first and last purchase.

    ``lines`` are exact order lines (:func:`order_lines_exact`).
    """
    figures = person_order_figures(lines)
    return figures.groupBy(PERSON).agg(*_person_figures(figures)).drop("avg_delivery_time_days")


def category_spend_exact(lines: DataFrame) -> DataFrame:
    """Per person and non-null category: the exact decimal spend, freight included."""
    return (
        _person_lines(lines)
        .where(F.col("product_category_name").isNotNull())
        .groupBy(PERSON, "product_category_name")
        .agg(F.sum(LINE_AMOUNT).alias("spend"))
    )


def category_spend(lines: DataFrame) -> DataFrame:
    """:func:`category_spend_exact` with the spend as double."""
    return category_spend_exact(lines).withColumn("spend", F.col("spend").cast("double"))


def top_category(spend: DataFrame) -> DataFrame:
    """Per person, the category with the largest spend; a tie goes to the smallest name."""
    best = first_per_key(
        spend, [PERSON], [F.col("spend").desc(), F.col("product_category_name").asc()]
    )
    return best.select(PERSON, F.col("product_category_name").alias("categoria_mais_comprada"))


def delivery_time(lines: DataFrame) -> DataFrame:
    """Per person, mean whole delivery days over item lines with both times.

    Each item line counts, so bigger orders weigh more; negative days count.
    """
    delivered = _person_lines(lines).where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    return delivered.groupBy(PERSON).agg(
        F.avg(
            whole_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
        ).alias("avg_delivery_time_days")
    )


def recency(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person with a dated purchase: last purchase and whole days to the reference date."""
    last = (
        _person_lines(lines)
        .groupBy(PERSON)
        .agg(F.max("order_purchase_timestamp").alias("data_ultima_compra"))
        .where(F.col("data_ultima_compra").isNotNull())
    )
    return last.crossJoin(F.broadcast(reference_date(orders))).select(
        PERSON,
        "data_ultima_compra",
        whole_days(F.col("data_ultima_compra"), F.col("reference_date")).alias(
            "dias_desde_ultima_compra"
        ),
    )


def customer_location(customers: DataFrame) -> DataFrame:
    """Distinct (person, city, state) of the silver customers."""
    return customers.select(PERSON, "customer_city", "customer_state").distinct()


def first_account_persons(bronze_customers: DataFrame) -> DataFrame:
    """Every account (non-null ``customer_id``) with the person of its first bronze row."""
    accounts = bronze_customers.where(F.col("customer_id").isNotNull())
    return first_per_key(accounts, ["customer_id"]).select("customer_id", PERSON)


def customer_mart(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    persons: DataFrame | None = None,
) -> DataFrame:
    """The gold customer mart from silver orders, customers, items and products.

    ``persons`` maps accounts to persons; by default the silver customers, so an order
    placed under an account that silver did not keep counts for nobody. Pass
    :func:`first_account_persons` of the bronze customers to attribute the orders of every
    account of a person. Location always comes from the person's silver row.
    """
    persons = customers if persons is None else persons
    lines = _person_lines(order_lines_exact(orders, persons, items, products))
    category, days = F.col("product_category_name"), _delivery_days(lines)
    # Order lines are joined once. One aggregate gives both each order's figures and each
    # category's spend; the next brings them together per person.
    parts = lines.groupingSets([[PERSON, "order_id"], [PERSON, "product_category_name"]], PERSON, "order_id", "product_category_name").agg(
        F.grouping("order_id").alias("_by_category"),
        F.sum(LINE_AMOUNT).alias("_spend"),
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.sum(days).alias("_days"),
        F.count(days).alias("_delivered"),
    )
    order, categorised = F.col("_by_category") == 0, (F.col("_by_category") == 1) & category.isNotNull()
    delivered = F.sum(F.when(order, F.col("_delivered")))
    summary = parts.groupBy(PERSON).agg(
        F.count_if(order).cast("int").alias("total_pedidos"),
        F.sum(F.when(order, F.col("_spend"))).cast("double").alias("total_gasto"),
        F.min("_first").alias("data_primeira_compra"),
        F.max("_last").alias("data_ultima_compra"),
        F.when(delivered > 0, F.sum(F.when(order, F.col("_days"))).cast("double") / delivered).alias("avg_delivery_time_days"),
        F.min_by("product_category_name", F.when(categorised, F.struct(-F.col("_spend"), category))).alias("categoria_mais_comprada"),
    )
    location = customers.where(F.col(PERSON).isNotNull()).select(
        PERSON,
        F.col("customer_state").alias("estado_cliente"),
        F.col("customer_city").alias("cidade_cliente"),
    )
    mart = (
        summary.join(location, PERSON, "left")
        .crossJoin(F.broadcast(reference_date(orders)))
        .withColumn(
            "dias_desde_ultima_compra",
            whole_days(F.col("data_ultima_compra"), F.col("reference_date")),
        )
    )
    return mart.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMA])


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.

MART_PARTS_CTE_SQL = f"""
ref AS (SELECT max(order_purchase_timestamp) AS reference_date FROM silver_orders),
person_lines AS (SELECT * FROM order_lines WHERE customer_unique_id IS NOT NULL),
summary AS (
  SELECT customer_unique_id,
         CAST(count(DISTINCT order_id) AS INTEGER) AS total_pedidos,
         CAST(sum(line_amount) AS DOUBLE) AS total_gasto,
         min(order_purchase_timestamp) AS data_primeira_compra,
         max(order_purchase_timestamp) AS data_ultima_compra
  FROM person_lines GROUP BY customer_unique_id),
delivery AS (
  SELECT customer_unique_id,
         CAST(avg({WHOLE_DAYS_SQL.format(start='order_purchase_timestamp', end='order_delivered_customer_date')}) AS DOUBLE)
             AS avg_delivery_time_days
  FROM person_lines
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
  GROUP BY customer_unique_id),
catspend AS (
  SELECT customer_unique_id, product_category_name, sum(line_amount) AS spend
  FROM person_lines WHERE product_category_name IS NOT NULL
  GROUP BY customer_unique_id, product_category_name),
topcat AS (
  SELECT customer_unique_id, product_category_name AS categoria_mais_comprada
  FROM catspend
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id
                             ORDER BY spend DESC, product_category_name ASC) = 1),
mart AS (
  SELECT s.customer_unique_id, c.customer_state AS estado_cliente,
         c.customer_city AS cidade_cliente, s.total_pedidos, s.total_gasto,
         s.data_primeira_compra, s.data_ultima_compra,
         {WHOLE_DAYS_SQL.format(start='s.data_ultima_compra', end='ref.reference_date')}
             AS dias_desde_ultima_compra,
         d.avg_delivery_time_days, t.categoria_mais_comprada
  FROM summary s
  LEFT JOIN silver_customers c ON s.customer_unique_id = c.customer_unique_id
  LEFT JOIN delivery d ON s.customer_unique_id = d.customer_unique_id
  LEFT JOIN topcat t ON s.customer_unique_id = t.customer_unique_id
  CROSS JOIN ref
)"""

MART_CTES_SQL = f"{SILVER_CTES_SQL}, {ORDER_LINES_CTE_SQL}, {MART_PARTS_CTE_SQL}"

CUSTOMER_MART_SQL = f"{MART_CTES_SQL}\nSELECT * FROM mart"

# The all-accounts variant: accounts map to the person of their first bronze row.
CUSTOMER_MART_ALL_IDS_SQL = (
    f"{SILVER_CTES_SQL}, {FIRST_ACCOUNT_PERSONS_CTE_SQL}, {ORDER_LINES_OVER_PERSONS_CTE_SQL}, "
    f"{MART_PARTS_CTE_SQL}\nSELECT * FROM mart"
)

REFERENCE_DATE_SQL = f"""{SILVER_CTES_SQL}
SELECT max(order_purchase_timestamp) AS reference_date FROM silver_orders"""

CUSTOMER_SUMMARY_SQL = f"{MART_CTES_SQL}\nSELECT * FROM summary"

CATEGORY_SPEND_SQL = f"""{MART_CTES_SQL}
SELECT customer_unique_id, product_category_name, CAST(spend AS DOUBLE) AS spend
FROM catspend"""

TOP_CATEGORY_SQL = f"{MART_CTES_SQL}\nSELECT * FROM topcat"

DELIVERY_TIME_SQL = f"{MART_CTES_SQL}\nSELECT * FROM delivery"

RECENCY_SQL = f"""{MART_CTES_SQL}
SELECT customer_unique_id, data_ultima_compra, dias_desde_ultima_compra
FROM mart WHERE data_ultima_compra IS NOT NULL"""

CUSTOMER_LOCATION_SQL = f"""{SILVER_CTES_SQL}
SELECT DISTINCT customer_unique_id, customer_city, customer_state FROM silver_customers"""
