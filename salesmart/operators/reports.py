"""Sales, customer and logistics reports over the curated tables.

Counts of distinct orders take two steps, first per order and then per group, so that a seller,
person or category with a large share of the rows is spread over many tasks. Money is summed as
exact decimals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import NUMBER_PATTERN, line_total, parse_money
from salesmart.functions.text import sanitize_zip
from salesmart.functions.timestamps import whole_days
from salesmart.operators.dedup import first_per_key
from salesmart.operators.lines import FIRST_ACCOUNT_PERSONS_CTE_SQL, LINE_AMOUNT_SQL, WHOLE_DAYS_SQL, money_sql
from salesmart.operators.mart import CUSTOMER_MART_SQL, PERSON
from salesmart.operators.specs import (
    BRONZE_CUSTOMERS_SQL,
    BRONZE_ORDER_ITEMS_SQL,
    BRONZE_ORDERS_SQL,
    BRONZE_PAYMENTS_SQL,
    BRONZE_PRODUCTS_SQL,
    BRONZE_SELLERS_SQL,
    SILVER_CTES_SQL,
    SPECS,
)

EARTH_RADIUS_KM = 6371

CORRECTED_TABLES = ("shop_orders", "shop_order_items", "shop_payments", "shop_products", "shop_sellers")
"""Exports in which a key may be listed again with other values."""

_RFM = {"recency_score": "-dias_desde_ultima_compra", "frequency_score": "total_pedidos", "monetary_score": "round(total_gasto * 100)"}


def _amount(items: DataFrame) -> Column:
    return line_total(items["price"], items["freight_value"])


def _month(time: str | Column) -> Column:
    return F.trunc(F.to_date(time), "month")


def payment_totals(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Per order, what was paid, what its items cost, and the difference. An order that only one
    of the tables knows has NULL for the other's total."""
    zero = F.lit(0).cast("decimal(18,2)")
    paid = payments.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.sum(F.coalesce(parse_money(F.col("payment_value")), zero)).cast("decimal(28,2)").alias("payment_total")
    )
    cost = items.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.sum(_amount(items)).cast("decimal(28,2)").alias("item_total")
    )
    difference = (F.col("payment_total") - F.col("item_total")).cast("decimal(28,2)")
    return paid.join(cost, "order_id", "full").withColumn("difference", difference)


def seller_sales(items: DataFrame) -> DataFrame:
    """Per seller, items sold, spend and distinct orders, whatever became of the orders."""
    by_order = items.where("seller_id IS NOT NULL").groupBy("seller_id", "order_id").agg(
        F.count("*").alias("_items"), F.sum(_amount(items)).alias("_spend")
    )
    return by_order.groupBy("seller_id").agg(
        F.sum("_items").alias("item_count"),
        F.sum("_spend").cast("double").alias("spend"),
        F.count("order_id").alias("order_count"),
    )


def category_sales_by_month(orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Orders, items and spend per month of purchase and product category. Items without a
    category form one group; so do orders without a purchase time."""
    sold = items.select("order_id", "product_id", _amount(items).alias("_amount"))
    months = orders.select("order_id", _month("order_purchase_timestamp").alias("month"))
    categories = products.select("product_id", "product_category_name")
    by_order = (
        sold.join(months, "order_id").join(categories, "product_id", "left")
        .groupBy("month", "product_category_name", "order_id")
        .agg(F.count("*").alias("_items"), F.sum("_amount").alias("_spend"))
    )
    sales = by_order.groupBy("month", "product_category_name").agg(
        F.count("*").alias("order_count"),
        F.sum("_items").alias("item_count"),
        F.sum("_spend").cast("double").alias("spend"),
    )
    english = translation.select("product_category_name", F.col("product_category_name_english").alias("category_english"))
    return sales.join(english, "product_category_name", "left").select(
        "month", "product_category_name", "category_english", "order_count", "item_count", "spend"
    )


def customer_rfm(mart: DataFrame) -> DataFrame:
    """Scores from 1 (worst) to 5 of each customer's recency, order count and spend.

    A score says how many fifths of all customers are strictly worse, so equal values score
    alike. The four limits between the scores come from counts per value, added up within
    ranges of 1000 values and then over the ranges; no task sorts all customers.
    """
    measures = mart.select(PERSON, *[F.expr(f"cast({measure} AS bigint)").alias(name) for name, measure in _RFM.items()])
    listed = measures.unpivot([], list(_RFM), "score", "value").where("value IS NOT NULL")
    counts = listed.groupBy("score", "value").agg(F.count("*").alias("n")).withColumn("range", F.floor(F.col("value") / 1000))
    by_score = Window.partitionBy("score")
    ranges = counts.groupBy("score", "range").agg(F.sum("n").alias("_in_range")).select(
        "score", "range",
        (F.sum("_in_range").over(by_score.orderBy("range")) - F.col("_in_range")).alias("_below"),
        F.sum("_in_range").over(by_score).alias("_all"),
    )
    up_to = F.col("_below") + F.sum("n").over(Window.partitionBy("score", "range").orderBy("value"))
    ranked = counts.join(ranges, ["score", "range"]).withColumn("_up_to", up_to)
    limits = ranked.agg(*[
        F.min(F.when((F.col("score") == name) & (5 * F.col("_up_to") >= fifth * F.col("_all")), F.col("value"))).alias(f"{name}_{fifth}")
        for name in _RFM for fifth in range(1, 5)
    ])
    scored = measures.crossJoin(F.broadcast(limits))  # one row

    def score(name: str) -> Column:
        above = [(F.col(name) > F.col(f"{name}_{fifth}")).cast("int") for fifth in range(1, 5)]
        return (F.lit(1) + above[0] + above[1] + above[2] + above[3]).alias(name)

    return scored.select(PERSON, *[score(name) for name in _RFM])


def customer_cohorts(orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Of the people who first bought in a month, how many buy in each month from then on.

    ``persons`` maps every ``customer_id`` to its ``customer_unique_id``.
    """
    active = (
        orders.where("order_purchase_timestamp IS NOT NULL AND customer_id IS NOT NULL")
        .join(persons.where(F.col(PERSON).isNotNull()), "customer_id")
        .select(PERSON, _month("order_purchase_timestamp").alias("month")).distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON)))
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count("*").alias("active_persons"))
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retained_share", F.col("active_persons") / whole)


def places(geolocation: DataFrame) -> DataFrame:
    """``zip``, ``lat`` and ``lng`` (degrees) of every prefix with a usable point."""

    def degrees(name: str) -> Column:
        return F.when(F.col(name).rlike(NUMBER_PATTERN), F.trim(name).try_cast("double"))

    return geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip"), degrees("geolocation_lat").alias("lat"), degrees("geolocation_lng").alias("lng")
    ).where("zip IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")


def distance_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Great-circle distance by the haversine formula."""
    a, b = F.radians(from_lat), F.radians(to_lat)
    chord = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(to_lng) - F.radians(from_lng)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def freight_by_route(
    items: DataFrame, orders: DataFrame, bronze_customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Items, mean freight and mean distance per pair of seller's and customer's state.

    An account's place is that of its first bronze row. Unknown sellers and customers have the
    state NULL; items without both places count, but have no distance.
    """
    located_zips = places(geolocation)

    def located(table: DataFrame, key: str, side: str) -> DataFrame:
        ends = located_zips.select(F.col("zip").alias("_zip"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
        return table.join(ends, "_zip", "left").select(key, f"{side}_state", f"{side}_lat", f"{side}_lng")

    accounts = first_per_key(bronze_customers.where("customer_id IS NOT NULL"), ["customer_id"])
    customers = accounts.select("customer_id", "customer_state", sanitize_zip(F.col("customer_zip_code_prefix")).alias("_zip"))
    known_sellers = sellers.select("seller_id", "seller_state", F.col("seller_zip_code_prefix").alias("_zip"))
    freight = F.coalesce(parse_money(F.col("freight_value")), F.lit(0).cast("decimal(18,2)"))
    sent = (
        items.select("order_id", "seller_id", freight.alias("_freight"))
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(located(known_sellers, "seller_id", "seller"), "seller_id", "left")
        .join(located(customers, "customer_id", "customer"), "customer_id", "left")
        .withColumn("_km", distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"))
    )
    return sent.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("item_count"),
        (F.sum("_freight").cast("double") / F.count("*")).alias("mean_freight"),
        F.count("_km").alias("located_items"),
        F.avg("_km").alias("mean_distance_km"),
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Reviews and their mean score by whole days from the promised to the actual delivery;
    negative days are early, NULL is an order without both dates."""
    scored = reviews.where(F.col("review_score").isin("1", "2", "3", "4", "5")).select("order_id", F.col("review_score").cast("int").alias("_score"))
    late = whole_days(F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date"))
    return scored.join(orders.select("order_id", late.alias("days_late")), "order_id").groupBy("days_late").agg(
        F.count("*").alias("review_count"), F.avg("_score").alias("mean_score")
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders of both and of each."""
    held = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    first, second = (held.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = (
        first.join(second, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b")


def later_corrections(bronze: Mapping[str, DataFrame], tables: Sequence[str] = CORRECTED_TABLES) -> DataFrame:
    """Values of each key's last row that differ from those of its first, which curation keeps.

    One row per key and column. Rows without a whole key are left out.
    """
    found = None
    for name in tables:
        key = SPECS[name].key
        rows = bronze[name].dropna(subset=list(key))
        columns = [c for c in rows.columns if c not in (*key, "line_no")]
        values = F.struct(*columns)
        ends = rows.groupBy(*key).agg(F.min_by(values, "line_no").alias("kept"), F.max_by(values, "line_no").alias("last"))
        compared = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"kept.{c}").alias("kept_value"), F.col(f"last.{c}").alias("last_value")) for c in columns
        ])
        changed = ends.where("NOT kept <=> last").select(
            F.lit(name).alias("table_name"), F.col(key[0]).alias("key_1"),
            (F.col(key[1]) if len(key) > 1 else F.lit(None).cast("string")).alias("key_2"), F.inline(compared),
        ).where("NOT kept_value <=> last_value")
        found = changed if found is None else found.unionByName(changed)
    return found


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.

PAYMENT_TOTALS_SQL = f"""{SILVER_CTES_SQL},
paid AS (
  SELECT order_id, sum(coalesce({money_sql('payment_value')}, 0)) AS payment_total
  FROM silver_payments WHERE order_id IS NOT NULL GROUP BY order_id),
cost AS (
  SELECT order_id, sum({LINE_AMOUNT_SQL}) AS item_total
  FROM silver_order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, CAST(payment_total AS DECIMAL(28,2)) AS payment_total,
       CAST(item_total AS DECIMAL(28,2)) AS item_total,
       CAST(payment_total - item_total AS DECIMAL(28,2)) AS difference
FROM paid FULL JOIN cost USING (order_id)"""

SELLER_SALES_SQL = f"""{SILVER_CTES_SQL}
SELECT seller_id, count(*) AS item_count, CAST(sum({LINE_AMOUNT_SQL}) AS DOUBLE) AS spend,
       count(DISTINCT order_id) AS order_count
FROM silver_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id"""

CATEGORY_SALES_BY_MONTH_SQL = f"""{SILVER_CTES_SQL}
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       p.product_category_name, any_value(t.product_category_name_english) AS category_english,
       count(DISTINCT i.order_id) AS order_count, count(*) AS item_count,
       CAST(sum({LINE_AMOUNT_SQL}) AS DOUBLE) AS spend
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
LEFT JOIN silver_products p ON i.product_id = p.product_id
LEFT JOIN silver_category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1, 2"""

CUSTOMER_RFM_SQL = f"""WITH mart AS ({CUSTOMER_MART_SQL}),
measures AS (
  SELECT customer_unique_id, -dias_desde_ultima_compra AS r, total_pedidos AS f,
         CAST(round(total_gasto * 100) AS BIGINT) AS m FROM mart)
SELECT customer_unique_id,
       CASE WHEN r IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY r NULLS LAST) - 1) // count(r) OVER () AS INTEGER) END AS recency_score,
       CASE WHEN f IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY f NULLS LAST) - 1) // count(f) OVER () AS INTEGER) END AS frequency_score,
       CASE WHEN m IS NOT NULL THEN CAST(1 + 5 * (rank() OVER (ORDER BY m NULLS LAST) - 1) // count(m) OVER () AS INTEGER) END AS monetary_score
FROM measures"""

CUSTOMER_COHORTS_SQL = f"""{SILVER_CTES_SQL}, {FIRST_ACCOUNT_PERSONS_CTE_SQL},
dated AS (
  SELECT customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM silver_orders JOIN persons USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
cohort AS (SELECT person, min(month) AS cohort_month FROM dated GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS persons FROM cohort GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT person) AS active_persons, count(DISTINCT person) / any_value(persons) AS retained_share
FROM dated JOIN cohort USING (person) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

FREIGHT_BY_ROUTE_SQL = f"""{SILVER_CTES_SQL},
accounts AS (
  SELECT customer_id, customer_state, NULLIF(regexp_extract(customer_zip_code_prefix, '\\p{{Nd}}{{5}}'), '') AS zip
  FROM ({BRONZE_CUSTOMERS_SQL}) b
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1),
places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(TRY_CAST(geolocation_lat AS DOUBLE)) AS lat,
         radians(TRY_CAST(geolocation_lng AS DOUBLE)) AS lng
  FROM silver_geolocation
  WHERE abs(TRY_CAST(geolocation_lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(geolocation_lng AS DOUBLE)) <= 180),
sent AS (
  SELECT s.seller_state, a.customer_state, coalesce({money_sql('i.freight_value')}, 0) AS freight,
         pow(sin((t.lat - f.lat) / 2), 2) + cos(f.lat) * cos(t.lat) * pow(sin((t.lng - f.lng) / 2), 2) AS chord
  FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
  LEFT JOIN silver_sellers s ON i.seller_id = s.seller_id
  LEFT JOIN accounts a ON o.customer_id = a.customer_id
  LEFT JOIN places f ON s.seller_zip_code_prefix = f.zip
  LEFT JOIN places t ON a.zip = t.zip)
SELECT seller_state, customer_state, count(*) AS item_count, CAST(sum(freight) AS DOUBLE) / count(*) AS mean_freight,
       count(chord) AS located_items,
       avg(2 * {EARTH_RADIUS_KM} * asin(sqrt(CASE WHEN chord > 1 THEN 1 ELSE chord END))) AS mean_distance_km
FROM sent GROUP BY ALL"""

REVIEW_SCORE_BY_DELAY_SQL = f"""{SILVER_CTES_SQL}
SELECT {WHOLE_DAYS_SQL.format(start='order_estimated_delivery_date', end='order_delivered_customer_date')} AS days_late,
       count(*) AS review_count, avg(CAST(review_score AS INTEGER)) AS mean_score
FROM silver_reviews JOIN silver_orders USING (order_id)
WHERE review_score IN ('1', '2', '3', '4', '5') GROUP BY 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{SILVER_CTES_SQL},
held AS (SELECT DISTINCT order_id, product_id FROM silver_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id
GROUP BY 1, 2"""


def _corrections_sql(name: str, bronze_sql: str, columns: Sequence[str]) -> str:
    key = SPECS[name].key
    first, last = (
        f"(SELECT * FROM ({bronze_sql}) b QUALIFY row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY line_no {way}) = 1)"
        for way in ("ASC", "DESC")
    )
    second = f"f.{key[1]}" if len(key) > 1 else "CAST(NULL AS VARCHAR)"
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, f.{key[0]} AS key_1, {second} AS key_2, '{c}' AS column_name, "
        f"f.{c} AS kept_value, l.{c} AS last_value FROM {first} f JOIN {last} l USING ({', '.join(key)}) "
        f"WHERE f.{c} IS DISTINCT FROM l.{c}"
        for c in columns
    )


LATER_CORRECTIONS_SQL = " UNION ALL ".join((
    _corrections_sql("shop_orders", BRONZE_ORDERS_SQL, (
        "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")),
    _corrections_sql("shop_order_items", BRONZE_ORDER_ITEMS_SQL, ("product_id", "seller_id", "shipping_limit_date", "price", "freight_value")),
    _corrections_sql("shop_payments", BRONZE_PAYMENTS_SQL, ("payment_type", "payment_installments", "payment_value")),
    _corrections_sql("shop_products", BRONZE_PRODUCTS_SQL, (
        "product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm")),
    _corrections_sql("shop_sellers", BRONZE_SELLERS_SQL, ("seller_zip_code_prefix", "seller_city", "seller_state")),
))
