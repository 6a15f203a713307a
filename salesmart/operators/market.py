"""Reports that need ordering, places or names: prices over time, stock classes, shipping times,
delivery promises, the nearest seller, and spend per city whatever its spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import line_total, parse_money
from salesmart.functions.text import strip_outer_space
from salesmart.functions.timestamps import parse_timestamp_lenient, whole_days
from salesmart.operators.dedup import first_per_key
from salesmart.operators.lines import LINE_AMOUNT_SQL, WHOLE_DAYS_SQL, money_sql
from salesmart.operators.mart import CUSTOMER_MART_SQL, MART_CTES_SQL, PERSON
from salesmart.operators.reports import EARTH_RADIUS_KM, distance_km, places
from salesmart.operators.specs import BRONZE_CUSTOMERS_SQL, BRONZE_GEOLOCATION_SQL, SILVER_CTES_SQL

_SALE = ["_at", "order_id", "order_item_id"]


def _runs(sales: DataFrame, within: list[str]) -> DataFrame:
    """Successive rows at one price as a single row: that of the first, with all their items."""
    order = Window.partitionBy(*within).orderBy(*_SALE)
    numbered = sales.withColumn("_new", (~F.col("price").eqNullSafe(F.lag("price").over(order))).cast("int")).withColumn("_run", F.sum("_new").over(order))
    first = F.min(F.struct(*_SALE)).alias("_first")
    runs = numbered.groupBy(*within, "_run").agg(first, F.first("price").alias("price"), F.sum("item_count").alias("item_count"))
    return runs.select(*within, "_first.*", "price", "item_count")


def price_history(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The periods in which a seller sold a product at one price.

    Sales become runs within a day first, then over the whole time. What meets in one task is
    a day's sales of a product, or its price changes and days, never all its sales.
    """
    bought = orders.where("order_purchase_timestamp IS NOT NULL").select("order_id", F.col("order_purchase_timestamp").alias("_at"))
    sales = items.where("product_id IS NOT NULL AND seller_id IS NOT NULL").select(
        "product_id", "seller_id", "order_id", "order_item_id", parse_money(F.col("price")).alias("price"), F.lit(1).cast("long").alias("item_count")
    ).where("price IS NOT NULL").join(bought, "order_id").withColumn("_day", F.to_date("_at"))
    key = ["product_id", "seller_id"]
    periods = _runs(_runs(sales, [*key, "_day"]), key)
    order = Window.partitionBy(*key).orderBy(*_SALE)
    return periods.select(
        *key, F.row_number().over(order).alias("period_no"), "price", F.col("_at").alias("valid_from"),
        F.lead("_at").over(order).alias("valid_to"), "item_count",
    )


def product_abc(items: DataFrame) -> DataFrame:
    """Each product's spend, rank and class by the share of all spend that larger products make up.

    Products are ranked within ranges of similar spend, and the ranges' totals are added up on
    their own, so no task sorts all products.
    """
    spend = items.where("product_id IS NOT NULL").groupBy("product_id").agg(F.sum(line_total(F.col("price"), F.col("freight_value"))).alias("_spend"))
    size = F.abs("_spend").cast("double") * 100
    spend = spend.withColumn("_range", F.signum(F.col("_spend").cast("double")) * F.when(size > 0, 1 + F.floor(F.log2(size) * 16)).otherwise(0))
    values = spend.groupBy("_range", "_spend").agg(F.count("*").alias("_n"), F.sum("_spend").alias("_sum"))
    larger = Window.orderBy(F.desc("_range"))  # at most a few thousand ranges
    ranges = values.groupBy("_range").agg(F.sum("_n").alias("_in"), F.sum("_sum").alias("_of")).select(
        "_range", (F.sum("_in").over(larger) - F.col("_in")).alias("_more"), (F.sum("_of").over(larger) - F.col("_of")).alias("_above"),
        F.sum("_of").over(Window.partitionBy(F.lit(0))).alias("_all"),
    )
    inner = Window.partitionBy("_range").orderBy(F.desc("_spend"))
    ranked = values.join(ranges, "_range").select(
        "_range", "_spend", (1 + F.col("_more") + F.sum("_n").over(inner) - F.col("_n")).alias("spend_rank"),
        F.when(F.col("_all") > 0, (F.col("_above") + F.sum("_sum").over(inner) - F.col("_sum")).cast("double") / F.col("_all").cast("double"))
        .otherwise(0.0).alias("share_before"),
    )
    share = F.col("share_before")
    return spend.join(ranked, ["_range", "_spend"]).select(
        "product_id", F.col("_spend").cast("double").alias("spend"), "spend_rank", "share_before",
        F.when(share < 0.80, "A").when(share < 0.95, "B").otherwise("C").alias("abc_class"),
    )


def installment_mix(payments: DataFrame) -> DataFrame:
    """Payments and their value per payment type and number of installments; text that is no number
    counts as NULL."""
    written = F.trim("payment_installments")
    number = F.when(written.rlike("^[0-9]+$"), written.try_cast("int"))
    value = F.coalesce(parse_money(F.col("payment_value")), F.lit(0).cast("decimal(18,2)"))
    return payments.groupBy("payment_type", number.alias("installments")).agg(
        F.count("*").alias("payment_count"), F.sum(value).cast("decimal(28,2)").alias("total_value")
    )


def seller_delivery_times(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, mean days from purchase to hand-over and to the shipping limit, and late items."""
    bought, handed, limit = F.col("order_purchase_timestamp"), F.col("order_delivered_carrier_date"), F.col("_limit")
    sent = items.where("seller_id IS NOT NULL").select("order_id", "seller_id", parse_timestamp_lenient(F.col("shipping_limit_date")).alias("_limit"))
    sent = sent.join(orders.select("order_id", bought, handed), "order_id")
    compared = bought.isNotNull() & handed.isNotNull() & limit.isNotNull()
    count, late = F.count_if(compared), F.count_if(compared & (handed > limit))
    return sent.groupBy("seller_id").agg(
        F.count("*").alias("item_count"), count.alias("compared_items"),
        F.avg(F.when(compared, whole_days(bought, handed))).alias("mean_handover_days"),
        F.avg(F.when(compared, whole_days(bought, limit))).alias("mean_allowed_days"),
        late.alias("late_items"), F.when(count > 0, late / count).alias("late_share"),
    )


def delivery_promise(orders: DataFrame, bronze_customers: DataFrame) -> DataFrame:
    """Per customer state, the days that half and 95 % of deliveries take at most, exactly, next to
    what is promised. Orders are counted per number of days first, so a large state stays small."""
    accounts = first_per_key(bronze_customers.where("customer_id IS NOT NULL"), ["customer_id"]).select("customer_id", "customer_state")
    bought, arrived, promised = (F.col(f"order_{name}") for name in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    delivered = orders.where(bought.isNotNull() & arrived.isNotNull()).join(accounts, "customer_id", "left")
    counts = delivered.groupBy("customer_state", whole_days(bought, arrived).alias("_days")).agg(
        F.count("*").alias("_n"), F.count(promised).alias("_promised"), F.sum(whole_days(bought, promised)).alias("_sum"),
        F.count_if(whole_days(promised, arrived) > 0).alias("_late"),
    )
    state = Window.partitionBy("customer_state")
    counts = counts.withColumn("_up_to", F.sum("_n").over(state.orderBy("_days"))).withColumn("_all", F.sum("_n").over(state))

    def within(percent: int) -> Column:
        return F.min(F.when(100 * F.col("_up_to") >= percent * F.col("_all"), F.col("_days")))

    known = F.sum("_promised")
    return counts.groupBy("customer_state").agg(
        F.sum("_n").alias("order_count"), within(50).alias("median_days"), within(95).alias("safe_days"),
        F.when(known > 0, F.sum("_sum") / known).alias("promised_days"), F.when(known > 0, F.sum("_late") / known).alias("late_share"),
    )


# ---------------------------------------------------------------------------------------
# The nearest seller, through a grid over space.

_LEVELS = 14
"""Grids of cubes around the unit sphere; an edge is 4 at level 0 and half as long at each next."""


def _cell(lat: str, lng: str, level: Column) -> list[Column]:
    edge = F.pow(F.lit(2.0), 2 - level)
    a, b = F.radians(lat), F.radians(lng)
    point = F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)
    return [F.floor((x + 1) / edge).alias(name) for x, name in zip(point, ("_x", "_y", "_z"), strict=True)]


def nearest_places(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each of ``points`` (``group``, ``lat``, ``lng``, all distinct), the nearest of
    ``candidates`` (also with ``id``) in its group: ``id`` and ``km``. Equal distances go to the
    smallest id. Points whose group has no candidate are left out.

    One candidate of every grid cell that the point is in gives a distance within which the nearest
    must lie. A grid with cells of at least that size then needs the cells around the point only.
    There is no radius, and no poles or date line, as the grid divides space and not the map.
    """
    level, levels = F.col("_level"), F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("_level")
    cells, key = ["_x", "_y", "_z"], ["group", "_level", "_x", "_y", "_z"]
    there = candidates.groupBy("group", "lat", "lng").agg(F.min("id").alias("id")).select("*", levels).select("*", *_cell("lat", "lng", level))
    there = there.withColumnsRenamed({"lat": "_to_lat", "lng": "_to_lng"})
    km = distance_km("lat", "lng", "_to_lat", "_to_lng")
    some = there.groupBy(*key).agg(F.min(F.struct("_to_lat", "_to_lng")).alias("_one")).select(*key, "_one.*")
    bounded = points.select("*", levels).select("*", *_cell("lat", "lng", level)).join(some, key).groupBy("group", "lat", "lng").agg(F.min(km).alias("_km"))
    chord = 2 * F.sin(F.col("_km") / (2 * EARTH_RADIUS_KM)) * (1 + 1e-6) + 1e-12
    fine = F.least(F.lit(_LEVELS - 1), F.greatest(F.lit(0), F.floor(2 - F.log2(chord)))).cast("int")
    around = bounded.withColumn("_level", fine).select("group", "lat", "lng", "_level", *_cell("lat", "lng", level))
    for cell in cells:
        around = around.withColumn(cell, F.explode(F.array(F.col(cell) - 1, F.col(cell), F.col(cell) + 1)))
    found = around.join(there, key).groupBy("group", "lat", "lng").agg(F.min(F.struct(km.alias("km"), "id")).alias("_best"))
    return found.select("group", "lat", "lng", "_best.id", "_best.km")


def nearest_seller(mart: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """For everyone with a top category, the nearest seller who sold something of it."""
    located, category = places(geolocation), F.col("categoria_mais_comprada")
    sold = items.select("order_id", "order_item_id", "product_id", "seller_id").join(products.select("product_id", F.col("product_category_name").alias("group")), "product_id")
    sold = sold.where("group IS NOT NULL AND seller_id IS NOT NULL").select("group", F.col("seller_id").alias("id")).distinct()
    homes = sellers.select(F.col("seller_id").alias("id"), F.col("seller_zip_code_prefix").alias("zip")).join(located, "zip")
    people = mart.where(category.isNotNull()).select(PERSON, category.alias("group")).join(
        customers.where(F.col(PERSON).isNotNull()).select(PERSON, F.col("customer_zip_code_prefix").alias("zip")), PERSON, "left"
    ).join(located, "zip", "left")
    points = people.where("lat IS NOT NULL").select("group", "lat", "lng").distinct()
    found = nearest_places(points, sold.join(homes, "id").select("group", "lat", "lng", "id"))
    return people.join(found, ["group", "lat", "lng"], "left").select(
        PERSON, F.col("group").alias("categoria_mais_comprada"), F.col("id").alias("nearest_seller_id"), F.col("km").alias("distance_km")
    )


# ---------------------------------------------------------------------------------------
# Cities, whatever their spelling.


def without_accents(text: Column) -> Column:
    """The text decomposed, without nonspacing marks. Spark has no function for it; call it on
    distinct values."""

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c) != "Mn"), na_action="ignore")

    return plain(text)


def _folded(text: Column) -> Column:
    return F.regexp_replace(strip_outer_space(F.lower(without_accents(text))), r"(?U)\s+", " ")


def _one_deleted(text: Column) -> Column:
    """The text and all texts with one character less. Texts one edit apart share one of them."""
    places_ = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places_, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def spend_by_city(mart: DataFrame, bronze_geolocation: DataFrame) -> DataFrame:
    """Persons and spend per city. Case, accents and outer white space don't matter, and a name one
    typing error away from exactly one known city of its state counts as that city."""
    state = F.upper(strip_outer_space(F.col("_state")))
    spelt = mart.groupBy(F.col("estado_cliente").alias("_state"), F.col("cidade_cliente").alias("_city")).agg(
        F.count("*").alias("_persons"), F.sum(F.col("total_gasto").cast("decimal(28,2)")).alias("_spend")
    ).select(state.alias("state"), _folded(F.col("_city")).alias("_folded"), "_city", "_persons", "_spend")
    known = bronze_geolocation.select(F.col("geolocation_state").alias("_state"), F.col("geolocation_city").alias("_city")).dropna().distinct()
    known = known.select(state.alias("state"), _folded(F.col("_city")).alias("known")).distinct()
    asked = spelt.select("state", "_folded").dropna().distinct()
    unknown = asked.join(known, (asked["state"] == known["state"]) & (F.col("_folded") == F.col("known")), "left_anti")
    near = (
        unknown.withColumn("_part", F.explode(_one_deleted(F.col("_folded"))))
        .join(known.withColumn("_part", F.explode(_one_deleted(F.col("known")))), ["state", "_part"])
        .where(F.levenshtein("_folded", "known") == 1).groupBy("state", "_folded")
        .agg(F.min("known").alias("_one"), F.max("known").alias("_other")).where("_one = _other").select("state", "_folded", "_one")
    )
    named = spelt.join(near, ["state", "_folded"], "left").withColumn("city", F.coalesce("_one", "_folded"))
    return named.groupBy("state", "city").agg(
        F.sum("_persons").alias("person_count"), F.sum("_spend").cast("double").alias("spend"), F.count_distinct("_city").alias("spellings")
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.

PRICE_HISTORY_SQL = f"""{SILVER_CTES_SQL},
sales AS (
  SELECT product_id, seller_id, o.order_id, order_item_id, {money_sql('price')} AS price, order_purchase_timestamp AS sold_at
  FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
  WHERE product_id IS NOT NULL AND seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND {money_sql('price')} IS NOT NULL),
changes AS (
  SELECT *, price IS DISTINCT FROM lag(price) OVER sale AS changed FROM sales
  WINDOW sale AS (PARTITION BY product_id, seller_id ORDER BY sold_at, order_id NULLS FIRST, order_item_id NULLS FIRST)),
numbered AS (
  SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY product_id, seller_id
    ORDER BY sold_at, order_id NULLS FIRST, order_item_id NULLS FIRST) AS period_no FROM changes)
SELECT product_id, seller_id, CAST(period_no AS INTEGER) AS period_no, any_value(price) AS price, min(sold_at) AS valid_from,
       lead(min(sold_at)) OVER (PARTITION BY product_id, seller_id ORDER BY period_no) AS valid_to, count(*) AS item_count
FROM numbered GROUP BY product_id, seller_id, period_no"""

PRODUCT_ABC_SQL = f"""{SILVER_CTES_SQL},
spend AS (SELECT product_id, sum({LINE_AMOUNT_SQL}) AS spend FROM silver_order_items WHERE product_id IS NOT NULL GROUP BY product_id),
shares AS (
  SELECT product_id, spend, rank() OVER (ORDER BY spend DESC) AS spend_rank, sum(spend) OVER () AS whole,
         coalesce(sum(spend) OVER (ORDER BY spend DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS larger FROM spend),
ranked AS (SELECT *, CASE WHEN whole > 0 THEN CAST(larger AS DOUBLE) / CAST(whole AS DOUBLE) ELSE 0 END AS share_before FROM shares)
SELECT product_id, CAST(spend AS DOUBLE) AS spend, spend_rank, share_before,
       CASE WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM ranked"""

INSTALLMENT_MIX_SQL = f"""{SILVER_CTES_SQL}
SELECT payment_type, CASE WHEN regexp_full_match(payment_installments, ' *[0-9]+ *') THEN TRY_CAST(payment_installments AS INTEGER) END AS installments,
       count(*) AS payment_count, CAST(sum(coalesce({money_sql('payment_value')}, 0)) AS DECIMAL(28,2)) AS total_value
FROM silver_payments GROUP BY 1, 2"""

SELLER_DELIVERY_TIMES_SQL = f"""{SILVER_CTES_SQL},
sent AS (
  SELECT seller_id, order_purchase_timestamp AS bought, order_delivered_carrier_date AS handed, TRY_CAST(shipping_limit_date AS TIMESTAMP) AS deadline
  FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id WHERE seller_id IS NOT NULL),
marked AS (SELECT *, bought IS NOT NULL AND handed IS NOT NULL AND deadline IS NOT NULL AS compared FROM sent)
SELECT seller_id, count(*) AS item_count, count(*) FILTER (compared) AS compared_items,
       avg({WHOLE_DAYS_SQL.format(start='bought', end='handed')}) FILTER (compared) AS mean_handover_days,
       avg({WHOLE_DAYS_SQL.format(start='bought', end='deadline')}) FILTER (compared) AS mean_allowed_days,
       count(*) FILTER (compared AND handed > deadline) AS late_items,
       count(*) FILTER (compared AND handed > deadline) / nullif(count(*) FILTER (compared), 0) AS late_share
FROM marked GROUP BY seller_id"""

DELIVERY_PROMISE_SQL = f"""{SILVER_CTES_SQL},
accounts AS (
  SELECT customer_id, customer_state FROM ({BRONZE_CUSTOMERS_SQL}) b WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1),
delivered AS (
  SELECT customer_state, {WHOLE_DAYS_SQL.format(start='order_purchase_timestamp', end='order_delivered_customer_date')} AS days,
         {WHOLE_DAYS_SQL.format(start='order_purchase_timestamp', end='order_estimated_delivery_date')} AS promised,
         {WHOLE_DAYS_SQL.format(start='order_estimated_delivery_date', end='order_delivered_customer_date')} AS late
  FROM silver_orders LEFT JOIN accounts USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)
SELECT customer_state, count(*) AS order_count, quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.95) AS safe_days,
       avg(promised) AS promised_days, count(*) FILTER (late > 0) / nullif(count(promised), 0) AS late_share
FROM delivered GROUP BY customer_state"""

NEAREST_SELLER_DISTANCE_SQL = f"""{MART_CTES_SQL},
places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(TRY_CAST(geolocation_lat AS DOUBLE)) AS lat, radians(TRY_CAST(geolocation_lng AS DOUBLE)) AS lng
  FROM silver_geolocation
  WHERE abs(TRY_CAST(geolocation_lat AS DOUBLE)) <= 90 AND abs(TRY_CAST(geolocation_lng AS DOUBLE)) <= 180),
sold AS (
  SELECT DISTINCT product_category_name AS category, lat, lng FROM silver_order_items JOIN silver_products USING (product_id)
  JOIN silver_sellers USING (seller_id) JOIN places ON seller_zip_code_prefix = zip)
SELECT m.customer_unique_id,
       2 * {EARTH_RADIUS_KM} * asin(sqrt(min(pow(sin((s.lat - p.lat) / 2), 2) + cos(s.lat) * cos(p.lat) * pow(sin((s.lng - p.lng) / 2), 2)))) AS distance_km
FROM mart m LEFT JOIN silver_customers c ON m.customer_unique_id = c.customer_unique_id
LEFT JOIN places p ON c.customer_zip_code_prefix = p.zip LEFT JOIN sold s ON s.category = m.categoria_mais_comprada
WHERE categoria_mais_comprada IS NOT NULL GROUP BY m.customer_unique_id"""

_FOLDED_SQL = "regexp_replace(trim(lower(strip_accents({})), chr(9) || chr(10) || chr(13) || chr(160) || ' '), '\\s+', ' ', 'g')"
SPEND_BY_CITY_SQL = f"""WITH mart AS ({CUSTOMER_MART_SQL}),
known AS (
  SELECT DISTINCT upper(trim(geolocation_state)) AS state, {_FOLDED_SQL.format('geolocation_city')} AS known
  FROM ({BRONZE_GEOLOCATION_SQL}) g WHERE geolocation_state IS NOT NULL AND geolocation_city IS NOT NULL),
spelt AS (SELECT *, upper(trim(estado_cliente)) AS state, {_FOLDED_SQL.format('cidade_cliente')} AS folded FROM mart),
near AS (
  SELECT s.state, folded, min(known) AS one
  FROM (SELECT DISTINCT state, folded FROM spelt) s JOIN known k ON s.state = k.state AND levenshtein(folded, known) <= 1
  GROUP BY s.state, folded HAVING min(levenshtein(folded, known)) = 1 AND count(*) = 1)
SELECT s.state, coalesce(one, s.folded) AS city, count(*) AS person_count,
       CAST(sum(CAST(total_gasto AS DECIMAL(28,2))) AS DOUBLE) AS spend, count(DISTINCT cidade_cliente) AS spellings
FROM spelt s LEFT JOIN near n ON s.state = n.state AND s.folded = n.folded GROUP BY 1, 2"""
