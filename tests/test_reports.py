"""The reports on small hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators import reports
from salesmart.operators.curate import curate
from salesmart.operators.mart import first_account_persons
from salesmart.operators.specs import SPECS
from salesmart.sources.exports import to_bronze

from .test_golden import ITEMS, fixture_silver, raw


@pytest.fixture()
def silver(spark):
    return fixture_silver(spark)[1]


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_sellers_count_items_and_orders_once(silver):
    # 12 + 12 + 35 + 110 + 20 + 20 (unreadable price) + 50
    assert rows(reports.seller_sales(silver["shop_order_items"])) == {("s1", 7, 259.0, 5)}


def test_payments_and_items_do_not_multiply(spark, silver):
    payments = to_bronze(raw(spark, [("o1", "1", "20.00"), ("o1", "2", "3.00"), ("o9", "1", "x"), ("o1", "2", "99")], ["order_id", "payment_sequential", "payment_value"]))
    found = reports.payment_totals(curate(payments, SPECS["shop_payments"]), silver["shop_order_items"])
    got = {r.order_id: tuple(None if v is None else float(v) for v in r[1:]) for r in found.collect()}
    assert got["o1"] == (23.0, 24.0, -1.0)
    assert got["o9"] == (0.0, None, None)
    assert got["o2"] == (None, 35.0, None)


def test_scores_count_the_strictly_worse(spark):
    mart = spark.createDataFrame(
        [(f"u{i}", i, 1, float(i // 2)) for i in range(10)] + [("u10", None, None, None)],
        "customer_unique_id string, dias_desde_ultima_compra int, total_pedidos int, total_gasto double",
    )
    got = {r[0]: tuple(r[1:]) for r in reports.customer_rfm(mart).collect()}
    assert got == {f"u{i}": (1 + (9 - i) // 2, 1, 1 + i // 2) for i in range(10)} | {"u10": (None, None, None)}


def test_cohorts_follow_all_accounts_of_a_person(spark):
    bronze, silver = fixture_silver(spark)
    got = rows(reports.customer_cohorts(silver["shop_orders"], first_account_persons(bronze["shop_customers"])))
    jan, feb, mar = (dt.date(2018, m, 1) for m in (1, 2, 3))
    assert got == {(jan, 0, 2, 1.0), (jan, 1, 1, 0.5), (jan, 2, 1, 0.5), (feb, 0, 1, 1.0), (mar, 0, 1, 1.0)}


def test_pairs_of_products(silver):
    assert rows(reports.products_bought_together(silver["shop_order_items"])) == {("p1", "p2", 1, 3, 2)}


def test_corrections_name_first_and_last_value(spark):
    bronze = {"shop_order_items": to_bronze(raw(spark, ITEMS, [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]))}
    assert rows(reports.later_corrections(bronze, ["shop_order_items"])) == {
        ("shop_order_items", "o1", "2", "product_id", "p1", "p2"),
        ("shop_order_items", "o1", "2", "price", "10.00", "999.00"),
        ("shop_order_items", "o1", "2", "freight_value", "2.00", "9.00"),
    }


def test_routes_without_a_place_have_no_distance(spark, silver):
    sellers = curate(to_bronze(raw(spark, [("s1", "01310", "SP")], ["seller_id", "seller_zip_code_prefix", "seller_state"])), SPECS["shop_sellers"])
    points = raw(spark, [("01310", "0", "0"), ("13023", "0", "90"), ("11010", "95", "0")], ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"])
    bronze, _ = fixture_silver(spark)
    found = reports.freight_by_route(
        silver["shop_order_items"], silver["shop_orders"], bronze["shop_customers"], sellers, curate(to_bronze(points), SPECS["shop_geolocation"])
    )
    got = {(r.seller_state, r.customer_state): r for r in found.collect()}
    sp, rj = got["SP", "SP"], got["SP", "RJ"]
    assert (sp.item_count, sp.located_items) == (6, 5)  # c5's latitude is out of range
    assert sp.mean_distance_km == pytest.approx(6371 * 3.141592653589793 / 2 * 2 / 5)
    assert (rj.item_count, rj.mean_freight, rj.located_items, rj.mean_distance_km) == (1, 10.0, 0, None)


def test_delay_rounds_towards_early(spark, silver):
    reviews = spark.createDataFrame([("r1", "o1", "5"), ("r2", "o1", "4"), ("r3", "o3", "1"), ("r4", "o2", "6")], "review_id string, order_id string, review_score string")
    assert rows(reports.review_score_by_delay(reviews, silver["shop_orders"])) == {(-6, 2, 4.5), (None, 1, 1.0)}
