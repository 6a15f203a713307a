"""The customer mart on a small hand-worked fixture: first-row rules, floors, ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import audit, lines, topk
from salesmart.operators.specs import SPECS
from salesmart.plans.gold import mart_from_silver
from salesmart.plans.silver import curate_all
from salesmart.sources.exports import EXPORT_NAMES, to_bronze

# Small invented tables; row order is file order.
CUSTOMERS = [
    ("c1", "u1", "01310", "sao paulo", "SP"),
    ("c2", "u2", "13023", "campinas", "SP"),
    ("c3", "u1", "20040", "rio de janeiro", "RJ"),
    ("c4", "u3", "30110", "belo horizonte", "MG"),
    ("c5", "u4", "11010", "santos", "SP"),
    ("c6", "u5", "80010", "curitiba", "PR"),
]
ORDERS = [
    ("o1", "c1", "delivered", "2018-01-01 23:00:00", "2018-01-01 23:30:00", "2018-01-02 10:00:00", "2018-01-04 01:00:00", "2018-01-10 00:00:00"),
    ("o2", "c1", "delivered", "2018-02-01 10:00:00", "", "", "2018-02-09 10:00:00", "2018-02-20 00:00:00"),
    ("o3", "c3", "shipped", "2018-03-10 09:00:00", "", "", "", ""),
    ("o4", "c2", "delivered", "2018-02-15 12:00:00", "", "", "2018-02-15 11:00:00", ""),
    ("o5", "c4", "canceled", "2018-01-20 08:00:00", "", "", "", ""),
    ("o6", "c5", "shipped", "2018-03-01 10:00:00", "", "", "", ""),
    ("o1", "c2", "shipped", "2019-01-01 00:00:00", "", "", "", ""),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "2018-01-05 00:00:00", "10.00", "2.00"),
    ("o1", "2", "p1", "s1", "2018-01-05 00:00:00", "10.00", "2.00"),
    ("o1", "2", "p2", "s1", "2018-01-05 00:00:00", "999.00", "9.00"),
    ("o2", "1", "p2", "s1", "2018-02-05 00:00:00", "30.00", "5.00"),
    ("o3", "1", "p1", "s1", "2018-03-12 00:00:00", "100.00", "10.00"),
    ("o4", "1", "p2", "s1", "2018-02-16 00:00:00", "20.00", "0.00"),
    ("o4", "2", "p1", "s1", "2018-02-16 00:00:00", "abc", "20.00"),
    ("o6", "1", "p3", "s1", "2018-03-02 00:00:00", "50.00", ""),
]
PRODUCTS = [("p1", " Beleza "), ("p2", "INFORMATICA"), ("p3", ""), ("p1", "outra")]

ORDER_COLS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]


def raw(spark, rows, columns):
    data = [(i,) + tuple(r) for i, r in enumerate(rows, start=1)]
    schema = "line_no bigint, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(data, schema)


def fixture_silver(spark):
    bronze = {
        "shop_customers": to_bronze(raw(spark, CUSTOMERS, [
            "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"])),
        "shop_orders": to_bronze(raw(spark, ORDERS, ORDER_COLS)),
        "shop_order_items": to_bronze(raw(spark, ITEMS, [
            "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"])),
        "shop_products": to_bronze(raw(spark, PRODUCTS, ["product_id", "product_category_name"])),
    }
    return bronze, curate_all(bronze)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


EXPECTED = {
    "u1": ("SP", "sao paulo", 2, 59.0, ts("2018-01-01 23:00:00"), ts("2018-02-01 10:00:00"), 36, 4.0, "informatica"),
    "u2": ("SP", "campinas", 1, 40.0, ts("2018-02-15 12:00:00"), ts("2018-02-15 12:00:00"), 22, -1.0, "beleza"),
    "u3": ("MG", "belo horizonte", 1, 0.0, ts("2018-01-20 08:00:00"), ts("2018-01-20 08:00:00"), 49, None, None),
    "u4": ("SP", "santos", 1, 50.0, ts("2018-03-01 10:00:00"), ts("2018-03-01 10:00:00"), 8, None, None),
}


def test_mart_matches_hand_worked_rows(spark):
    _, silver = fixture_silver(spark)
    mart = mart_from_silver(silver)
    got = {r[0]: tuple(r[1:]) for r in mart.collect()}
    assert got == EXPECTED
    assert [f.simpleString() for f in [x.dataType for x in mart.schema.fields]] == [
        "string", "string", "string", "int", "double", "timestamp_ntz", "timestamp_ntz", "int", "double", "string",
    ]


def test_top_customers_in_sp(spark):
    _, silver = fixture_silver(spark)
    top = topk.top_spenders(mart_from_silver(silver), "SP", 10).collect()
    assert [r.customer_unique_id for r in top] == ["u1", "u4", "u2"]


def test_all_accounts_variant(spark):
    bronze, silver = fixture_silver(spark)
    mart = mart_from_silver(silver, identity="all_ids", bronze_customers=bronze["shop_customers"])
    got = {r[0]: tuple(r[1:]) for r in mart.collect()}
    assert got["u1"] == ("SP", "sao paulo", 3, 169.0, ts("2018-01-01 23:00:00"), ts("2018-03-10 09:00:00"), 0, 4.0, "beleza")
    for person in ("u2", "u3", "u4"):
        assert got[person] == EXPECTED[person]


def test_order_lines_keep_orders_without_items_and_first_rows(spark):
    _, silver = fixture_silver(spark)
    rows = lines.order_lines(
        silver["shop_orders"], silver["shop_customers"], silver["shop_order_items"], silver["shop_products"]
    ).collect()
    o5 = [r for r in rows if r.order_id == "o5"]
    assert len(o5) == 1 and o5[0].order_item_id is None and o5[0].line_total == 0.0
    o1 = sorted((r.order_item_id, r.product_id, r.line_total) for r in rows if r.order_id == "o1")
    assert o1 == [("1", "p1", 12.0), ("2", "p1", 12.0)]
    assert {r.customer_unique_id for r in rows if r.order_id == "o3"} == {None}
    o6 = [r for r in rows if r.order_id == "o6"][0]
    assert o6.product_category_name is None and o6.line_total == 50.0


def test_silver_keeps_zip_text_and_first_category(spark):
    _, silver = fixture_silver(spark)
    c1 = silver["shop_customers"].where(F.col("customer_id") == "c1").first()
    assert c1.customer_zip_code_prefix == "01310"
    p1 = silver["shop_products"].where(F.col("product_id") == "p1").first()
    assert p1.product_category_name == "beleza"


def write_exports(spark, folder, order_column):
    """The fixture's tables and five more with one invented row, as CSV files."""
    bronze, _ = fixture_silver(spark)
    for name in EXPORT_NAMES:
        if name in bronze:
            rows = [tuple(r)[1:] for r in bronze[name].orderBy("line_no").collect()]
            columns = bronze[name].columns[1:]
        else:
            columns = list(dict.fromkeys([*SPECS[name].key, *SPECS[name].required, *SPECS[name].derive]))
            rows = [("x",) * len(columns)]
        if order_column:
            columns, rows = ["line_no", *columns], [(str(i), *r) for i, r in enumerate(rows)]
        (folder / name).mkdir(parents=True)
        text = "\r\n".join(",".join(v or "" for v in r) for r in [columns, *rows]) + "\r\n"
        (folder / name / "export.csv").write_bytes(text.encode())


def mart_rows(mart):
    return {r.customer_unique_id: tuple(r)[1:] for r in mart.collect()}


def test_mart_of_one_state_equals_its_rows_of_the_whole(spark):
    _, silver = fixture_silver(spark)
    assert mart_rows(mart_from_silver(silver, state="SP")) == {k: v for k, v in EXPECTED.items() if v[0] == "SP"}


def test_mart_reads_the_items_once(spark):
    _, silver = fixture_silver(spark)
    items = silver["shop_order_items"].withColumn("price", F.concat("price", F.lit("00")))
    plan = mart_from_silver({**dict(silver), "shop_order_items": items})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1 and plan.count("concat(price") == 1


def test_orders_without_person_and_orphans(spark):
    """One invented order per reason, and one orphan and one NULL per relationship."""
    orders = spark.createDataFrame([("a", None), ("b", "nobody"), ("c", "unkept"), ("d", "ghost"), ("e", "c1")], "order_id string, customer_id string")
    silver = spark.createDataFrame([("nobody", None), ("c1", "u1")], "customer_id string, customer_unique_id string")
    bronze = spark.createDataFrame([("nobody",), ("c1",), ("unkept",), (None,)], "customer_id string")
    found = {r.order_id: r.reason for r in audit.unattributed_orders(orders, silver, bronze).collect()}
    assert found == {"a": "no_account", "b": "null_person", "c": "account_not_kept", "d": "unknown_account"}
    tables = {}
    for child, column, parent, parent_column in audit.RELATIONSHIPS:
        tables.setdefault(child, set()).add(column)
        tables.setdefault(parent, set()).add(parent_column)
    frames = {
        name: spark.createDataFrame([("k",) * len(columns), ("k",) * len(columns), (None,) * len(columns), (name,) * len(columns)], ", ".join(f"{c} string" for c in sorted(columns)))
        for name, columns in tables.items()
    }
    rows = audit.relationship_orphans(frames).collect()
    assert len(rows) == len(audit.RELATIONSHIPS) and {tuple(r)[1:] for r in rows} == {(4, 1, 1)}
