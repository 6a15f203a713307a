"""Keeping the stored layers up to date as exports grow, without starting over.

A delivery holds the next rows of the exports. Its rows with keys that silver doesn't hold yet are
added there, and the mart is calculated anew for the persons they concern. Everyone else's row is
taken over, with the days since their last purchase moved to the new reference date.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.timestamps import whole_days
from salesmart.operators.curate import curated_for_writing
from salesmart.operators.mart import MART_COLUMNS, MART_TABLE, PERSON, customer_mart, reference_date
from salesmart.operators.specs import SPECS
from salesmart.plans.gold import GOLD, write_mart
from salesmart.plans.silver import SILVER
from salesmart.sources.warehouse import Warehouse

MART_SOURCES = ("shop_orders", "shop_customers", "shop_order_items", "shop_products")
Keep = Callable[[str, DataFrame], DataFrame]


def _added(warehouse: Warehouse, keep: Keep, name: str, delivery: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """The stored silver table, if there is one, and the delivery's curated rows with new keys.

    The new rows are written once with ``keep``, since the persons concerned, the mart and silver all
    need them. Of the stored rows only the keys are compared.
    """
    key = SPECS[name].key
    with curated_for_writing(delivery, SPECS[name]) as curated:
        if not warehouse.exists(SILVER, name):
            return None, keep(name, curated)
        stored = warehouse.read(SILVER, name)
        known = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in key])
        same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in key])
        return stored, keep(name, curated.join(known, same_key, "left_anti"))


def _persons_concerned(new: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Persons with a new account, order or item, or an item whose product is new."""
    orders, items, customers = silver["shop_orders"], silver["shop_order_items"], silver["shop_customers"]
    sold = items.join(new["shop_products"].select("product_id"), "product_id", "left_semi")
    changed = new["shop_order_items"].select("order_id").unionByName(sold.select("order_id"))
    accounts = orders.join(changed, "order_id", "left_semi").select("customer_id").unionByName(new["shop_orders"].select("customer_id"))
    persons = customers.join(accounts, "customer_id", "left_semi").select(PERSON).unionByName(new["shop_customers"].select(PERSON))
    return persons.where(F.col(PERSON).isNotNull()).distinct()


def add_delivery(warehouse: Warehouse, delivery: Mapping[str, DataFrame]) -> DataFrame:
    """Add the next rows of the four exports behind the mart (in their bronze form, file order going
    on from the last delivery) to silver and the mart, and return the stored mart.

    Later rows of a key that silver holds change nothing. The mart is replaced first and silver
    after it: a run that stops anywhere leaves whole tables, and the same delivery given again
    completes them. Giving a delivery twice has no further effect.
    """
    with warehouse.temporary() as keep:
        return _add(warehouse, keep, delivery)


def _add(warehouse: Warehouse, keep: Keep, delivery: Mapping[str, DataFrame]) -> DataFrame:
    parts = {name: _added(warehouse, keep, name, delivery[name]) for name in MART_SOURCES}
    new = {name: rows for name, (_, rows) in parts.items()}
    silver = {name: rows if stored is None else stored.unionByName(rows) for name, (stored, rows) in parts.items()}
    customers = silver["shop_customers"]
    if warehouse.exists(GOLD, MART_TABLE):
        concerned, stored = keep("persons", _persons_concerned(new, silver)), warehouse.read(GOLD, MART_TABLE)
        days = whole_days(F.col("data_ultima_compra"), F.col("reference_date")).alias("dias_desde_ultima_compra")
        others = stored.join(concerned, PERSON, "left_anti").crossJoin(F.broadcast(reference_date(silver["shop_orders"])))  # one row
        kept = others.select(*[days if c == "dias_desde_ultima_compra" else F.col(c) for c in MART_COLUMNS])
        customers = customers.join(concerned, PERSON, "left_semi")
        mart = customer_mart(silver["shop_orders"], customers, silver["shop_order_items"], silver["shop_products"]).unionByName(kept)
    else:
        mart = customer_mart(silver["shop_orders"], customers, silver["shop_order_items"], silver["shop_products"])
    write_mart(warehouse, mart)
    for name in MART_SOURCES:
        warehouse.replace(SILVER, name, silver[name])
    return warehouse.read(GOLD, MART_TABLE)
