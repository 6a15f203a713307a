"""Erasing persons from all stored layers on their request."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from salesmart.operators.dedup import sent_if_few
from salesmart.operators.mart import MART_TABLE, PERSON
from salesmart.plans.bronze import BRONZE
from salesmart.plans.gold import GOLD, mart_from_silver, write_mart
from salesmart.plans.silver import SILVER, read_layer, refresh_silver
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDER_PARTS = ("shop_order_items", "shop_payments", "shop_reviews")
ERASED_TABLES = (*ORDER_PARTS, "shop_orders", "shop_customers")
"""In the order in which bronze is rewritten: what names a person's rows goes last."""
ERASURE_SCHEMA = "layer string, table_name string, rows_before bigint, rows_after bigint"


def _without(table: DataFrame, column: str, values: DataFrame) -> DataFrame:
    return table.join(values, column, "left_anti").select(*table.columns)


def erase_persons(warehouse: Warehouse, persons: DataFrame) -> DataFrame:
    """Remove the persons in column ``customer_unique_id`` of ``persons`` from all layers: their
    accounts, the orders of these, what belongs to the orders, and their rows of the mart. Returns
    the rows before and after per table.

    Bronze is rewritten first, then silver and the mart are built from what is left. Accounts and
    orders are rewritten after the tables that are found through them, so a run that stops
    anywhere can be repeated with the same persons and completes the erasure. Nulls match nothing,
    and unknown persons erase nothing.

    Replaced versions are removed at once, also from under queries that still read them. Those that
    other processes wrote are left to their owners: each such table is named in a warning.
    """
    tables = [(layer, name) for layer in (BRONZE, SILVER) for name in ERASED_TABLES] + [(GOLD, MART_TABLE)]

    def sizes() -> list[int]:
        return [warehouse.read(layer, name).count() for layer, name in tables]

    before = sizes()
    bronze = read_layer(warehouse, BRONZE, ERASED_TABLES)
    # Usually few are erased: sent to the tables, they leave no table to be shuffled.
    with (
        sent_if_few(persons.select(PERSON).distinct()) as people,
        sent_if_few(bronze["shop_customers"].join(people, PERSON, "left_semi").select("customer_id").distinct()) as accounts,
        sent_if_few(bronze["shop_orders"].join(accounts, "customer_id", "left_semi").select("order_id").distinct()) as orders,
    ):
        left = {name: _without(bronze[name], "order_id", orders) for name in (*ORDER_PARTS, "shop_orders")}
        left["shop_orders"] = _without(left["shop_orders"], "customer_id", accounts)
        left["shop_customers"] = _without(_without(bronze["shop_customers"], PERSON, people), "customer_id", accounts)
        for name in ERASED_TABLES:
            warehouse.replace(BRONZE, name, left[name])

    refresh_silver(warehouse, read_layer(warehouse, BRONZE, ERASED_TABLES))
    write_mart(warehouse, mart_from_silver(read_layer(warehouse, SILVER, (*ERASED_TABLES, "shop_products"))))
    for layer, name in tables:
        warehouse.drop_older(layer, name)
        if warehouse.stored_versions(layer, name) > 1:
            log.warning("%s.%s has older versions of other processes, which may hold erased rows", layer, name)
    rows = [(*table, old, new) for table, old, new in zip(tables, before, sizes(), strict=True)]
    return warehouse.spark.createDataFrame(rows, ERASURE_SCHEMA)
