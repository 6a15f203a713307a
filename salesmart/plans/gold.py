"""Gold build: the customer mart written as ``gold.dm_vendas_clientes``."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from salesmart.operators.mart import MART_SCHEMA, MART_TABLE, customer_mart, first_account_persons
from salesmart.sources.warehouse import Warehouse, WrittenTable

log = logging.getLogger(__name__)

GOLD = "gold"
# The mart is partitioned by state, so a report on one state reads only that folder.
MART_PARTITIONING = ("estado_cliente",)


def mart_from_silver(
    silver: Mapping[str, DataFrame],
    identity: str = "first_id",
    bronze_customers: DataFrame | None = None,
    state: str | None = None,
) -> DataFrame:
    """The customer mart from the silver tables.

    ``identity="first_id"`` attributes an order through the silver customer row of its
    account; ``"all_ids"`` through the first bronze row of every account, so orders placed
    under any account of a person count for that person. With ``state``, only that state's
    customers are built, and only their orders joined; recency still refers to all orders.
    """
    customers = silver["shop_customers"]
    if state is not None:
        customers = customers.where(customers["customer_state"] == state)
    persons = None
    if identity == "all_ids":
        if bronze_customers is None:
            raise ValueError("identity='all_ids' needs the bronze customers")
        persons = first_account_persons(bronze_customers)
    elif identity != "first_id":
        raise ValueError(f"unknown identity {identity!r}")
    return customer_mart(
        silver["shop_orders"],
        customers,
        silver["shop_order_items"],
        silver["shop_products"],
        persons,
    )


def write_mart(warehouse: Warehouse, mart: DataFrame) -> WrittenTable:
    """Replace the gold mart with the fixed column order and types; logs the row count."""
    typed = mart.select(*[mart[f.name].cast(f.dataType).alias(f.name) for f in MART_SCHEMA])
    # One state's rows go to few tasks, so to few files; a large state is split.
    typed = typed.hint("rebalance", *MART_PARTITIONING)
    written = warehouse.replace(GOLD, MART_TABLE, typed, partition_by=MART_PARTITIONING)
    log.info("wrote gold.%s: %d rows", MART_TABLE, written.row_count)
    return written
