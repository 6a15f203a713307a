"""Deliveries added one by one give the mart of all rows at once, wherever they are cut."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from salesmart.plans.gold import mart_from_silver
from salesmart.plans.incremental import MART_SOURCES, add_delivery
from salesmart.plans.silver import curate_all
from salesmart.sources.exports import read_bronze
from salesmart.sources.warehouse import Warehouse


def whole_mart(bronze):
    return sorted(map(str, mart_from_silver(curate_all(bronze)).collect()))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_the_mart_after_every_delivery_is_that_of_all_rows_so_far(spark, data_dir, warehouse_root, folder, monkeypatch):
    warehouse = Warehouse(spark, warehouse_root, in_catalog=False)
    bronze = {name: read_bronze(spark, f"{data_dir}/{folder}", name) for name in MART_SOURCES}
    last = {name: table.agg(F.max("line_no")).first()[0] for name, table in bronze.items()}
    # Tables are cut at different places, so items and products arrive before and after their orders.
    cuts = [dict.fromkeys(last, 0.0), dict(zip(MART_SOURCES, (0.4, 0.5, 0.3, 0.6), strict=True)), dict.fromkeys(last, 1.0)]
    for before, upto in zip(cuts, cuts[1:], strict=False):
        part = {n: t.where((F.col("line_no") > before[n] * last[n] - (before[n] == 0)) & (F.col("line_no") <= upto[n] * last[n])) for n, t in bronze.items()}
        if before[MART_SOURCES[0]]:
            with monkeypatch.context() as patched:  # a stop after the mart was written
                replace = Warehouse.replace
                patched.setattr(Warehouse, "replace", lambda self, layer, *a, **k: 1 / 0 if layer == "silver" else replace(self, layer, *a, **k))
                with pytest.raises(ZeroDivisionError):
                    add_delivery(warehouse, part)
        found = add_delivery(warehouse, part)
        so_far = {n: t.where(F.col("line_no") <= upto[n] * last[n]) for n, t in bronze.items()}
        assert sorted(map(str, found.collect())) == whole_mart(so_far)
    assert sorted(map(str, add_delivery(warehouse, part).collect())) == whole_mart(bronze)


def test_new_rows_are_found_once_and_not_left_behind(spark, data_dir, warehouse_root, monkeypatch):
    warehouse, plans = Warehouse(spark, warehouse_root, in_catalog=False), []
    bronze = {name: read_bronze(spark, f"{data_dir}/odd", name) for name in MART_SOURCES}
    replace = Warehouse.replace

    def noted(self, layer, name, df, **options):
        if layer == "silver":
            plans.append(df._jdf.queryExecution().analyzed().toString())
        return replace(self, layer, name, df, **options)

    monkeypatch.setattr(Warehouse, "replace", noted)
    for _ in range(2):
        add_delivery(warehouse, bronze)
    assert len(plans) == 2 * len(MART_SOURCES)
    assert not any("Join" in plan or "Window" in plan for plan in plans)  # silver takes rows over as stored
    root = pathlib.Path(warehouse_root)
    assert not [path for path in root.parent.glob(f"{root.name}-*/**/*.parquet")]
