"""Silver refresh: curate bronze tables into silver, each replaced whole."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmart.operators.curate import TableFunction, TableSpec, curate, curated_for_writing
from salesmart.operators.specs import SPECS
from salesmart.sources.exports import LazyTables
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SILVER = "silver"

REFRESH_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("bronze_rows", LongType()),
        StructField("silver_rows", LongType()),
        StructField("dropped_rows", LongType()),
    ]
)


@dataclass(frozen=True)
class Refresh:
    table_name: str
    bronze_rows: int
    silver_rows: int

    @property
    def dropped_rows(self) -> int:
        return self.bronze_rows - self.silver_rows


def curate_all(
    bronze: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = SPECS
) -> LazyTables:
    """Silver forms of the given bronze tables, without writing anything; each table is
    planned on first use."""
    return LazyTables(list(bronze), lambda name: curate(bronze[name], specs[name]))


def refresh_table(
    warehouse: Warehouse,
    spec: TableSpec,
    bronze: DataFrame,
    transform: TableFunction | None = None,
    name: str | None = None,
) -> Refresh:
    """Curate one bronze table and replace its silver table, or the one called ``name``.

    Bronze rows are counted on their own, from the file footers: a count taken inside the
    job would count the tasks of a lost executor twice. A failure keeps the previous table.
    """
    bronze_rows = bronze.count()
    with curated_for_writing(bronze, spec, transform) as curated:
        written = warehouse.replace(SILVER, name or spec.name, curated)
    log.info("curated %s: %d bronze rows, %d silver rows", spec.name, bronze_rows, written.row_count)
    return Refresh(spec.name, bronze_rows, written.row_count)


def refresh_silver(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec] = SPECS,
    parallelism: int = 8,
) -> list[Refresh]:
    """Curate every given bronze table; tables are refreshed by concurrent Spark jobs.

    A failure of one curation fails the run after the others finish; each table that
    failed keeps its previous silver version.
    """
    warehouse.create_layer(SILVER)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [
            pool.submit(refresh_table, warehouse, specs[name], df) for name, df in bronze.items()
        ]
        return [f.result() for f in futures]


def read_layer(warehouse: Warehouse, layer: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The current versions of the named tables of a layer."""
    return {name: warehouse.read(layer, name) for name in names}


def refresh_report(spark: SparkSession, refreshes: Sequence[Refresh]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.bronze_rows, r.silver_rows, r.dropped_rows) for r in refreshes],
        REFRESH_SCHEMA,
    )
