"""Top spenders reports over the customer mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.mart import MART_CTES_SQL

REPORT_COLUMNS = ("customer_unique_id", "total_gasto", "categoria_mais_comprada")


def customers_in_state(mart: DataFrame, state: str = "SP") -> DataFrame:
    """Mart rows whose state equals ``state`` exactly (case-sensitive, untrimmed)."""
    return mart.where(F.col("estado_cliente") == F.lit(state))


def top_spenders(mart: DataFrame, state: str = "SP", k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders of ``state``, by spend descending then person ascending.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and only those
    rows reach the final merge.
    """
    return (
        customers_in_state(mart, state)
        .orderBy(F.col("total_gasto").desc(), F.col("customer_unique_id").asc())
        .limit(k)
        .select(*REPORT_COLUMNS)
    )


def top_spenders_each_state(mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` biggest spenders of every non-null state, with their 1-based rank.

    The ``rank <= k`` filter becomes a ``WindowGroupLimit`` before the shuffle, so a state
    holding most of the rows sends at most ``k`` rows per task.
    """
    window = Window.partitionBy("estado_cliente").orderBy(
        F.col("total_gasto").desc(), F.col("customer_unique_id").asc()
    )
    return (
        mart.where(F.col("estado_cliente").isNotNull())
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("estado_cliente", F.col("rank").cast("int"), *REPORT_COLUMNS)
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.

CUSTOMERS_IN_STATE_SQL = f"{MART_CTES_SQL}\nSELECT * FROM mart WHERE estado_cliente = 'SP'"

TOP_SPENDERS_SP_SQL = f"""{MART_CTES_SQL}
SELECT customer_unique_id, total_gasto, categoria_mais_comprada FROM mart
WHERE estado_cliente = 'SP'
ORDER BY total_gasto DESC, customer_unique_id ASC LIMIT 10"""

TOP_SPENDERS_EACH_STATE_SQL = f"""{MART_CTES_SQL}
SELECT estado_cliente, CAST(rank AS INTEGER) AS rank, customer_unique_id, total_gasto,
       categoria_mais_comprada
FROM (SELECT *, row_number() OVER (PARTITION BY estado_cliente
                                   ORDER BY total_gasto DESC, customer_unique_id ASC) AS rank
      FROM mart WHERE estado_cliente IS NOT NULL) r
WHERE rank <= 10"""
