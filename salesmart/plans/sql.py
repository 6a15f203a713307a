"""The business question as SQL over the written gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.mart import MART_TABLE
from salesmart.plans.gold import GOLD
from salesmart.sources.warehouse import Warehouse

# Top spenders of a state; the state and k are bound parameters, never spliced text.
TOP_SPENDERS_QUERY = f"""
SELECT customer_unique_id, total_gasto, categoria_mais_comprada
FROM {GOLD}.{MART_TABLE}
WHERE estado_cliente = :state
ORDER BY total_gasto DESC, customer_unique_id ASC
LIMIT :k
"""


def sql_top_spenders(
    spark: SparkSession, warehouse: Warehouse, state: str = "SP", k: int = 10
) -> DataFrame:
    """Run :data:`TOP_SPENDERS_QUERY` over the current gold table."""
    warehouse.register(GOLD, MART_TABLE)
    return spark.sql(TOP_SPENDERS_QUERY, args={"state": state, "k": int(k)})
