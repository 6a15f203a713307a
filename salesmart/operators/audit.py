"""Audits of the curated data: unattributed orders, spend reconciliation, orphan keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lines import LINE_AMOUNT
from salesmart.operators.mart import MART_CTES_SQL
from salesmart.operators.specs import BRONZE_CUSTOMERS_SQL, SILVER_CTES_SQL

# The eight relationships of the entity model: (child table, column, parent table, column).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_order_items", "seller_id", "shop_sellers", "seller_id"),
    ("shop_products", "product_category_name", "shop_category_translation", "product_category_name"),
    ("shop_payments", "order_id", "shop_orders", "order_id"),
    ("shop_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_sellers", "seller_zip_code_prefix", "shop_geolocation", "geolocation_zip_code_prefix"),
)


def unattributed_orders(
    orders: DataFrame, silver_customers: DataFrame, bronze_customers: DataFrame
) -> DataFrame:
    """Silver orders that count for no person, with the first reason that applies:
    ``no_account``, ``null_person``, ``account_not_kept`` or ``unknown_account``."""
    silver_accounts = silver_customers.groupBy("customer_id").agg(
        F.max(F.col("customer_unique_id").isNotNull()).alias("_has_person")
    )
    bronze_accounts = (
        bronze_customers.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_in_bronze", F.lit(True))
    )
    # Orders without an account need no lookup, and would all meet in one partition.
    without = orders.where(F.col("customer_id").isNull()).select(
        "order_id", "customer_id", F.lit("no_account").alias("reason")
    )
    matched = (
        orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
        .join(silver_accounts, "customer_id", "left")
        .join(bronze_accounts, "customer_id", "left")
    )
    reason = (
        F.when(F.col("_has_person").isNotNull(), F.lit("null_person"))
        .when(F.col("_in_bronze").isNotNull(), F.lit("account_not_kept"))
        .otherwise(F.lit("unknown_account"))
    )
    return matched.where(~F.coalesce(F.col("_has_person"), F.lit(False))).select(
        "order_id", "customer_id", reason.alias("reason")
    ).unionByName(without)


def spend_reconciliation(mart: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: mart spend against attributed, unattributed and all order-line spend.

    Sums are exact decimals; the mart's double totals come from two-place decimals and are
    read back as such.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    mart_spend = mart.agg(
        F.coalesce(F.sum(F.col("total_gasto").cast("decimal(38,2)")), zero).alias("mart_spend")
    )
    with_person = F.col("customer_unique_id").isNotNull()
    line_spend = lines.agg(
        F.coalesce(F.sum(F.when(with_person, F.col(LINE_AMOUNT))), zero).alias("attributed_spend"),
        F.coalesce(F.sum(F.when(~with_person, F.col(LINE_AMOUNT))), zero).alias("unattributed_spend"),
        F.coalesce(F.sum(LINE_AMOUNT), zero).alias("all_spend"),
    )
    return mart_spend.crossJoin(line_spend).select(
        *[
            F.col(c).cast("double").alias(c)
            for c in ("mart_spend", "attributed_spend", "unattributed_spend", "all_spend")
        ]
    )


def relationship_name(child: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"{child.removeprefix('shop_')}.{column}->{parent.removeprefix('shop_')}.{parent_column}"
    )


def relationship_orphans(
    silver: Mapping[str, DataFrame],
    relationships: Sequence[tuple[str, str, str, str]] = RELATIONSHIPS,
) -> DataFrame:
    """Per relationship: child rows, NULL references and references to no parent row.

    Each child table is read once: it is joined to the distinct keys of all its parents, and
    one aggregate counts for all its relationships.
    """
    children: dict[str, list[tuple[str, str, str, str]]] = {}
    for relationship in relationships:
        children.setdefault(relationship[0], []).append(relationship)
    frames = []
    for child, own in children.items():
        rows = silver[child].select(*dict.fromkeys(column for _, column, _, _ in own))
        counts = [F.count(F.lit(1)).alias("child_rows")]
        for i, (_, column, parent, parent_column) in enumerate(own):
            keys = silver[parent].select(F.col(parent_column).alias(f"_key{i}")).where(f"_key{i} IS NOT NULL").distinct()
            rows = rows.join(keys, F.col(column) == F.col(f"_key{i}"), "left")
            missing = F.col(column).isNotNull() & F.col(f"_key{i}").isNull()
            counts += [F.count_if(F.col(column).isNull()).alias(f"_null{i}"), F.count_if(missing).alias(f"_orphan{i}")]
        figures = [
            F.struct(
                F.lit(relationship_name(*relationship)).alias("relationship"),
                F.col("child_rows"),
                F.col(f"_null{i}").alias("null_keys"),
                F.col(f"_orphan{i}").alias("orphan_rows"),
            )
            for i, relationship in enumerate(own)
        ]
        frames.append(rows.agg(*counts).select(F.inline(F.array(*figures))))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.


UNATTRIBUTED_ORDERS_SQL = f"""{SILVER_CTES_SQL},
bronze_customers AS ({BRONZE_CUSTOMERS_SQL}),
accounts AS (SELECT customer_id, bool_or(customer_unique_id IS NOT NULL) AS has_person
             FROM silver_customers GROUP BY customer_id)
SELECT o.order_id, o.customer_id,
       CASE WHEN o.customer_id IS NULL THEN 'no_account'
            WHEN a.customer_id IS NOT NULL THEN 'null_person'
            WHEN EXISTS (SELECT 1 FROM bronze_customers b WHERE b.customer_id = o.customer_id)
                 THEN 'account_not_kept'
            ELSE 'unknown_account' END AS reason
FROM silver_orders o LEFT JOIN accounts a ON o.customer_id = a.customer_id
WHERE coalesce(a.has_person, false) = false"""

SPEND_RECONCILIATION_SQL = f"""{MART_CTES_SQL}
SELECT CAST(coalesce((SELECT sum(CAST(total_gasto AS DECIMAL(38,2))) FROM mart), 0) AS DOUBLE) AS mart_spend,
       CAST(coalesce((SELECT sum(line_amount) FROM order_lines WHERE customer_unique_id IS NOT NULL), 0) AS DOUBLE)
           AS attributed_spend,
       CAST(coalesce((SELECT sum(line_amount) FROM order_lines WHERE customer_unique_id IS NULL), 0) AS DOUBLE)
           AS unattributed_spend,
       CAST(coalesce((SELECT sum(line_amount) FROM order_lines), 0) AS DOUBLE) AS all_spend"""

RELATIONSHIP_ORPHANS_SQL = f"{SILVER_CTES_SQL}\n" + " UNION ALL ".join(
    f"SELECT '{relationship_name(c, col, p, pcol)}' AS relationship, "
    f"CAST((SELECT count(*) FROM silver_{c.removeprefix('shop_')}) AS BIGINT) AS child_rows, "
    f"CAST((SELECT count(*) FROM silver_{c.removeprefix('shop_')} WHERE {col} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST((SELECT count(*) FROM silver_{c.removeprefix('shop_')} x WHERE x.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM silver_{p.removeprefix('shop_')} y WHERE y.{pcol} = x.{col})) AS BIGINT) AS orphan_rows"
    for c, col, p, pcol in RELATIONSHIPS
)
