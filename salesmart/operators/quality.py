"""Data-quality operators: profiles, NULL and duplicate counts, key checks, rule checks.

Each returns a DataFrame computed by Spark. Per-table figures are single aggregates whose
results are one row, turned into one row per column with ``inline``; reports over several
tables are unions, so a whole layer is profiled in one job.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmart.functions.nulls import MISSING_TOKENS_SQL_LIST, quote_name
from salesmart.operators.mart import MART_CTES_SQL, MART_SCHEMA
from salesmart.operators.specs import (
    BRONZE_SQL,
    EXPORT_COLUMNS,
    MISSING_TOKENS_SQL,
    SILVER_CTES_SQL,
    SILVER_TYPES,
    SPECS,
)

log = logging.getLogger(__name__)

# Copies generated per task when listing surplus duplicates; a group with more copies is
# spread over several tasks.
COPIES_PER_TASK = 1 << 20


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _data_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def surplus_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row, ``surplus_rows``: rows minus distinct rows over ``columns`` (NULLs equal).

    Copies collapse in the map-side partial aggregate, so a row repeated very often costs
    one row per task in the shuffle.
    """
    counts = df.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))


def table_profile(tables: Mapping[str, DataFrame], exclude: Sequence[str] = ("line_no",)) -> DataFrame:
    """Per table and column: 1-based position, name, Spark type name and row count."""
    frames = []
    for name, df in tables.items():
        fields = [f for f in df.schema.fields if f.name not in exclude]
        meta = F.array(
            *[
                F.struct(
                    F.lit(i).cast("int").alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                )
                for i, f in enumerate(fields, start=1)
            ]
        )
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.inline(meta), "row_count"
            )
        )
    return _union(frames).select("table_name", "position", "column_name", "data_type", "row_count")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_figures(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, data_type, row_count, null_count.

    Written as SQL text so that a wide table costs one planning round trip.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggregates = ["count(1) AS row_count"] + [
        f"count_if({quote_name(c)} IS NULL) AS _null_{i}" for i, c in enumerate(columns)
    ]
    per_column = ", ".join(
        f"named_struct('column_name', {_sql_text(c)}, 'data_type', {_sql_text(types[c])}, "
        f"'null_count', CAST(_null_{i} AS BIGINT))"
        for i, c in enumerate(columns)
    )
    return df.selectExpr(*aggregates).selectExpr(
        f"{_sql_text(name)} AS table_name", "row_count", f"inline(array({per_column}))"
    )


def null_counts(tables: Mapping[str, DataFrame], layer: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Per table and column: the number of NULLs (empty text is not NULL)."""
    frames = [
        _column_figures(df, name, _data_columns(df, exclude)).select(
            F.lit(layer).alias("layer"), "table_name", "column_name", "null_count"
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def duplicate_row_count(tables: Mapping[str, DataFrame], layer: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Per table: surplus full-row duplicates (a row present three times adds 2)."""
    frames = [
        surplus_rows(df, _data_columns(df, exclude)).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "surplus_rows"
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def layer_report(tables: Mapping[str, DataFrame], exclude: Sequence[str] = ()) -> DataFrame:
    """Per table and column: type, row count, NULL count and the table's surplus rows.

    One aggregation per table: rows are grouped on all their columns (copies collapse in
    the map-side partial aggregate), and row count, surplus rows and every column's NULL
    count are read off the groups, so the table is scanned once.
    """
    frames = []
    for name, df in tables.items():
        columns = _data_columns(df, exclude)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        groups = df.groupBy(*[_q(c) for c in columns]).agg(F.count(F.lit(1)).alias("_n"))
        figures = groups.selectExpr(
            "coalesce(sum(_n), 0) AS row_count",
            "coalesce(sum(_n - 1), 0) AS surplus_rows",
            *[
                f"coalesce(sum(CASE WHEN {quote_name(c)} IS NULL THEN _n END), 0) AS _null_{i}"
                for i, c in enumerate(columns)
            ],
        )
        per_column = ", ".join(
            f"named_struct('column_name', {_sql_text(c)}, 'data_type', {_sql_text(types[c])}, "
            f"'null_count', CAST(_null_{i} AS BIGINT))"
            for i, c in enumerate(columns)
        )
        frames.append(
            figures.selectExpr(
                f"{_sql_text(name)} AS table_name",
                "CAST(row_count AS BIGINT) AS row_count",
                "CAST(surplus_rows AS BIGINT) AS surplus_rows",
                f"inline(array({per_column}))",
            ).select(
                "table_name", "column_name", "data_type", "row_count", "null_count", "surplus_rows"
            )
        )
    return _union(frames)


def duplicate_row_listing(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """The surplus copies: for each distinct row present c times, c - 1 equal rows.

    Groups are counted with a partial aggregate; the copies are then generated in chunks
    of at most :data:`COPIES_PER_TASK`, spread over tasks, so no single task has to emit a
    very large group.
    """
    columns = _data_columns(df, exclude)
    counts = (
        df.groupBy(*[_q(c) for c in columns])
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .withColumn("_surplus", F.col("_n") - 1)
    )
    chunks = counts.select(
        *[_q(c) for c in columns],
        "_surplus",
        F.explode(
            F.sequence(F.lit(0), F.floor((F.col("_surplus") - 1) / COPIES_PER_TASK).cast("long"))
        ).alias("_chunk"),
    ).repartition("_chunk", *[_q(c) for c in columns])
    size = F.least(
        F.lit(COPIES_PER_TASK).cast("long"), F.col("_surplus") - F.col("_chunk") * COPIES_PER_TASK
    )
    return chunks.select(
        *[_q(c) for c in columns], F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy")
    ).select(*[_q(c) for c in columns])


def missing_columns(
    spark: SparkSession, required: Mapping[str, Sequence[str]], actual: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Required columns absent from their table; extra columns are allowed. Reads no data."""
    rows = [
        (table, column)
        for table, columns in required.items()
        for column in columns
        if column not in set(actual.get(table, ()))
    ]
    schema = StructType([StructField("table_name", StringType()), StructField("column_name", StringType())])
    return spark.createDataFrame(rows, schema)


def key_check(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table: row count, rows with a NULL key part, and surplus repeated keys."""
    frames = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(*[_q(k) for k in key]).agg(F.count(F.lit(1)).alias("_n"))
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | _q(k).isNull()
        frames.append(
            counts.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                "row_count",
                "null_keys",
                "surplus_keys",
            )
        )
    return _union(frames)


def repeated_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every row whose key occurs in two or more rows (NULL as a value); all copies.

    The repeated keys are found with a partial aggregate and matched back with a null-safe
    semi join, which adaptive execution can split when one key is very frequent.
    """
    repeated = (
        df.groupBy(*[_q(k) for k in key])
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[_q(k).alias(f"_key_{i}") for i, k in enumerate(key)])
    )
    condition = None
    for i, k in enumerate(key):
        part = df[f"`{k}`"].eqNullSafe(repeated[f"_key_{i}"])
        condition = part if condition is None else condition & part
    return df.join(repeated, condition, "left_semi")


def key_frequencies(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null key seen more than once, most frequent first, then by key."""
    return (
        df.where(_q(key).isNotNull())
        .groupBy(_q(key))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .orderBy(F.col("n").desc(), _q(key).asc())
    )


def rule_violations(mart: DataFrame) -> DataFrame:
    """Two rows: first purchase after last, and negative recency. NULL operands do not count."""
    counts = mart.agg(
        F.count_if(F.col("data_primeira_compra") > F.col("data_ultima_compra")).alias("first_after_last"),
        F.count_if(F.col("dias_desde_ultima_compra") < 0).alias("negative_recency"),
    )
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit("first_after_last").alias("rule"), F.col("first_after_last").cast("long").alias("violations")),
                F.struct(F.lit("negative_recency").alias("rule"), F.col("negative_recency").cast("long").alias("violations")),
            )
        )
    )


class QualityGateError(Exception):
    """A gated table breaks an error rule."""


GATE_SCHEMA = StructType(
    [
        StructField("rule", StringType()),
        StructField("severity", StringType()),
        StructField("violations", LongType()),
    ]
)


def quality_gate(
    spark: SparkSession, mart: DataFrame, required: Sequence[str], key: str = "customer_unique_id"
) -> DataFrame:
    """Report five rules over a mart table, then fail if an error rule has violations.

    Rules: missing required columns, NULL keys, surplus repeated keys, first purchase after
    last (errors) and negative recency (a warning, never failing). Rules whose columns are
    absent count 0. The five-row report is computed once by Spark and returned.
    """
    present = set(mart.columns)
    missing = sum(1 for c in required if c not in present)
    zero = F.lit(0).cast("long")
    if key in present:
        keyed = mart.groupBy(_q(key)).agg(F.count(F.lit(1)).alias("_n"))
        null_key = F.coalesce(F.sum(F.when(_q(key).isNull(), F.col("_n"))), zero)
        dup_key = F.coalesce(F.sum(F.col("_n") - 1), zero)
        key_figures = keyed.agg(null_key.alias("null_key"), dup_key.alias("duplicate_key"))
    else:
        key_figures = mart.agg(zero.alias("null_key"), zero.alias("duplicate_key"))
    dates = {"data_primeira_compra", "data_ultima_compra"} <= present
    order_rule = (
        F.count_if(F.col("data_primeira_compra") > F.col("data_ultima_compra")) if dates else zero
    )
    recency_rule = (
        F.count_if(F.col("dias_desde_ultima_compra") < 0)
        if "dias_desde_ultima_compra" in present
        else zero
    )
    rule_figures = mart.agg(
        order_rule.cast("long").alias("first_after_last"),
        recency_rule.cast("long").alias("negative_recency"),
    )
    figures = key_figures.crossJoin(rule_figures).first()
    rows = [
        ("missing_columns", "error", int(missing)),
        ("null_key", "error", int(figures["null_key"])),
        ("duplicate_key", "error", int(figures["duplicate_key"])),
        ("first_after_last", "error", int(figures["first_after_last"])),
        ("negative_recency", "warning", int(figures["negative_recency"])),
    ]
    for rule, severity, violations in rows:
        log.info("quality gate %s (%s): %d", rule, severity, violations)
    failed = [r for r in rows if r[1] == "error" and r[2] > 0]
    if failed:
        raise QualityGateError(
            "quality gate failed: " + ", ".join(f"{r[0]}={r[2]}" for r in failed)
        )
    return spark.createDataFrame(rows, GATE_SCHEMA)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ("line_no",)) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a per-task top-n, then a merge)."""
    return df.orderBy(*[_q(c).asc() for c in order_by]).limit(n)


def null_token_census(tables: Mapping[str, DataFrame], exclude: Sequence[str] = ("line_no",)) -> DataFrame:
    """Per raw table, column and missing-value token: how many values equal it exactly.

    One pass per table: ``stack`` turns each row into (column, value) pairs inside the scan's
    code-generated stage, only values equal to a token survive, and the partial aggregate on
    (column, token) - a few hundred keys at most - leaves one row per key per task.
    """
    frames = []
    for name, df in tables.items():
        columns = _data_columns(df, exclude)
        pairs = ", ".join(f"{_sql_text(c)}, CAST({quote_name(c)} AS STRING)" for c in columns)
        long = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, token)")
        frames.append(
            long.where(f"token IN {MISSING_TOKENS_SQL_LIST}")
            .groupBy("column_name", "token")
            .agg(F.count(F.lit(1)).alias("n"))
            .selectExpr(f"{_sql_text(name)} AS table_name", "column_name", "token", "n")
        )
    return _union(frames)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw exports.


_MART_TYPES = {f.name: f.dataType.simpleString() for f in MART_SCHEMA.fields}


def _role(name: str) -> str:
    return name.removeprefix("shop_")


def _bronze_ctes() -> str:
    return ", ".join(f"bronze_{_role(n)} AS ({sql})" for n, sql in BRONZE_SQL.items())


ALL_LAYER_CTES_SQL = f"{MART_CTES_SQL}, {_bronze_ctes()}"


def _surplus(relation: str, columns) -> str:
    cols = ", ".join(columns)
    return f"(SELECT count(*) FROM {relation}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {relation}) d)"


def _column_report(table: str, relation: str, columns, types) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{types.get(c, 'string')}' AS data_type, "
        f"CAST((SELECT count(*) FROM {relation}) AS BIGINT) AS row_count, "
        f"CAST((SELECT count(*) FROM {relation} WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"CAST({_surplus(relation, columns)} AS BIGINT) AS surplus_rows"
        for c in columns
    )


TABLE_PROFILE_SQL = f"WITH {_bronze_ctes()}\n" + " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST({i} AS INTEGER) AS position, '{c}' AS column_name, "
    f"'string' AS data_type, CAST((SELECT count(*) FROM bronze_{_role(n)}) AS BIGINT) AS row_count"
    for n, cols in EXPORT_COLUMNS.items()
    for i, c in enumerate(cols, start=1)
)

NULL_COUNTS_SQL = f"{MART_CTES_SQL}\n" + " UNION ALL ".join(
    [
        f"SELECT 'silver' AS layer, '{n}' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM silver_{_role(n)}"
        for n, cols in EXPORT_COLUMNS.items()
        for c in cols
    ]
    + [
        f"SELECT 'gold' AS layer, 'dm_vendas_clientes' AS table_name, '{c}' AS column_name, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM mart"
        for c in MART_SCHEMA.fieldNames()
    ]
)

DUPLICATE_ROW_COUNT_SQL = f"{ALL_LAYER_CTES_SQL}\n" + " UNION ALL ".join(
    [
        f"SELECT 'bronze' AS layer, '{n}' AS table_name, "
        f"CAST({_surplus('bronze_' + _role(n), cols)} AS BIGINT) AS surplus_rows"
        for n, cols in EXPORT_COLUMNS.items()
    ]
    + [
        f"SELECT 'silver' AS layer, '{n}' AS table_name, "
        f"CAST({_surplus('silver_' + _role(n), cols)} AS BIGINT) AS surplus_rows"
        for n, cols in EXPORT_COLUMNS.items()
    ]
    + [
        "SELECT 'gold' AS layer, 'dm_vendas_clientes' AS table_name, "
        f"CAST({_surplus('mart', MART_SCHEMA.fieldNames())} AS BIGINT) AS surplus_rows"
    ]
)

_GEO = ", ".join(EXPORT_COLUMNS["shop_geolocation"])
DUPLICATE_ROW_LISTING_SQL = f"""WITH bronze_geolocation AS ({BRONZE_SQL['shop_geolocation']}),
groups AS (SELECT {_GEO}, count(*) AS n FROM bronze_geolocation GROUP BY ALL HAVING count(*) > 1)
SELECT {_GEO} FROM (SELECT {_GEO}, UNNEST(range(n - 1)) AS copy FROM groups) g"""

_REQUIRED_VALUES = ", ".join(
    f"('{n}', '{c}')" for n, spec in SPECS.items() for c in spec.required
)
MISSING_COLUMNS_SQL = f"""
SELECT r.table_name, r.column_name
FROM (VALUES {_REQUIRED_VALUES}) AS r(table_name, column_name)
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                  WHERE c.table_name = r.table_name AND c.column_name = r.column_name)"""


def _key_row(table: str, relation: str, key) -> str:
    keys = ", ".join(key)
    nulls = " OR ".join(f"{k} IS NULL" for k in key)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, "
        f"CAST((SELECT count(*) FROM {relation}) AS BIGINT) AS row_count, "
        f"CAST((SELECT count(*) FROM {relation} WHERE {nulls}) AS BIGINT) AS null_keys, "
        f"CAST((SELECT count(*) FROM {relation}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {relation}) d) AS BIGINT) AS surplus_keys"
    )


KEY_CHECK_SQL = f"{ALL_LAYER_CTES_SQL}\n" + " UNION ALL ".join(
    [_key_row(n, f"bronze_{_role(n)}", spec.key) for n, spec in SPECS.items()]
    + [_key_row("dm_vendas_clientes", "mart", ("customer_unique_id",))]
)

REPEATED_KEY_ROWS_SQL = f"""WITH bronze_orders AS ({BRONZE_SQL['shop_orders']})
SELECT * FROM bronze_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1"""

KEY_FREQUENCIES_SQL = f"""WITH bronze_orders AS ({BRONZE_SQL['shop_orders']})
SELECT order_id, count(*) AS n FROM bronze_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1 ORDER BY n DESC, order_id ASC"""

MART_RULE_VIOLATIONS_SQL = f"""{MART_CTES_SQL}
SELECT 'first_after_last' AS rule,
       CAST(count(*) FILTER (WHERE data_primeira_compra > data_ultima_compra) AS BIGINT) AS violations
FROM mart
UNION ALL
SELECT 'negative_recency' AS rule,
       CAST(count(*) FILTER (WHERE dias_desde_ultima_compra < 0) AS BIGINT) AS violations
FROM mart"""

MART_QUALITY_GATE_SQL = f"""{MART_CTES_SQL}
SELECT 'missing_columns' AS rule, 'error' AS severity, CAST(0 AS BIGINT) AS violations
UNION ALL SELECT 'null_key', 'error',
       CAST((SELECT count(*) FROM mart WHERE customer_unique_id IS NULL) AS BIGINT)
UNION ALL SELECT 'duplicate_key', 'error',
       CAST((SELECT count(*) FROM mart) - (SELECT count(DISTINCT customer_unique_id) FROM mart)
            - (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM mart WHERE customer_unique_id IS NULL)
            AS BIGINT)
UNION ALL SELECT 'first_after_last', 'error',
       CAST((SELECT count(*) FROM mart WHERE data_primeira_compra > data_ultima_compra) AS BIGINT)
UNION ALL SELECT 'negative_recency', 'warning',
       CAST((SELECT count(*) FROM mart WHERE dias_desde_ultima_compra < 0) AS BIGINT)"""

BRONZE_LAYER_REPORT_SQL = f"WITH {_bronze_ctes()}\n" + " UNION ALL ".join(
    _column_report(n, f"bronze_{_role(n)}", cols, {}) for n, cols in EXPORT_COLUMNS.items()
)

SILVER_LAYER_REPORT_SQL = f"{SILVER_CTES_SQL}\n" + " UNION ALL ".join(
    _column_report(n, f"silver_{_role(n)}", cols, SILVER_TYPES) for n, cols in EXPORT_COLUMNS.items()
)

GOLD_LAYER_REPORT_SQL = f"{MART_CTES_SQL}\n" + _column_report(
    "dm_vendas_clientes", "mart", MART_SCHEMA.fieldNames(), _MART_TYPES
)

TABLE_PREVIEW_SQL = f"""WITH bronze_orders AS ({BRONZE_SQL['shop_orders']})
SELECT * FROM bronze_orders ORDER BY line_no LIMIT 10"""

NULL_TOKEN_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, column_name, value AS token, CAST(count(*) AS BIGINT) AS n "
    f"FROM (UNPIVOT (SELECT {', '.join(cols)} FROM {n}) ON {', '.join(cols)} "
    f"INTO NAME column_name VALUE value) u WHERE value IN {MISSING_TOKENS_SQL} "
    f"GROUP BY column_name, value"
    for n, cols in EXPORT_COLUMNS.items()
)
