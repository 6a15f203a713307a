"""Raw exports: the nine marketplace tables as landed from the source system.

An export is either a Parquet table ``<dir>/<name>.parquet`` or a CSV file or folder
(``salesmart.sources.csv``). Every source column is text. ``line_no`` carries the record's
position in its export; "the first row" of anything is the one with the smallest
``line_no``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.nulls import null_tokens_sql, quote_name

ORDER_COLUMN = "line_no"

# The nine exports, in landing order.
EXPORT_NAMES: tuple[str, ...] = (
    "shop_customers",
    "shop_geolocation",
    "shop_order_items",
    "shop_payments",
    "shop_reviews",
    "shop_orders",
    "shop_products",
    "shop_sellers",
    "shop_category_translation",
)


class ExportError(Exception):
    """An export that cannot be landed: missing, or without columns."""


def export_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet export as it is. Fails on a missing export or one without columns."""
    path = export_path(source_dir, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise ExportError(f"export {name} is missing: {path}") from exc
        raise
    if not [c for c in df.columns if c != ORDER_COLUMN]:
        raise ExportError(f"export {name} has no columns")
    return df


def to_bronze(raw: DataFrame, order_column: str = ORDER_COLUMN) -> DataFrame:
    """The bronze form of an export: every column but the order column as text, with each
    value that is exactly a missing-value token made NULL. Nothing is trimmed or typed,
    no row is dropped, and column order is kept."""
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    exprs = []
    for c in raw.columns:
        name = quote_name(c)
        if c == order_column:
            exprs.append(f"CAST({name} AS BIGINT) AS {name}")
        else:
            text = name if types[c] == "string" else f"CAST({name} AS STRING)"
            exprs.append(f"{null_tokens_sql(text)} AS {name}")
    return raw.selectExpr(*exprs)


def read_bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """:func:`read_export` followed by :func:`to_bronze`, without writing anything."""
    return to_bronze(read_export(spark, source_dir, name))


class LazyTables(Mapping[str, DataFrame]):
    """Tables built on first access, so a job only reads the exports it uses."""

    def __init__(self, names: Sequence[str], build: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._built:
            self._built[name] = self._build(name)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_bronze_all(spark: SparkSession, source_dir: str) -> LazyTables:
    """Bronze forms of all nine exports, keyed by export name, each read on first use."""
    return LazyTables(EXPORT_NAMES, lambda name: read_bronze(spark, source_dir, name))
