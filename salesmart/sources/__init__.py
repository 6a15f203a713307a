"""Sources and sinks: raw exports (Parquet or CSV), the layered warehouse, JDBC tables."""
from salesmart.sources.exports import (
    EXPORT_NAMES,
    ORDER_COLUMN,
    ExportError,
    read_bronze,
    read_bronze_all,
    read_export,
    to_bronze,
)
from salesmart.sources.warehouse import Warehouse, WrittenTable

__all__ = [
    "EXPORT_NAMES",
    "ORDER_COLUMN",
    "ExportError",
    "Warehouse",
    "WrittenTable",
    "read_bronze",
    "read_bronze_all",
    "read_export",
    "to_bronze",
]
