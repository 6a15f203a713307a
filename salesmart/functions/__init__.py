"""Column expressions used by the curation and mart steps. All are built-in Spark functions."""

from salesmart.functions.money import MONEY_TYPE, line_total, parse_money
from salesmart.functions.nulls import MISSING_TOKENS, is_missing_token, nan_to_null, null_tokens
from salesmart.functions.text import normalize_category, sanitize_zip, strip_outer_space
from salesmart.functions.timestamps import (
    is_timestamp_name,
    parse_timestamp_lenient,
    parse_timestamp_strict,
    timestamp_type_map,
    whole_days,
)

__all__ = [
    "MISSING_TOKENS",
    "MONEY_TYPE",
    "is_missing_token",
    "is_timestamp_name",
    "line_total",
    "nan_to_null",
    "normalize_category",
    "null_tokens",
    "parse_money",
    "parse_timestamp_lenient",
    "parse_timestamp_strict",
    "sanitize_zip",
    "strip_outer_space",
    "timestamp_type_map",
    "whole_days",
]
