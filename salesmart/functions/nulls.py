"""Missing-value tokens of raw CSV exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The values a CSV reader treats as missing by default (the pandas default list).
# Matching is exact: case-sensitive and untrimmed, so 'none', 'Na' or ' NA' stay text.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_token(c: Column) -> Column:
    """True when the text equals one of ``MISSING_TOKENS`` exactly; NULL stays NULL."""
    return c.isin(*MISSING_TOKENS)


def null_tokens(c: Column) -> Column:
    """The text, or NULL when it is a missing-value token.

    ``DataFrameReader.csv(nullValue=...)`` accepts a single token only, so the whole list
    is applied as one ``CASE`` expression that stays inside whole-stage codegen.
    """
    return F.when(~is_missing_token(c), c)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# ``MISSING_TOKENS`` as an SQL list, for expressions written as SQL text.
MISSING_TOKENS_SQL_LIST = "(" + ", ".join(_sql_text(t) for t in MISSING_TOKENS) + ")"


def quote_name(name: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def null_tokens_sql(expression: str) -> str:
    """:func:`null_tokens` as SQL text over the SQL ``expression``.

    Building a projection from SQL text costs one round trip to the JVM per table, where
    composing ``Column`` objects costs one per literal; for wide tables that is the
    difference between milliseconds and seconds of planning.
    """
    return f"CASE WHEN {expression} IN {MISSING_TOKENS_SQL_LIST} THEN NULL ELSE {expression} END"


def nan_to_null(c: Column) -> Column:
    """NULL for a floating-point NaN, so that a double column holds SQL NULL only."""
    return F.nanvl(c, F.lit(None).cast("double"))
