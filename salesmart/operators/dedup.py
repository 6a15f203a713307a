"""First row per key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__first_rank"
_MARK = "__key_mark"
BROADCAST_ROWS = 2_000_000
"""Up to so many short rows are sent to every executor."""


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] = ("line_no",)
) -> DataFrame:
    """Keep the first row of each key, by ``order_by``; NULL keys form one group.

    ``order_by`` holds column names (ascending, NULLs last) or sort expressions.

    ``dropDuplicates`` does not say which row survives, so the survivor is chosen by an
    explicit order. The ``row_number() == 1`` filter is planned as a ``WindowGroupLimit``
    on both sides of the shuffle: each map task sends at most one row per key, so even a
    key that holds a large share of the rows reaches the reducer as one row per task.
    """
    window = Window.partitionBy(*[F.col(k) for k in key]).orderBy(
        *[F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    )
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


@contextmanager
def sent_if_few(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` calculated once, to be joined with large tables: few rows are sent to every executor,
    so that the large table isn't shuffled. ``df`` must have short rows."""
    kept = df.persist()
    try:
        yield F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept
    finally:
        kept.unpersist()


@contextmanager
def rare_repeats_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column] = ("line_no",)
) -> Iterator[DataFrame]:
    """:func:`first_per_key` for a table to be written whole while the context is open.

    Only short marks of the keys are shuffled to find those that occur more than once; then only
    rows with such marks are. Different keys with one mark do no harm, since their rows are told
    apart by the keys themselves. If very many keys are repeated, all rows are shuffled.
    """
    mark = F.shiftright(F.xxhash64(*[F.col(k) for k in key]), 24)
    repeated = df.select(mark.alias(_MARK)).groupBy(_MARK).count().where("count > 1").select(_MARK).persist()
    try:
        if repeated.count() > BROADCAST_ROWS:
            yield first_per_key(df, key, order_by)
            return
        marked, few = df.withColumn(_MARK, mark), F.broadcast(repeated)
        alone = marked.join(few, _MARK, "left_anti").drop(_MARK)
        yield alone.unionByName(first_per_key(marked.join(few, _MARK, "left_semi").drop(_MARK), key, order_by))
    finally:
        repeated.unpersist()
