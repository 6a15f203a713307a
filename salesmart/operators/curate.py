"""Curation of a bronze table into silver: caller transform, first row per key, typing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from salesmart.operators.dedup import first_per_key, rare_repeats_first_per_key
from salesmart.sources.exports import ORDER_COLUMN

TableFunction = Callable[[DataFrame], DataFrame]
ColumnFunction = Callable[[Column, str], Column]


@dataclass(frozen=True)
class TableSpec:
    """How one export is curated.

    ``key`` is the silver key (first row per key survives). ``derive`` maps a column to
    the expression that cleans or types it in silver; it runs after deduplication, so only
    kept rows are parsed, and a strict parser fails only on a kept row. ``required`` lists
    the columns the downstream jobs rely on.
    """

    name: str
    key: tuple[str, ...]
    derive: Mapping[str, ColumnFunction] = field(default_factory=dict)
    required: tuple[str, ...] = ()

    @property
    def role(self) -> str:
        return self.name.removeprefix("shop_")


def curate(
    bronze: DataFrame,
    spec: TableSpec,
    transform: TableFunction | None = None,
    order_by: tuple[str, ...] = (ORDER_COLUMN,),
) -> DataFrame:
    """Silver form of a bronze table.

    1. ``transform`` (a caller's table function) runs first; it must keep the order
       columns.
    2. The first row per ``spec.key`` by ``order_by`` survives.
    3. ``spec.derive`` cleans or types its columns; the order columns are dropped. Every
       other column passes through unchanged, in order.
    """
    df = transform(bronze) if transform is not None else bronze
    return _typed(first_per_key(df, spec.key, order_by), spec, order_by)


@contextmanager
def curated_for_writing(
    bronze: DataFrame,
    spec: TableSpec,
    transform: TableFunction | None = None,
    order_by: tuple[str, ...] = (ORDER_COLUMN,),
) -> Iterator[DataFrame]:
    """:func:`curate` for a table that is written whole while the context is open: rows whose key
    occurs once aren't shuffled."""
    df = transform(bronze) if transform is not None else bronze
    with rare_repeats_first_per_key(df, spec.key, order_by) as kept:
        yield _typed(kept, spec, order_by)


def _typed(kept: DataFrame, spec: TableSpec, order_by: tuple[str, ...]) -> DataFrame:
    return kept.select(
        *[
            spec.derive[c](kept[f"`{c}`"], c).alias(c) if c in spec.derive else kept[f"`{c}`"]
            for c in kept.columns
            if c not in order_by
        ]
    )
