"""Intermediate tables of one run, kept in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import shared_dir

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new folder for the intermediate tables of one run.

    ``save`` writes a DataFrame and reads it back, which cuts its lineage: a lost executor
    costs a re-read, not a re-computation. The shuffle files that went into a table are removed
    as soon as it is written. ``drop`` removes a table that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
        self._saved: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        return self.save_in_turns([df], name)

    def save_in_turns(self, parts: Iterable[DataFrame], name: str) -> DataFrame:
        """One table of several DataFrames with equal columns, written one after the other, so that
        only one of them has shuffle files at a time."""
        before = self.spark.conf.get(_REMOVE_SHUFFLES)
        self.spark.conf.set(_REMOVE_SHUFFLES, "true")
        try:
            for i, part in enumerate(parts):
                part.write.mode("append" if i else "error").parquet(self.path(name))
        finally:
            self.spark.conf.set(_REMOVE_SHUFFLES, before)
        self._saved.add(name)
        return self.spark.read.schema(part.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._saved:
                self._saved.remove(name)
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def unused(name: str, df: DataFrame) -> str:
    """A name like ``name`` that no column of ``df`` has, whatever its letter case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def range_bucket(df: DataFrame, key: str, buckets: int) -> Column:
    """The number of the range that a whole-number key falls in, 0 to ``buckets`` - 1, ascending.

    The splitters are approximate quantiles of ``key``: a list of ``buckets`` - 1 values,
    the only thing that reaches the driver. A row is compared with about log2(``buckets``) of
    them. Nulls go to bucket 0.
    """
    share = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(key, share, 10_000)).first()[0] if share else None
    splitters = sorted(set(found or []))

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"IF(`{key}` > {splitters[middle]}L, {search(middle + 1, high)}, {search(low, middle)})"

    return F.expr(search(0, len(splitters)))
