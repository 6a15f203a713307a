"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``root``.

    ``links`` has two columns of one orderable type, ``a`` and ``b``. Each round hangs all
    larger neighbours of a node on its smallest one (large star), then all smaller
    neighbours (small star), until every component is a star around its smallest node. A
    round is two joins on the node; nothing is gathered per component, so a component may
    hold any share of the nodes. Nodes without a link to another node aren't returned.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    def measure(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    current = scratch.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links-0",
    )
    seen, step = measure(current), 0
    while seen[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = smallest(both).select("a", F.least("a", "least").alias("least"))
        large = both.join(hubs, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        hubs = smallest(large)
        small = large.join(hubs, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = small.unionByName(hubs.select("a", F.col("least").alias("b"))).distinct()
        step += 1
        current = scratch.save(stars, f"links-{step}")
        scratch.drop(f"links-{step - 1}")
        before, seen = seen, measure(current)
        if seen == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
