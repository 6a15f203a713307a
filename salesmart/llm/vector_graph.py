"""Nearest vectors through a graph that greedy searches walk.

Vectors are dealt to shards of bounded size, and each shard's vectors are linked into a directed
graph: a new vector searches the graph built so far, and of all vectors met on the way it keeps
the near ones that lie in different directions. A neighbour is dropped if one already kept is
nearer to it by a factor, which leaves some long edges for searches to travel along. Every query
walks every shard's graph with a beam, and the best of all shards are its result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch

SHARD_VECTORS = 8_000
"""Distinct vectors that share a graph, about."""
QUERIES_PER_TASK = 20_000
"""Queries that one task leads through one graph, about."""

DEGREE = 24
ROOM = 40
"""Neighbours a vector may collect from later ones before they are pruned to :data:`DEGREE`."""
BUILD_BEAM = 48
SEARCH_BEAM = 100
RELAXATION = 1.2
"""A neighbour goes if a kept one is nearer to it than the vector itself is, by this factor."""
_STEP = 4
_AT_ONCE = 1_000


@dataclass
class Graph:
    """Vectors (rows of 32-bit floats) with up to :data:`ROOM` neighbours each; -1 is none."""

    vectors: np.ndarray
    neighbours: np.ndarray
    start: int

    @classmethod
    def of(cls, vectors: np.ndarray, neighbours: np.ndarray) -> Graph:
        centre = vectors.mean(axis=0, dtype=np.float64)
        return cls(vectors, neighbours, int(np.argmin(((vectors - centre) ** 2).sum(axis=1))))

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Inserts the vectors in random order, each batch at most as large as the graph so far."""
        graph = cls.of(vectors, np.full((len(vectors), ROOM), -1, dtype=np.int32))
        order = np.random.default_rng(13).permutation(len(vectors)).astype(np.int32)
        order = np.concatenate([[graph.start], order[order != graph.start]]).astype(np.int32)
        done = 1
        while done < len(order):
            batch = order[done : done + min(done, _AT_ONCE)]
            met, _ = graph.search(vectors[batch], BUILD_BEAM)
            graph.neighbours[batch] = graph.diverse(batch, met)
            graph._link_back(batch)
            done += len(batch)
        return graph

    def distances(self, points: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Squared distance of each point to its own row of vectors; infinite for -1."""
        apart = self.vectors[to]
        apart -= points[:, None, :]
        found = np.einsum("ijk,ijk->ij", apart, apart)
        found[to < 0] = np.inf
        return found

    def diverse(self, of: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The neighbours that each vector in ``of`` keeps of its row of candidates (-1: none)."""
        near = self.distances(self.vectors[of], candidates)
        near[candidates == of[:, None]] = np.inf
        order = np.argsort(near, axis=1, kind="stable")
        near, candidates = np.take_along_axis(near, order, 1), np.take_along_axis(candidates, order, 1)
        own = self.vectors[candidates]
        square = np.einsum("ijk,ijk->ij", own, own)
        between = square[:, :, None] + square[:, None, :] - 2 * (own @ own.transpose(0, 2, 1))
        open_, rows = np.isfinite(near), np.arange(len(of))
        kept = np.full((len(of), ROOM), -1, dtype=np.int32)
        for place in range(DEGREE):
            first = open_.argmax(axis=1)
            there = open_[rows, first]
            if not there.any():
                break
            kept[there, place] = candidates[rows, first][there]
            open_ &= RELAXATION**2 * between[rows, first] > near
            open_[rows, first] = False
        return kept

    def _link_back(self, batch: np.ndarray) -> None:
        """Adds each new edge's reverse, and prunes the neighbours of vectors that get too many."""
        edges = self.neighbours[batch]
        to, come = edges[edges >= 0], np.repeat(batch, (edges >= 0).sum(axis=1))
        near = ((self.vectors[to] - self.vectors[come]) ** 2).sum(axis=1)
        order = np.lexsort((near, to))
        to, come = to[order], come[order]
        targets, first, count = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, count)
        nearest = place < 2 * DEGREE
        added = np.full((len(targets), 2 * DEGREE), -1, dtype=np.int32)
        added[np.repeat(np.arange(len(targets)), count)[nearest], place[nearest]] = come[nearest]
        degree = (self.neighbours[targets] >= 0).sum(axis=1)
        full = degree + count > ROOM
        for row in np.array_split(np.flatnonzero(full), max(1, full.sum() // _AT_ONCE)):
            both = np.concatenate([self.neighbours[targets[row]], added[row]], axis=1)
            self.neighbours[targets[row]] = self.diverse(targets[row], both)
        simple = ~full[np.repeat(np.arange(len(targets)), count)]
        self.neighbours[to[simple], (np.repeat(degree, count) + place)[simple]] = come[simple]

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors met by each point's greedy search, nearest first, with
        their squared distances. Unused places hold -1."""
        rows = np.arange(len(points))
        nearest = np.full((len(points), beam), -1, dtype=np.int32)
        nearest[:, 0] = self.start
        far = self.distances(points, nearest)
        opened = nearest < 0
        seen = np.zeros((len(points), len(self.vectors) + 1), dtype=bool)  # the last is for -1
        seen[:, [self.start, -1]] = True
        while True:
            active = rows[~opened.all(axis=1)]
            if not len(active):
                return nearest, far
            # The few nearest vectors not visited yet; of an exhausted beam, some visited again.
            chosen = np.argsort(opened[active], axis=1, kind="stable")[:, :_STEP]
            new = self.neighbours[nearest[active[:, None], chosen]].reshape(len(active), -1)
            opened[active[:, None], chosen] = True
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            both = np.concatenate([far[active], self.distances(points[active], new)], axis=1)
            order = np.argsort(both, axis=1, kind="stable")[:, :beam]
            far[active] = np.take_along_axis(both, order, 1)
            nearest[active] = np.take_along_axis(np.concatenate([nearest[active], new], axis=1), order, 1)
            opened[active] = np.take_along_axis(np.concatenate([opened[active], new < 0], axis=1), order, 1)


def _usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    named = rows.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    return named.select(F.col(id_column).alias("vec_id"), vector.alias("vector"))


def _part(key: str | Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _link(shard: pd.DataFrame) -> pd.DataFrame:
    graph = Graph.build(np.stack(shard["vector"]).astype(np.float32))
    return shard.assign(node=np.arange(len(shard), dtype=np.int32), neighbours=list(graph.neighbours))


def _walk(count: int):
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        result = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(shard):
            shard = shard.sort_values("node")
            vectors, points = np.stack(shard["vector"]), np.stack(queries["vector"])
            graph = Graph.of(vectors.astype(np.float32), np.stack(shard["neighbours"]))
            names, copies = np.concatenate(shard["ids"].to_numpy()), shard["ids"].map(len).to_numpy()
            first = np.cumsum(copies) - copies
            for low in range(0, len(points), _AT_ONCE):
                some, ids = points[low : low + _AT_ONCE], queries["query_id"].to_numpy()[low : low + _AT_ONCE]
                met, _ = graph.search(some.astype(np.float32), max(SEARCH_BEAM, 2 * count))
                row, place = np.nonzero(met[:, : 2 * count] >= 0)
                node = met[row, place]
                apart = vectors[node].astype(np.float64) - some[row]
                score = np.sqrt((apart * apart).sum(axis=1))
                # Each vector stands for all ids that have it.
                many = copies[node]
                copy = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                found, row, score = names[np.repeat(first[node], many) + copy], np.repeat(row, many), np.repeat(score, many)
                other = found != ids[row]
                found, row, score = found[other], row[other], score[other]
                order = np.lexsort((found, score, row))
                found, row, score = found[order], row[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < count
                for name, values in zip(result, (ids[row], found, score), strict=True):
                    result[name].append(values[best])
        return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in result.items()})

    return run


def nearest_vectors(rows: DataFrame, queries: DataFrame, count: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``count`` nearest of ``rows`` that the graphs lead each query to: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance. Equal distances go by ``vec_id``.

    Both tables need whole-number ids and arrays of numbers. A query never finds rows with its own
    id; only vectors of its own length are compared with it. Rows that are null, all zero or hold
    a null or non-finite component, or have no id, take no part; repeated rows count once.
    """
    scratch = Scratch(rows.sparkSession, "nearest")
    # Copies of one vector would crowd out everything else, so a graph holds each vector once. A
    # result can't hold more of its ids than this, whichever of them the query has itself.
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    unlike = _usable(rows, id_column, vector_column).dropDuplicates().withColumn("place", F.row_number().over(by_id))
    unlike = unlike.where(F.col("place") <= count + 1).groupBy("vector").agg(F.collect_list("vec_id").alias("ids"))
    unlike = scratch.save(unlike, "distinct")
    shards = max(1, -(-unlike.count() // SHARD_VECTORS))
    dealt = unlike.select(F.size("vector").alias("length"), _part("vector", shards).alias("shard"), "vector", "ids")
    element = dealt.schema["vector"].dataType.simpleString()
    schema = f"length int, shard int, vector {element}, ids array<bigint>, node int, neighbours array<int>"
    graphs = scratch.save(dealt.groupBy("length", "shard").applyInPandas(_link, schema), "graphs")

    asked = _usable(queries, id_column, vector_column).dropDuplicates()
    blocks = max(1, -(-asked.count() // QUERIES_PER_TASK))
    asked = asked.select(
        F.size("vector").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        _part("vec_id", blocks).alias("block"), F.col("vec_id").alias("query_id"), "vector",
    )
    keys = ["length", "shard", "block"]
    met = asked.groupBy(*keys).cogroup(
        graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy(*keys)
    ).applyInPandas(_walk(count), "query_id long, vec_id long, score double")
    ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
