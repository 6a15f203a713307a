"""Clusters and nearest vectors against plain calculations over all pairs."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from salesmart.llm import bit_planes, vector_graph

SCHEMA = "vec_id long, embedding array<float>, cluster string, rank int, node int"
"""An embeddings table with further columns that the operators use as names themselves."""


def rows_of(vectors, first=0):
    return [(first + i, v, "x", 1, 2) for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, copies, and vectors that can't take part everywhere."""
    found = np.random.default_rng(5).normal(0, 0.2, (900, 64)).astype(np.float32).tolist()
    found += [found[3]] * 30 + [found[700]] * 5
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] + [0.5] * 63, [float("inf")] + [0.0] * 63, [0.5] * 63, [3.0] * 63 + [-2.0]]
    return found + odd


def plain_clusters(rows, clusters, rounds):
    kept = {
        i: [math.floor(64 * x) for x in v] for i, v, *_ in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def assign():
        apart = {i: [sum((x - y) ** 2 for x, y in zip(v, c, strict=True)) for c in centroids] for i, v in kept.items()}
        return {i: (min(range(len(d)), key=d.__getitem__), min(d)) for i, d in apart.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [kept[i] for i, (c, _) in found.items() if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = [sum(d for c, d in found.values() if c == k) for k in range(len(centroids))]
    return {(i, c, d, total[c], sum(total), digests[c]) for i, (c, d) in found.items()}


def test_clusters_equal_those_of_plain_distances(spark, vectors):
    rows = rows_of(vectors)
    found = bit_planes.cluster(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=16, rounds=3).collect()
    assert set(map(tuple, found)) == plain_clusters(rows, 16, 3)


def test_few_or_no_vectors_to_cluster(spark, vectors):
    rows = rows_of(vectors[:5])
    assert set(map(tuple, bit_planes.cluster(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_clusters(rows, 16, 3)
    assert bit_planes.cluster(spark.createDataFrame([], SCHEMA)).count() == 0
    assert bit_planes.cluster(spark.createDataFrame([(None, [1e30] * 64, "x", 1, 2)] * 2, SCHEMA)).count() == 2


def test_distances_count_common_bits():
    values = np.random.default_rng(1).integers(-(2**20), 2**20, (20, 64))
    planes = bit_planes.to_planes(values, 21)
    assert (bit_planes.squared_distances(planes, planes[:7]) == ((values[:, None] - values[None, :7]) ** 2).sum(axis=2)).all()
    assert (bit_planes.component_sums(planes) == values.sum(axis=0)).all()


def plain_nearest(rows, query, count):
    def takes_part(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    own = dict((i, v) for i, v, *_ in rows)[query]
    if not takes_part(own):
        return []
    apart = [(math.dist(own, v), i) for i, v, *_ in rows if i != query and takes_part(v) and len(v) == len(own)]
    return sorted(apart)[:count]


@pytest.mark.parametrize("per_shard", [150, 8_000])
def test_nearest_vectors_are_mostly_found(spark, vectors, monkeypatch, per_shard):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", per_shard)
    monkeypatch.setattr(vector_graph, "QUERIES_PER_TASK", 20)
    rows = rows_of(vectors)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = vector_graph.nearest_vectors(table, table.where("vec_id % 20 = 0 OR vec_id > 925"), count=10).collect()
    by_query = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        by_query.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
    met = expected = 0
    for query in [i for i, *_ in rows if i % 20 == 0 or i > 925]:
        right, got = plain_nearest(rows, query, 10), by_query.get(query, [])
        assert len(got) == len(right) and got == sorted(got)
        for score, i in got:
            assert score == pytest.approx(math.dist(dict((r[0], r[1]) for r in rows)[query], rows[i][1]), rel=1e-12)
        met, expected = met + len({i for _, i in got} & {i for _, i in right}), expected + len(right)
    assert met >= 0.95 * expected


def test_few_or_no_vectors_to_search(spark, vectors):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_graph.nearest_vectors(none, none).count() == 0
    few = spark.createDataFrame([*rows_of(vectors[:3]), *rows_of(vectors[:1]), (None, vectors[5], "x", 1, 2)], SCHEMA)
    assert vector_graph.nearest_vectors(few, few).count() == 6
    assert vector_graph.nearest_vectors(few, none).count() == 0
