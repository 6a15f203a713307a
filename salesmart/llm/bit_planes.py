"""Clustering around centroids with distances counted bit by bit.

Each vector of up to 64 whole numbers is stored as bit planes: one 64-bit word holds the lowest
bit of every component, the next word the second lowest, and so on; the last plane is the sign's,
with a negative weight. The dot product of two vectors is then a weighted sum of the bits that
pairs of planes have in common, and distances follow from dot products, all exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch

COMPONENTS = 64
LARGEST = 2**23
"""Components are held within this distance of zero, so that distances fit a long."""


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane is worth."""
    worth = np.int64(1) << np.arange(planes, dtype=np.int64)
    worth[-1] *= -1
    return worth


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 integers as rows of ``planes`` 64-bit words, component 0 in the lowest bit."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of all rows for each component, from the number of bits set in each plane."""
    bits = np.unpackbits(planes[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def squared_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The squared Euclidean distance of each row of ``one`` to each row of ``other``."""
    worth = weights(one.shape[1])

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), dtype=np.int64)
        for i, of_a in enumerate(worth):
            for j, of_b in enumerate(worth):
                total += of_a * of_b * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
        return total

    return dot(one, one)[:, None] + dot(other, other)[None, :] - 2 * dot(one[:, None], other[None, :])


def _unpacked(column: pd.Series, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<u8").reshape(-1, planes)


def _packed(planes: int, values: Column) -> Column:
    @F.pandas_udf("binary")
    def pack(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            words = to_planes(np.stack(part), planes) if len(part) else []
            yield pd.Series([row.tobytes() for row in words], dtype=object)

    return pack(values)


def _sums(centroids: np.ndarray):
    """The vectors nearest to each centroid, as one row a component with sum and number."""

    def run(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros((len(centroids), COMPONENTS), dtype=np.int64)
        for part in parts:
            planes = _unpacked(part["planes"], centroids.shape[1])
            nearest = squared_distances(planes, centroids).argmin(axis=1)
            for cluster in np.unique(nearest):
                own = planes[nearest == cluster]
                count[cluster] += len(own)
                total[cluster] += component_sums(own)
        cluster, component = np.divmod(np.arange(total.size), COMPONENTS)
        rows = pd.DataFrame({"cluster": cluster, "component": component, "total": total.ravel(), "vectors": count[cluster]})
        yield rows[rows["vectors"] > 0]

    return run


def _nearest(centroids: np.ndarray, planes: Column) -> Column:
    @F.pandas_udf("cluster int, distance long")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            apart = squared_distances(_unpacked(part, centroids.shape[1]), centroids)
            yield pd.DataFrame({"cluster": apart.argmin(axis=1), "distance": apart.min(axis=1)})

    return find(planes)


def cluster(rows: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds: the id, ``cluster``, the squared
    ``distance`` to its centroid, the sum of distances over the cluster (``cluster_inertia``) and
    over all (``inertia``), and ``centroid_sha256``, a digest of the centroid's components.

    Components count as ``floor(scale * x)``, within :data:`LARGEST` of zero. Vectors that are
    null, hold a null or non-finite component or don't have exactly 64 components are left out.
    The first centroids are the vectors whose ids have the smallest digests; of vectors with equal
    ids, the smaller comes first. A vector at equal distances goes to the centroid with the smaller
    number. Repeated rows count as often as they occur. Fewer vectors than clusters give as many
    clusters as vectors. An inertia too large for a long is null.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x: Column) -> Column:
        return F.greatest(F.lit(float(-LARGEST)), F.least(F.lit(LARGEST - 1.0), x.cast("double") * scale))

    kept = rows.where((F.size(vector) == COMPONENTS) & finite)
    kept = kept.select(F.col(id_column).alias("id"), F.transform(vector, lambda x: F.floor(whole(x)).cast("long")).alias("values"))
    widest = kept.agg(F.max(F.greatest(F.array_max("values"), -F.array_min("values") - 1))).first()[0]
    planes = int(widest or 0).bit_length() + 1
    first = kept.orderBy(F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), "values").limit(clusters)
    centroids = np.array([row["values"] for row in first.collect()], dtype=np.int64).reshape(-1, COMPONENTS)
    packed = Scratch(rows.sparkSession, "clusters").save(kept.select("id", _packed(planes, F.col("values")).alias("planes")), "planes")
    for _ in range(rounds if len(centroids) else 0):
        found = packed.mapInPandas(_sums(to_planes(centroids, planes)), "cluster int, component int, total long, vectors long")
        found = found.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("vectors").alias("vectors"))
        for row in found.collect():  # one row for each centroid's component
            centroids[row["cluster"], row["component"]] = int(row["total"]) // row["vectors"]
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = rows.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    if not len(centroids):
        centroids = np.zeros((1, COMPONENTS), dtype=np.int64)
    assigned = packed.select("id", _nearest(to_planes(centroids, planes), F.col("planes")).alias("found")).select("id", "found.*")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole_inertia = inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))
    per_cluster = named.join(inertia, "cluster").crossJoin(whole_inertia)  # at most one row a centroid
    return assigned.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
