"""Cluster vectors around centroids, exactly, with bounds from pairs of pivots.

By Ptolemy's inequality the distances of a vector and of a centroid to two fixed pivots bound
their own distance from below. The vectors' distances to the pivots never change, so they are
measured once and stored; in each round only the centroids are measured again. A centroid whose
bound exceeds a distance already found is skipped, all others are compared in integers. Bounds
are lowered by more than their rounding errors, so the result is that of comparing all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from leadfunnel.llm.common import staged

ROWS = 4096  # vectors compared at a time
MARGIN = 1e-12  # share by which bounds are lowered
LARGEST = 1 << 26  # components up to this size keep squared distances within 64 bits


@dataclass
class Pivots:
    """Pairs of pivots, far apart from each other."""

    left: np.ndarray
    right: np.ndarray

    @classmethod
    def choose(cls, points: np.ndarray, count: int) -> Pivots:
        """Up to ``count`` pairs of different points, the most distant ones that are left first."""
        gaps = np.sqrt(squares(points[:, None], points[None]))
        pairs = []
        while len(pairs) < count and gaps.max(initial=0) > 0:
            pair = np.unravel_index(gaps.argmax(), gaps.shape)
            pairs.append(pair)
            gaps[list(pair)] = gaps[:, list(pair)] = 0
        left, right = np.array(pairs, int).reshape(-1, 2).T
        return cls(points[left], points[right])

    def measure(self, vectors: np.ndarray) -> np.ndarray:
        """Distances of each vector to all left pivots, then to all right ones."""
        return np.sqrt(np.column_stack([squares(vectors, pivot) for pivot in (*self.left, *self.right)] or [np.zeros((len(vectors), 0))]))

    def bounds(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Least possible squared distances of vectors (rows) to centroids, both as measured."""
        out = np.zeros((len(vectors), len(centroids)))
        count = len(self.left)
        for i, gap in enumerate(np.sqrt(squares(self.left, self.right))):
            one, two = np.outer(vectors[:, i], centroids[:, count + i]), np.outer(vectors[:, count + i], centroids[:, i])
            np.maximum(out, (np.abs(one - two) - MARGIN * (one + two)) / gap, out=out)
        return out**2 * (1 - MARGIN)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between integer vectors along the last axis."""
    return ((a - b) ** 2).sum(axis=-1)


def nearest(vectors: np.ndarray, measured: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (of equally near ones the first) and its squared distance."""
    cluster, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    own = pivots.measure(centroids)
    for low in range(0, len(vectors), ROWS):
        part = slice(low, low + ROWS)
        bounds = pivots.bounds(measured[part], own)
        every = np.arange(len(bounds))
        likely = bounds.argmin(axis=1)
        found = np.full(bounds.shape, np.iinfo(np.int64).max)
        found[every, likely] = squares(vectors[part], centroids[likely])
        left = bounds <= found[every, likely][:, None]
        left[every, likely] = False
        for i in np.flatnonzero(left.any(axis=0)):
            rows = np.flatnonzero(left[:, i])
            found[rows, i] = squares(vectors[part][rows], centroids[i])
        cluster[part] = found.argmin(axis=1)
        distance[part] = found[every, cluster[part]]
    return cluster, distance


def whole_vectors(table: DataFrame, width: int, scale: float) -> DataFrame:
    """vec_id and vector of the rows that take part, as floor(scale * x)."""
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return table.filter(usable).select("vec_id", vector.alias("vector"))


def rows_of(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(len(column), width)


def cluster_vectors(table: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: float = 256.0, seed: int = 2, pairs: int = 20) -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia and the centroid.

    ``table`` has vec_id and embedding. Vectors with another number of components than
    ``width``, or with a null or non-finite one, take no part. Components become
    floor(scale * x), of at most 2**26 in size (larger ones raise an error); all distances are
    squared and exact. The first centroids are the k vectors whose `seed:vec_id` has the
    smallest SHA-256 digest; a null id comes last, and vectors with the same id follow in the
    order of their components. Each round moves the centroids to the rounded-down means of
    their vectors; one without vectors stays. Equally near centroids: the first one.

    Repeated rows count each; with fewer than k vectors there are fewer clusters; an empty
    table gives an empty result. Other columns are ignored.
    """
    vectors = staged(whole_vectors(table, width, scale), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    pivots = Pivots.choose(centroids, pairs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = rows_of(batch.column("vector"), width)
            if np.abs(own).max(initial=0) > LARGEST:
                raise ValueError(f"a vector has a component beyond {LARGEST} / {scale}")
            gaps = pivots.measure(own)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * gaps.shape[1], pa.int32()), pa.array(gaps.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "measured"])

    measured = staged(vectors.mapInArrow(measure, StructType([*vectors.schema.fields]).add("measured", ArrayType(DoubleType()))), "measured")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = rows_of(batch.column("vector"), width)
        return own, *nearest(own, rows_of(batch.column("measured"), 2 * len(pivots.left), np.float64), centroids, pivots)

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids, measured, assigned)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = staged(measured.mapInArrow(assign, StructType([measured.schema["vec_id"]]).add("cluster", "integer").add("distance", "long")), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # k rows at most
    total = sum(row["cluster_inertia"] for row in sums)
    named = [(row["cluster"], row["cluster_inertia"], total, centroids[row["cluster"]].tolist()) for row in sums]
    totals = table.sparkSession.createDataFrame(named, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def moved(centroids: np.ndarray, measured: DataFrame, assigned: Callable) -> np.ndarray:
    """The centroids after one round. Each task sends one sum for each cluster."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            vectors, cluster, _ = assigned(batch, centroids)
            counts += np.bincount(cluster, minlength=k)
            order = np.argsort(cluster, kind="stable")
            new = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            if len(new):
                sums[cluster[order[new]]] += np.add.reduceat(vectors[order], new)
        some = np.flatnonzero(counts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * width, pa.int32()), pa.array(sums[some].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]), lists], ["cluster", "n", "sums"])

    parts = measured.mapInArrow(add, "cluster int, n long, sums array<long>")
    wide = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)]
    out = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *wide).collect():  # k rows at most
        out[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(width)]
    return out


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table in 40 clusters after five rounds, each centroid as a digest."""
    found = cluster_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
