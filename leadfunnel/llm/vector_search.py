"""Exact inner-product search with a pivot-distance index.

One more coordinate gives all vectors the same length, so the largest inner product belongs to
the smallest distance. Vectors are keyed by their nearest pivot and by the annulus around it
that holds their distance. A query sorts all annuli by the least distance, by the triangle
inequality, that their vectors can have, and opens them in rounds, nearest first. The scores it
has reached after a round bound which of the remaining annuli can hold anything better; where
none can, the query stops.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadfunnel.llm.common import hashed_share, staged

BLOCK = 1024  # vectors of an index row
PACK = 512  # queries sent together
PART_BLOCKS = 64  # index rows of an annulus joined under one key, about
ROUND_GROWTH = 8  # each round looks at this many times the annuli of the one before
ROW_VECTORS = "pivot int, ring int, near double, far double, rows binary, ids binary, vectors binary"
FOUND = "row long, query_id long, vec_id long, score long"


@dataclass
class Pivots:
    """Pivots and the distances that part the annuli around them."""

    points: np.ndarray  # a pivot per row, lengthened to the common norm
    edges: np.ndarray
    norm: float  # largest squared norm of a vector

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector (row), lengthened to the common norm, to each pivot (column)."""
        return np.sqrt(np.maximum(0.0, 2 * self.norm - 2 * self.lengthen(vectors) @ self.points.T))

    def query_distances(self, vectors: np.ndarray) -> np.ndarray:
        """The same for queries, which keep their own length."""
        products = vectors @ self.points[:, :-1].T
        return np.sqrt(np.maximum(0.0, (vectors**2).sum(axis=1)[:, None] + self.norm - 2 * products))

    def lengthen(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, self.norm - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, rest])


@dataclass
class Annuli:
    """The filled annuli: pivot, smallest and largest distance to it, and parts, of each."""

    pivot: np.ndarray
    near: np.ndarray
    far: np.ndarray
    parts: np.ndarray

    def lower_bounds(self, gaps: np.ndarray) -> np.ndarray:
        """What any vector of each annulus (column) is at least away from each query (row).

        ``gaps`` are the queries' distances to all pivots. The last bound holds since a vector is
        no farther from its own pivot than from the query's nearest one.
        """
        own = gaps[:, self.pivot]
        return np.maximum(np.maximum(own - self.far, self.near - own), (own - gaps.min(axis=1)[:, None]) / 2)


def unpack(scalar: pa.Scalar, width: int = 0) -> np.ndarray:
    values = np.frombuffer(scalar.as_buffer(), np.float64 if width else np.int64)
    return values.reshape(-1, width) if width else values


def quantized(table: DataFrame, scale: float) -> DataFrame:
    """row (unique), vec_id and vector of the rows that take part, as floor(scale * x)."""
    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.filter("vec_id is not null and embedding is not null").filter(usable)
    return rows.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def choose_pivots(vectors: DataFrame, count: int, width: int, norm: float, rings: int, seed: int) -> Pivots:
    """Pivots and annuli from a seeded sample of at most 64 vectors per pivot."""
    picked = vectors.select("vector").orderBy(hashed_share("vec_id", seed), "row").limit(64 * count).toArrow()
    sample = matrix(picked.column("vector").combine_chunks(), width)
    pivots = Pivots(np.zeros((0, width + 1)), np.zeros(0), norm)
    pivots.points = pivots.lengthen(sample[:1])
    while len(pivots.points) < min(count, len(sample)):
        gaps = pivots.distances(sample).min(axis=1)
        if gaps.max() <= 0:
            break
        pivots.points = np.vstack([pivots.points, pivots.lengthen(sample[gaps.argmax()][None])])
    pivots.edges = np.quantile(pivots.distances(sample).min(axis=1), np.arange(1, rings) / rings)
    return pivots


def build_index(vectors: DataFrame, pivots: Pivots, width: int) -> DataFrame:
    """Blocks of at most BLOCK vectors of one annulus. A crowded annulus has many blocks."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps = pivots.distances(matrix(batch.column("vector"), width))
            nearest = gaps.argmin(axis=1)
            gap = gaps[np.arange(len(gaps)), nearest]
            ring = np.searchsorted(pivots.edges, gap, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(nearest, pa.int32()), pa.array(ring, pa.int32()), pa.array(gap), *batch.columns], ["pivot", "ring", "gap", *batch.schema.names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, ring, gap, row, vec_id = (batch.column(name).to_numpy() for name in ("pivot", "ring", "gap", "row", "vec_id"))
            values = matrix(batch.column("vector"), width)
            change = np.flatnonzero((np.diff(pivot) != 0) | (np.diff(ring) != 0)) + 1
            bounds = np.unique(np.concatenate([[0], change, np.arange(0, len(row), BLOCK), [len(row)]]))
            parts = [(int(pivot[a]), int(ring[a]), gap[a:b].min(), gap[a:b].max(), row[a:b].tobytes(), vec_id[a:b].tobytes(), values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            kinds = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 3]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*parts, strict=True), kinds, strict=True)], ["pivot", "ring", "near", "far", "rows", "ids", "vectors"])

    keyed = vectors.mapInArrow(key, "pivot int, ring int, gap double, row long, vec_id long, vector array<double>")
    return keyed.repartitionByRange("pivot", "ring", "row").sortWithinPartitions("pivot", "ring", "row").mapInArrow(cut, ROW_VECTORS)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of a row, ties to smaller ids."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= limit)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def find_annuli(index: DataFrame) -> tuple[Annuli, DataFrame]:
    """What each filled annulus holds, and the index with ``annulus`` and ``part`` to join on.

    An annulus with many blocks is dealt into parts, so none becomes the work of one task.
    """
    filled = index.groupBy("pivot", "ring").agg(F.min("near"), F.max("far"), F.count(F.lit(1))).orderBy("pivot", "ring").collect()
    pivot, ring, near, far, blocks = (np.array(x) for x in zip(*filled, strict=True))
    annuli = Annuli(pivot, near, far, -(-blocks // PART_BLOCKS))
    rows = [(int(i), int(j), at, int(parts)) for at, (i, j, parts) in enumerate(zip(pivot, ring, annuli.parts, strict=True))]
    numbers = index.sparkSession.createDataFrame(rows, "pivot int, ring int, annulus int, parts int")
    keyed = index.join(F.broadcast(numbers), ["pivot", "ring"])  # at most pivots x rings rows
    return annuli, keyed.select("annulus", F.pmod(F.xxhash64("rows"), "parts").cast("int").alias("part"), "rows", "ids", "vectors")


def sort_annuli(queries: DataFrame, pivots: Pivots, annuli: Annuli, width: int) -> DataFrame:
    """Add to each query the numbers of all annuli, nearest first, as ``nearest``."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PACK):
                part = batch.slice(start, PACK)
                bounds = annuli.lower_bounds(pivots.query_distances(matrix(part.column("vector"), width)))
                orders = [row.tobytes() for row in np.argsort(bounds, axis=1, kind="stable").astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(orders, pa.binary())], [*part.schema.names, "nearest"])

    return queries.mapInArrow(sort, "row long, vec_id long, vector array<double>, nearest binary")


def requests(queries: DataFrame, pivots: Pivots, annuli: Annuli, width: int, opened: int, until: int) -> DataFrame:
    """The queries that open each annulus in this round.

    A query's annuli from place ``opened`` to ``until`` are looked at, and only those opened that
    may hold a score of at least its ``floor``, the lowest of its best k so far.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PACK):
                part = batch.slice(start, PACK)
                own, floor = matrix(part.column("vector"), width), part.column("floor").to_numpy()
                # |q - v|^2 = |q|^2 + norm - 2 q.v, so a score of at least floor means a distance of at most reach.
                reach = np.sqrt(np.maximum(0.0, (own**2).sum(axis=1) + pivots.norm - 2 * floor))
                reach = reach * (1 + 1e-9) + 1e-6 * (1 + np.sqrt(pivots.norm))
                bounds = annuli.lower_bounds(pivots.query_distances(own))
                due = np.stack([np.frombuffer(order, np.int32)[opened:until] for order in part.column("nearest").to_pylist()])
                opens = np.zeros(bounds.shape, bool)
                np.put_along_axis(opens, due.astype(np.int64), True, axis=1)
                opens &= bounds <= reach[:, None]
                rows, ids = part.column("row").to_numpy(), part.column("vec_id").to_numpy()
                for at in np.flatnonzero(opens.any(axis=0)):
                    hit, parts = opens[:, at], int(annuli.parts[at])
                    packed = [values[hit].tobytes() for values in (rows, ids, own, floor)]
                    columns = [pa.array([int(at)] * parts, pa.int32()), pa.array(range(parts), pa.int32()), *[pa.array([x] * parts, pa.binary()) for x in packed]]
                    yield pa.RecordBatch.from_arrays(columns, ["annulus", "part", "q_rows", "q_ids", "q_vectors", "floors"])

    return queries.mapInArrow(ask, "annulus int, part int, q_rows binary, q_ids binary, q_vectors binary, floors binary")


def answers(pairs: DataFrame, width: int, k: int) -> DataFrame:
    """The best k candidates of every opened block for each of its queries."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, ids, q_rows, q_ids = (unpack(batch.column(name)[i]) for name in ("rows", "ids", "q_rows", "q_ids"))
                scores = unpack(batch.column("q_vectors")[i], width) @ unpack(batch.column("vectors")[i], width).T
                scores[q_rows[:, None] == rows[None, :]] = -np.inf
                floors = np.frombuffer(batch.column("floors")[i].as_buffer(), np.float64)
                found = []
                for q in np.flatnonzero((scores >= floors[:, None]).any(axis=1)):
                    near = [j for j in best(scores[q], ids, k) if scores[q, j] >= floors[q] and scores[q, j] > -np.inf]
                    found += [(int(q_rows[q]), int(q_ids[q]), int(ids[j]), int(scores[q, j])) for j in near]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["row", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(score, FOUND)


def nearest_by_product(table: DataFrame, k: int = 5, every: int = 50, scale: float = 256.0, rings: int = 8, seed: int = 23) -> DataFrame:
    """The k highest inner products for each query, exactly: query_id, rank, vec_id, score.

    ``table`` has vec_id and embedding; rows whose vec_id is divisible by ``every`` are the
    queries, all other rows their candidates. Components become floor(scale * x), so scores are
    integers (exact up to 2**53); ties go to the smaller vec_id. Rows with a null id, a null
    vector or a null or non-finite component take no part; vectors shorter than the longest are
    filled up with zeros. Repeated rows are candidates, and queries, of their own. With fewer
    than k candidates all are returned; an empty table gives an empty result.
    """
    vectors = staged(quantized(table, scale), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, width, norm = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    if not count or not width:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = choose_pivots(vectors, int(np.clip(count // 2000, 4, 256)), width, norm, rings, seed)
    index = staged(build_index(vectors, pivots, width), "pivot-index")
    annuli, index = find_annuli(index)
    queries = staged(sort_annuli(vectors.filter(F.col("vec_id") % every == 0), pivots, annuli, width), "queries")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    found = table.sparkSession.createDataFrame([], FOUND)
    opened, step = 0, 1
    while opened < len(annuli.pivot):
        until = min(opened + step, len(annuli.pivot))
        floors = found.groupBy("row").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("floor"))
        due = queries.join(floors, "row", "left").fillna(-np.inf, ["floor"])
        asked = requests(due, pivots, annuli, width, opened, until)
        better = found.unionByName(answers(asked.join(index, ["annulus", "part"]), width, k))
        found = staged(better.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).drop("rank"), "found")
        opened, step = until, step * ROUND_GROWTH
    return found.withColumn("rank", F.row_number().over(order)).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-scoring other vectors for every fiftieth vector of the table."""
    return nearest_by_product(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
