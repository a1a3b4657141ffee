"""Quality classifier: a linear support vector machine over naive Bayes features.

Features are indicators of words and of three-byte character sequences. Each is scaled by how
much more often it occurs in good than in bad texts (log-count ratio); a hinge-loss model is
then fitted by dual coordinate descent and its margins are turned into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from leadfunnel.llm.common import hashed_share, id_remainder, read_documents
from leadfunnel.llm.tokens import Slab, mix, slabs

FEATURE_BITS = 18


def features(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """Document and feature number of every indicator, each pair once, ordered by document."""
    shift = np.uint64(64 - FEATURE_BITS)
    hashes, owner = slab.hashes(), slab.document_of_word()
    pairs = [(owner << FEATURE_BITS) | (hashes >> shift).astype(np.int64)]
    start, document = slab.windows(3)
    stutter = (hashes[start] == hashes[start + 1]) & (hashes[start] == hashes[start + 2])
    pairs.append(document[stutter] << FEATURE_BITS)  # feature 0: some word three times in a row
    if len(slab.data) > 2:
        data = slab.data.astype(np.uint64)
        grams = mix((data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]) + np.uint64(1 << 40)) >> shift
        owner = np.repeat(np.arange(slab.size), np.diff(slab.offsets))
        inside = owner[:-2] == owner[2:]
        pairs.append(((owner[:-2] << FEATURE_BITS) | grams.astype(np.int64))[inside])
    found = np.unique(np.concatenate(pairs))
    return found >> FEATURE_BITS, found & ((1 << FEATURE_BITS) - 1)


@dataclass
class QualityModel:
    weights: np.ndarray  # of each feature, log-count ratio included
    bias: float
    slope: float  # of the margin in the probability
    offset: float

    def margins(self, slab: Slab) -> np.ndarray:
        owner, feature = features(slab)
        size = np.maximum(np.bincount(owner, minlength=slab.size), 1)
        return np.bincount(owner, self.weights[feature], slab.size) / np.sqrt(size) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        found = [self.margins(slab) for slab in slabs(texts)]
        return probability(self.slope * np.concatenate(found) + self.offset) if found else np.zeros(0)


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << FEATURE_BITS))
    for row, label in zip(rows, good, strict=True):
        counts[int(label), row] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 3) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 / 2 + the summed hinge losses, one dual variable at a time.

    The bias is the weight of a constant feature. Losses are weighted so that both classes
    count alike.
    """
    signs = np.where(good, 1.0, -1.0)
    limits = cost * len(good) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    values = [ratios[row] / np.sqrt(max(len(row), 1)) for row in rows]
    norms = np.array([value @ value + 1 for value in values])
    weights, bias, duals = np.zeros(1 << FEATURE_BITS), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), limits[i])
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = new
    return weights, bias


def fit_probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the margins, by Newton steps."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, answer = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = probability(x @ answer)
        slope = x.T * (p * (1 - p)) @ x + 1e-6 * np.eye(2)
        answer = answer - np.clip(np.linalg.solve(slope, x.T @ (p - target)), -2, 2)
    return max(float(answer[0]), 1e-3), float(answer[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on the feature numbers of labelled texts; a fifth of them sets the probabilities.

    With no rows, or with labels of one class only, every text scores that class's share
    (0.5 without labels).
    """
    if not len(good) or good.all() or not good.any():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    test = np.arange(len(good)) % 5 == 4
    if good[test].all() or not good[test].any() or good[~test].all() or not good[~test].any():
        test = np.zeros(len(good), bool)
    learn = [row for row, out in zip(rows, test, strict=True) if not out]
    ratios = log_count_ratios(learn, good[~test])
    weights, bias = dual_coordinate_descent(learn, ratios, good[~test])
    weights *= ratios
    check = np.flatnonzero(test) if test.any() else np.arange(len(good))
    margins = np.array([weights[rows[i]].sum() / np.sqrt(max(len(rows[i]), 1)) + bias for i in check])
    return QualityModel(weights, bias, *fit_probability(margins, good[check]))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 6_000, seed: int = 11) -> QualityModel:
    """Learn from a sample of about ``max_documents`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1); null entries are passed over and an id labelled
    more than once counts as its mean. Only the sampled ids are broadcast, a number bounded by
    ``max_documents``.
    """
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    total = known.count()
    sample = known.filter(hashed_share("doc_id", seed) < max_documents / max(total, 1)).limit(2 * max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "good", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[np.ndarray] = []
            for slab in slabs(batch.column("text")):
                owner, feature = features(slab)
                rows += np.split(feature.astype(np.int32), np.searchsorted(owner, np.arange(1, slab.size)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), pa.array(rows, pa.list_(pa.int32()))], ["doc_id", "good", "features"])

    found = texts.mapInArrow(extract, StructType([*texts.schema.fields[:2]]).add("features", ArrayType(IntegerType()))).toArrow().sort_by("doc_id")
    column = found.column("features").combine_chunks()
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    return fit([values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)], found.column("good").to_numpy().astype(bool))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` added: the probability (0 to 1) that a text is good.

    ``keep`` names the columns to return (all, if not given). Only the text is used. Null and empty texts have no features and get the score of the bias
    alone. An existing score column is replaced; repeated rows score alike.
    """
    keep = [name for name in keep or docs.columns if name != "score"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in keep], pa.array(model.score(batch.column("text")))], [*keep, "score"])

    return docs.mapInArrow(add, StructType([docs.schema[name] for name in keep]).add("score", DoubleType()))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document; a fifth of the ids is held out of training."""
    docs = read_documents(spark, tables_dir).select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "text")
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet").filter(id_remainder("doc_id", 5) != 0)
    scored = score_quality(docs, train(docs, labels), ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
