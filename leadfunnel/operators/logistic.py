"""Penalised logistic regression for many groups and folds at once.

A model for each fold left out of each month makes many fits over nearly the same rows. They are
fitted side by side: one Spark job sums the loss and gradient of every model over all rows, and
only these sums come to the driver, which moves each model's coefficients on. So all fits
together take as many short jobs as the slowest one alone.

The first passes also sum how the loss of a group curves. Its folds share nearly all rows, so one
such table serves all their models (a Newton step); later steps are corrected by what the last ones
showed (L-BFGS). So a fit needs fewer passes over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadfunnel.operators.boosting import Key, nonzero

MOST_PASSES = 500
# A fit ends when its mean loss falls by less than this share in one step.
TOLERANCE = 1e-9
REMEMBERED_STEPS = 10
# So many passes sum the curvature anew, which has a number for each pair of features; with more features none does.
CURVED_PASSES = 8
MOST_CURVED = 1_000
BLOCK_SCHEMA = "grp string, size int, label binary, fold binary, row binary, feature binary, value binary"


class Fit:
    """One model on its way down: where it stands, and the point to look at next."""

    def __init__(self, size: int):
        self.at = self.trial = np.zeros(size)
        self.loss, self.slope, self.step, self.done = np.inf, 0.0, 1.0, False
        self.gradient = self.direction = np.zeros(size)
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []
        self.inverse: np.ndarray | None = None

    def seen(self, loss: float, gradient: np.ndarray, inverse: np.ndarray | None = None) -> None:
        """Take the loss, its gradient and perhaps its inverse curvature at the trial point, and choose the next one."""
        if loss <= self.loss + 1e-4 * self.step * self.slope:
            moved, turned = self.trial - self.at, gradient - self.gradient
            if np.isfinite(self.loss) and moved @ turned > 0:
                self.steps = [*self.steps[1 - REMEMBERED_STEPS :], (moved, turned)]
            if inverse is not None:
                self.inverse, self.steps = inverse, []
            self.done = self.loss - loss <= TOLERANCE * abs(loss)
            self.at, self.loss, self.gradient = self.trial, loss, gradient
            self.direction = -self._curved(gradient)
            self.slope = float(gradient @ self.direction)
            self.step = 1.0 if self.steps or self.inverse is not None else 1.0 / max(1.0, float(np.linalg.norm(gradient)))
        else:
            self.step /= 2.0
            self.done = self.step < 1e-10
        self.trial = self.at + self.step * self.direction

    def _curved(self, gradient: np.ndarray) -> np.ndarray:
        """The gradient times the inverse curvature, as summed or as the last steps showed it."""
        out, shares = gradient.copy(), []
        for moved, turned in reversed(self.steps):
            shares.append(moved @ out / (moved @ turned))
            out -= shares[-1] * turned
        if self.inverse is not None:
            out = self.inverse @ out
        elif self.steps:
            moved, turned = self.steps[-1]
            out *= moved @ turned / (turned @ turned)
        for (moved, turned), share in zip(self.steps, reversed(shares)):
            out += (share - turned @ out / (moved @ turned)) * moved
        return out


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for g in pc.unique(batch["grp"]).to_pylist():
            own = batch.filter(pc.equal(batch["grp"], g))
            row, feature, value = nonzero(own["v"])
            size = max(pc.max(own["v"].field("size")).as_py() or 0, pc.max(own["v"].field("values").value_lengths()).as_py() or 0)
            label, fold = (own[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("label", "fold"))
            arrays = {"label": label, "fold": fold, "row": row, "feature": feature.astype(np.int64), "value": value}
            yield pa.RecordBatch.from_pydict({"grp": [g], "size": pa.array([size], pa.int32())} | {k: [v.tobytes()] for k, v in arrays.items()})


def _unpacked(r) -> tuple:
    return r["grp"], r["size"], *(np.frombuffer(r[c], np.int64) for c in ("label", "fold", "row", "feature")), np.frombuffer(r["value"])


def _moments(blocks: Iterator[tuple]) -> Iterator[tuple[str, np.ndarray]]:
    """For each group the sums of every feature and of its square, each with the rows at the end."""
    found: dict[str, np.ndarray] = {}
    for g, size, label, _, _, feature, value in blocks:
        found[g] = found.get(g, 0.0) + np.array([np.append(np.bincount(feature, v, size), len(label)) for v in (value, value**2)])
    yield from found.items()


def _losses(points: dict[Key, np.ndarray]) -> Callable[[Iterator[tuple]], Iterator[tuple[Key, np.ndarray]]]:
    """For each model the rows it learns from, their loss and its gradient (that of the intercept last)."""

    def losses(blocks: Iterator[tuple]) -> Iterator[tuple[Key, np.ndarray]]:
        found: dict[Key, np.ndarray] = {}
        for g, size, label, fold, row, feature, value in blocks:
            for key, x in points.items():
                if key[0] == g:
                    used = fold != (-1 if key[1] is None else key[1])
                    margin = np.bincount(row, value * x[feature], len(label)) + x[-1]
                    error = used * (_chance(margin) - label)
                    loss = used @ (np.logaddexp(0.0, margin) - label * margin)
                    sums = np.concatenate([[used.sum(), loss], np.bincount(feature, value * error[row], size), [error.sum()]])
                    found[key] = found.get(key, 0.0) + sums
        yield from found.items()

    return losses


def _curvatures(points: dict[str, np.ndarray]) -> Callable[[list[tuple]], Iterator[tuple[str, np.ndarray]]]:
    """For each group the second derivatives of its loss, row by row of their upper triangle (those of the intercept last)."""

    def curvatures(blocks: list[tuple]) -> Iterator[tuple[str, np.ndarray]]:
        found: dict[str, np.ndarray] = {}
        for g, size, label, _, row, feature, value in blocks:
            if g not in points:
                continue
            chance = _chance(np.bincount(row, value * points[g][feature], len(label)) + points[g][-1])
            # A line for each row: its features in ascending order, gaps of value 0, and the intercept.
            filled = np.bincount(row, minlength=len(label))
            place = np.arange(len(row)) - np.repeat(np.cumsum(filled) - filled, filled)
            features, values = np.full((len(label), filled.max() + 1), size), np.zeros((len(label), filled.max() + 1))
            features[row, place], values[row, place], values[:, -1] = feature, value, 1.0
            weighted = values * (chance * (1.0 - chance))[:, None]
            for i in range(values.shape[1]):
                pairs, products = features[:, i : i + 1] * (size + 1) + features[:, i:], weighted[:, i : i + 1] * values[:, i:]
                found[g] = found.get(g, 0.0) + np.bincount(pairs.ravel(), products.ravel(), (size + 1) ** 2)
        for g, sums in found.items():
            yield g, sums.reshape(len(points[g]), -1)[np.triu_indices(len(points[g]))]

    return curvatures


def _chance(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _looked_at(points: dict[Key, np.ndarray], middles: dict[str, np.ndarray]) -> Callable[[Iterator[tuple]], Iterator[tuple]]:
    """The losses at the models' points and, for groups with a middle point, the curvature there."""

    def looked_at(blocks: Iterator[tuple]) -> Iterator[tuple]:
        own = list(blocks)
        yield from _losses(points)(iter(own))
        yield from _curvatures(middles)(own)

    return looked_at


def _summed(parts: list[tuple]) -> dict:
    total: dict = {}
    for key, sums in parts:
        total[key] = total.get(key, 0.0) + sums
    return total


def fit_logistic(rows: DataFrame, group: str = "month", folds: int | None = None) -> dict[Key, np.ndarray]:
    """Coefficients, the intercept last, for every group or, with ``folds``, for each fold left out of it.

    The penalty is half the sum of squared coefficients against the summed loss (C = 1), without
    the intercept. ``rows`` have the group, a 0/1 label, fold and a features vector.
    """
    wanted = rows.select(F.col(group).alias("grp"), "label", "fold", F.unwrap_udt("features").alias("v"))
    dealt = wanted.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    blocks = dealt.mapInArrow(_pack, BLOCK_SCHEMA).rdd.map(_unpacked).persist(StorageLevel.MEMORY_AND_DISK)
    # On the way features are measured from their mean and in their own spread: no direction is much steeper than the others.
    mean, scale, total = {}, {}, {}
    for g, sums in _summed(blocks.mapPartitions(_moments).collect()).items():
        total[g] = sums[0, -1]
        first, second = sums[:, :-1] / total[g]
        mean[g], scale[g] = np.append(first, 0.0), np.append(np.sqrt(np.maximum(second - first**2, 1.0 / total[g])), 1.0)

    def plain(g: str, at: np.ndarray) -> np.ndarray:
        x = at / scale[g]
        x[-1] -= mean[g] @ x if np.isfinite(x[-1]) else 0.0
        return x

    def inverse(g: str, upper: np.ndarray) -> np.ndarray:
        """The inverse curvature of the mean loss of a model of the group, on the way's own scale."""
        size = len(scale[g])
        sums = np.zeros((size, size))
        sums[np.triu_indices(size)] = upper
        sums += np.triu(sums, 1).T
        learned = total[g] * (1.0 - 1.0 / folds if folds and folds > 1 else 1.0)
        to_plain = np.diag(1.0 / scale[g])
        to_plain[-1] -= mean[g] / scale[g]
        penalty = np.diag(np.append(np.ones(size - 1), 0.0)) / learned
        return np.linalg.inv(to_plain.T @ (sums / total[g] + penalty) @ to_plain + 1e-9 * np.eye(size))

    fits = {(g, f): Fit(len(scale[g])) for g in sorted(scale) for f in (range(folds) if folds else [None])}
    for number in range(MOST_PASSES):
        points = {key: plain(key[0], fit.trial) for key, fit in fits.items() if not fit.done}
        if not points:
            break
        middles = {}
        if number < CURVED_PASSES:
            for g in {g for g, _ in points if len(scale[g]) <= MOST_CURVED}:
                middles[g] = np.mean([x for key, x in points.items() if key[0] == g], axis=0)
        found = _summed(blocks.mapPartitions(_looked_at(points, middles)).collect())
        inverses = {g: inverse(g, found.pop(g)) for g in middles}
        for key, (n, loss, *gradient) in found.items():
            n, gradient, penalised = max(n, 1.0), np.array(gradient), np.append(points[key][:-1], 0.0)
            if number == 0 and abs(gradient[-1]) * 2 >= n:
                # All labels are equal: no feature tells anything, and the chance is 0 or 1.
                fits[key].at, fits[key].done = np.append(penalised[:-1], -np.inf * gradient[-1]), True
                continue
            fits[key].seen((loss + penalised @ penalised / 2.0) / n, (gradient + penalised - mean[key[0]] * gradient[-1]) / n / scale[key[0]], inverses.get(key[0]))
    blocks.unpersist()
    return {key: plain(key[0], fit.at) for key, fit in fits.items()}


def logistic_probability(models: dict[Key, np.ndarray], group: Column, fold: Column | None = None, features: str = "features") -> Column:
    """The probability of label 1 by the model of each row's group and, if given, of the fold it is in."""

    @F.arrow_udf("double")
    def probability(groups: pa.Array, folds: pa.Array, vectors: pa.Array) -> pa.Array:
        p = np.zeros(len(groups))
        for (g, f), x in models.items():
            fold_is = pc.is_null(folds) if f is None else pc.equal(folds, f)
            own = np.flatnonzero(pc.fill_null(pc.and_(pc.equal(groups, g), fold_is), False).to_numpy(zero_copy_only=False))
            if len(own):
                row, feature, value = nonzero(vectors.take(pa.array(own)))
                p[own] = _chance(np.bincount(row, value * x[feature], len(own)) + x[-1])
        return pa.array(p)

    return probability(group, F.lit(None).cast("int") if fold is None else fold, F.unwrap_udt(features))
