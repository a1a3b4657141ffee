"""Gradient-boosted trees, and single trees, for many groups and folds at once.

A model per month, or one for each fold left out of a month, makes many fits over nearly the
same rows. They are fitted side by side: one Spark job grows a level of the current tree of
every model, so a hundred trees take a few hundred short jobs, however many models there are.
A job has no shuffle: only sums by feature value leave the executors, and only for the smaller
side of each split. The other side is what these leave of the node above.

Rows are packed once into blocks that list their non-zero features only. An indicator that is
0 for most rows costs nothing there: its zeros follow from the totals of a node. Gradients are
rounded to whole steps, which makes all sums exact, so the trees do not depend on how the rows
are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thresholds are chosen from about this many rows of a group.
THRESHOLD_ROWS = 10_000
ROWS_PER_BLOCK = 250_000
# A task has at least about this many rows to sum up, or starting it takes longer than its work.
ROWS_PER_TASK = 30_000
STEPS = float(1 << 20)
# One whole number holds both the rows of a slot, in units of this, and the sum of their gradients (at most 4 * STEPS each).
COUNTED = 1 << 42
# Histograms are summed over pieces that stay in a core's cache.
ENTRIES_AT_ONCE = 1 << 16
BLOCK_SCHEMA = "grp string, label binary, fold binary, row binary, start binary"
# A model is named by its group and the fold it was fitted without; None if by all rows.
Key = tuple[str, int | None]


@dataclass
class Bins:
    """Slots of a group's histograms: feature f has slots ``first[f]`` to ``first[f + 1]``, one a bin."""

    cuts: list[np.ndarray]

    def __post_init__(self):
        self.first = np.concatenate([[0], np.cumsum([len(c) + 1 for c in self.cuts])])
        self.zero = self.first[:-1] + [np.searchsorted(c, 0.0) for c in self.cuts]

    def slots(self, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        # Most features are indicators with one cut; only the few others need a search each.
        single = np.array([c[0] if len(c) == 1 else np.inf for c in self.cuts])
        slot = self.first[feature] + (value > single[feature])
        for f, cuts in enumerate(self.cuts):
            if len(cuts) > 1:
                own = feature == f
                slot[own] += np.searchsorted(cuts, value[own])
        return slot


@dataclass
class Tree:
    """Nodes in heap order. Rows of a split node with an entry in slots lo to hi go to ``other``, the rest to ``usual``."""

    lo: np.ndarray
    hi: np.ndarray
    other: np.ndarray
    usual: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        nodes = (2 << depth) - 1
        none = np.zeros(nodes, np.int64)
        return cls(none, none.copy(), np.arange(nodes), np.arange(nodes), np.zeros(nodes))


@dataclass
class BoostedTrees:
    """A fitted model: the first tree counts fully, the others by the learning rate."""

    bins: Bins
    trees: list[Tree]
    gains: np.ndarray
    rate: float

    @property
    def importances(self) -> np.ndarray:
        """Each feature's share of what all splits gained."""
        return self.gains / (self.gains.sum() or 1.0)

    def probability(self, entries: Entries) -> np.ndarray:
        margin = np.zeros(entries.rows)
        for k, tree in enumerate(self.trees):
            margin += (self.rate if k else 1.0) * tree.value[entries.nodes(tree)]
        return 1.0 / (1.0 + np.exp(-2.0 * margin))


class ShareTree(BoostedTrees):
    """One tree alone. Labels count 1 and -1 in the mean of a leaf, which tells its share of label 1."""

    def probability(self, entries: Entries) -> np.ndarray:
        return 0.5 + 0.5 * self.trees[0].value[entries.nodes(self.trees[0])]


class Entries:
    """The non-zero features of some rows, sorted by slot, so that a split reads only its own.

    Those of slot s are in the rows ``row[start[s]:start[s + 1]]``.
    """

    def __init__(self, rows: int, row: np.ndarray, start: np.ndarray):
        self.rows, self.row, self.start = rows, row, start

    @classmethod
    def of(cls, vectors: pa.StructArray, bins: Bins) -> Entries:
        row, feature, value = nonzero(vectors)
        slot = bins.slots(feature, value)
        order = np.argsort(slot, kind="stable")
        return cls(len(vectors), row[order].astype(np.int32), np.searchsorted(slot[order], np.arange(bins.first[-1] + 1)))

    def pieces(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The entries in pieces: the slots in each, its rows, and where in it each slot begins."""
        filled = np.flatnonzero(np.diff(self.start))
        start, found = self.start[filled], []
        for a in range(0, len(self.row), ENTRIES_AT_ONCE):
            own = slice(np.searchsorted(start, a, "right") - 1, np.searchsorted(start, a + ENTRIES_AT_ONCE))
            found.append((filled[own], self.row[a : a + ENTRIES_AT_ONCE].astype(np.int64), np.maximum(start[own] - a, 0)))
        return found

    def nodes(self, tree: Tree) -> np.ndarray:
        """The node of the tree in which each row ends."""
        node = np.zeros(self.rows, np.int64)
        first = 0
        while first < len(tree.value):
            moves = []
            for n in range(first, 2 * first + 1):
                if tree.hi[n] > tree.lo[n]:
                    own = self.row[self.start[tree.lo[n]] : self.start[tree.hi[n]]]
                    moves.append((own[node[own] == n], tree.other[n]))
            if not moves:
                break
            node = tree.usual[node]
            for own, child in moves:
                node[own] = child
            first = 2 * first + 1
        return node


def nonzero(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every non-zero component of unwrapped ML vectors, dense or sparse."""
    values, indices = vectors.field("values"), vectors.field("indices")
    length = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), length)
    feature = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    sparse = vectors.field("type").to_numpy(zero_copy_only=False) == 0
    feature[sparse[row]] = indices.flatten().to_numpy(zero_copy_only=False)
    value = values.flatten().to_numpy(zero_copy_only=False)
    kept = value != 0
    return row[kept], feature[kept], value[kept]


def thresholds(value: np.ndarray, zeros: int, bins: int) -> np.ndarray:
    """Up to ``bins`` - 1 thresholds between a feature's values, evenly spread over its non-zero rows."""
    known = np.unique(np.append(value, 0.0)) if zeros else np.unique(value)
    between = (known[1:] + known[:-1]) / 2.0
    if len(between) < bins:
        return between
    spread = np.quantile(value, np.linspace(0, 1, bins - 1)[:-1], method="lower")
    # The threshold just below each chosen value; zero keeps one on both sides.
    chosen = np.searchsorted(known, np.append(spread, 0.0) if zeros else spread) - 1
    return between[np.unique(chosen[chosen >= 0])]


def group_bins(rows: DataFrame, bins: int, counts: dict[str, int]) -> dict[str, Bins]:
    """Bins of every group, from an even sample of its rows (``counts``) picked by a hash of their keys."""
    share = F.pmod(F.xxhash64(F.lit("bins"), "file_id", "sheet_row"), F.lit(1 << 30)) / float(1 << 30)
    most = F.create_map(*[F.lit(x) for g, n in counts.items() for x in (g, THRESHOLD_ROWS / n)])
    sample = rows.filter(share < F.element_at(most, F.col("grp"))).select("grp", F.unwrap_udt("features").alias("v")).toArrow()
    found = {}
    for g in counts:
        own = pa.concat_arrays(sample.filter(pc.equal(sample["grp"], g))["v"].chunks)
        _, feature, value = nonzero(own)
        size = max(pc.max(own.field("size")).as_py() or 0, pc.max(own.field("values").value_lengths()).as_py() or 0)
        order = np.argsort(feature, kind="stable")
        parts = np.split(value[order], np.searchsorted(feature[order], np.arange(1, size)))
        found[g] = Bins([thresholds(v, len(own) - len(v), bins) for v in parts])
    return found


def _packer(bins: dict[str, Bins]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        for g in pc.unique(table["grp"]).to_pylist():
            own = table.filter(pc.equal(table["grp"], g)).combine_chunks()
            entries = Entries.of(own["v"].chunk(0), bins[g])
            label, fold = (own[c].to_numpy().astype(np.int8) for c in ("label", "fold"))
            yield pa.RecordBatch.from_pydict(
                {"grp": [g]} | {k: [v.tobytes()] for k, v in (("label", label), ("fold", fold), ("row", entries.row), ("start", entries.start))}
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= ROWS_PER_BLOCK:
                yield from packed(waiting)
                waiting = []
        if waiting:
            yield from packed(waiting)

    return pack


@dataclass
class Block:
    """Some rows of one group, with each model's score of them so far."""

    group: str
    label: np.ndarray
    fold: np.ndarray
    entries: Entries
    margins: dict[Key, np.ndarray]

    def advanced(self, rate: float, trees: dict[Key, Tree]) -> Block:
        margins = {k: m + rate * trees[k].value[self.entries.nodes(trees[k])] for k, m in self.margins.items()}
        return Block(self.group, self.label, self.fold, self.entries, margins)

    def sums(self, growing: dict[Key, Tree], wanted: dict[Key, list[int]], first_tree: bool) -> Iterator[tuple[tuple[Key, int], bytes, np.ndarray]]:
        """For the wanted nodes of every model: which slots have rows, and the packed sums of these and of the whole node."""
        pieces = self.entries.pieces()
        sign = self.label * 2.0 - 1.0
        for key, margin in self.margins.items():
            if not wanted[key]:
                continue
            gradient = STEPS * (sign if first_tree else 4.0 * sign / (1.0 + np.exp(2.0 * sign * margin)))
            packed = (np.rint(gradient).astype(np.int64) + COUNTED) * (self.fold != (-1 if key[1] is None else key[1]))
            node = self.entries.nodes(growing[key])
            for n in wanted[key]:
                own = packed * (node == n) if n else packed
                sums = np.zeros(len(self.entries.start), np.int64)
                sums[-1] = own.sum()
                if sums[-1]:
                    for slots, row, first in pieces:
                        sums[slots] += np.add.reduceat(own[row], first)
                    yield (key, n), np.packbits(sums != 0).tobytes(), sums[sums != 0]


def unpacked(filled: bytes, packed: np.ndarray, slots: int) -> np.ndarray:
    """Rows and gradients by slot, and of the whole node at the end."""
    sums = np.zeros((2, slots + 1))
    rows = (packed + COUNTED // 2) // COUNTED
    sums[:, np.unpackbits(np.frombuffer(filled, np.uint8), count=slots + 1).astype(bool)] = rows, packed - rows * COUNTED
    return sums


def best_split(sums: np.ndarray, bins: Bins, least: int = 1) -> tuple[float, int, int, int, bool, float, float, float, bool]:
    """(gain, feature, lo, hi, whether these slots go right, mean of the node, of its left and of its right side, whether the left one is smaller).

    Both sides keep at least ``least`` rows.
    """
    hist, whole = sums[:, :-1].copy(), sums[:, -1]
    # Zeros are not listed: they are what a feature's other slots leave of the node.
    hist[:, bins.zero] += whole[:, None] - np.add.reduceat(hist, bins.first[:-1], axis=1)
    running = np.concatenate([np.zeros((2, 1)), np.cumsum(hist, axis=1)], axis=1)
    left = running[:, 1:] - np.repeat(running[:, bins.first[:-1]], np.diff(bins.first), axis=1)
    right = whole[:, None] - left
    parts = (left[0] >= least) & (right[0] >= least)
    gain = np.full(len(parts), -1.0)
    gain[parts] = left[1, parts] ** 2 / left[0, parts] + right[1, parts] ** 2 / right[0, parts] - whole[1] ** 2 / whole[0]
    k = int(np.argmax(gain))
    mean = whole[1] / whole[0] / STEPS
    if gain[k] <= 1e-9 * STEPS**2:
        return 0.0, 0, 0, 0, True, mean, mean, mean, True
    f = int(np.searchsorted(bins.first, k, side="right")) - 1
    zero_left = bins.zero[f] <= k
    lo, hi = (k + 1, bins.first[f + 1]) if zero_left else (bins.first[f], k + 1)
    means = left[1, k] / left[0, k] / STEPS, right[1, k] / right[0, k] / STEPS
    return float(gain[k]), f, int(lo), int(hi), bool(zero_left), mean, *means, bool(left[0, k] <= right[0, k])


def fit_boosted_trees(
    rows: DataFrame, group: str = "month", folds: int | None = None, trees: int = 100, depth: int = 3, rate: float = 0.1, bins: int = 64, least: int = 1
) -> dict[Key, BoostedTrees]:
    """Boosted trees on the logistic loss for every group or, with ``folds``, for each fold left out of it.

    ``rows`` have the group, file_id, sheet_row, a 0/1 label, fold and a features vector.
    """
    context = rows.sparkSession.sparkContext
    rows = rows.withColumn("grp", F.col(group))
    counts = {r["grp"]: r["count"] for r in rows.groupBy("grp").count().collect()}
    found = group_bins(rows, bins, counts)
    models: list[Key] = [(g, f) for g in sorted(found) for f in (range(folds) if folds else [None])]
    fitted = {key: BoostedTrees(found[key[0]], [], np.zeros(len(found[key[0]].cuts)), rate) for key in models}

    def block(r) -> Block:
        label, fold = np.frombuffer(r["label"], np.int8), np.frombuffer(r["fold"], np.int8)
        entries = Entries(len(label), np.frombuffer(r["row"], np.int32), np.frombuffer(r["start"], np.int64))
        return Block(r["grp"], label, fold, entries, {key: np.zeros(len(label)) for key in models if key[0] == r["grp"]})

    tasks = min(context.defaultParallelism, 1 + sum(counts.values()) // ROWS_PER_TASK)
    dealt = rows.select("grp", "label", "fold", F.unwrap_udt("features").alias("v")).repartition(tasks)
    state = dealt.mapInArrow(_packer(found), BLOCK_SCHEMA).rdd.map(block).persist(StorageLevel.MEMORY_AND_DISK)
    older = None
    for number in range(trees):
        growing = {key: Tree.empty(depth) for key in models}
        wanted, above = {key: [0] for key in models}, {}
        for _ in range(depth):
            above = _level(state, growing, wanted, number == 0, found, above)
            wanted = {key: [] for key in models}
            for (key, n), sums in above.items():
                gain, feature, lo, hi, to_right, mean, left, right, left_smaller = best_split(sums, found[key[0]], least)
                tree = growing[key]
                tree.value[n] = mean
                if gain > 0:
                    tree.lo[n], tree.hi[n] = lo, hi
                    tree.usual[n], tree.other[n] = (2 * n + 1, 2 * n + 2) if to_right else (2 * n + 2, 2 * n + 1)
                    tree.value[2 * n + 1], tree.value[2 * n + 2] = left, right
                    fitted[key].gains[feature] += gain
                    wanted[key].append(2 * n + 1 if left_smaller else 2 * n + 2)
            if older is not None:
                older.unpersist()
                older = None
        for key in models:
            fitted[key].trees.append(growing[key])
        # The next job computes the new scores of all rows from the old ones, which are dropped after it.
        older, state = state, _advanced(state, rate if number else 1.0, growing)
    for rdd in (older, state):
        if rdd is not None:
            rdd.unpersist()
    return fitted


def fit_share_trees(rows: DataFrame, group: str = "month", folds: int | None = None, depth: int = 4, least: int = 50) -> dict[Key, BoostedTrees]:
    """A single classification tree (Gini impurity) for every group or fold, with ``least`` rows a leaf.

    On labels of 1 and -1 the squared error, which the first boosted tree lowers, is twice the Gini impurity.
    """
    fitted = fit_boosted_trees(rows, group, folds, trees=1, depth=depth, least=least)
    return {key: ShareTree(model.bins, model.trees, model.gains, model.rate) for key, model in fitted.items()}


def _advanced(state, rate, trees):
    return state.map(lambda b: b.advanced(rate, trees)).persist(StorageLevel.MEMORY_AND_DISK)


def _level(state, growing, wanted, first_tree, bins, above) -> dict[tuple[Key, int], np.ndarray]:
    """The sums of every node on a level, in one job for the wanted ones; those beside them follow from the level above."""
    sums: dict[tuple[Key, int], np.ndarray] = {}
    if any(wanted.values()):
        for (key, n), filled, packed in state.flatMap(lambda b: b.sums(growing, wanted, first_tree)).collect():
            sums[key, n] = sums.get((key, n), 0.0) + unpacked(filled, packed, bins[key[0]].first[-1])
    beside = {(key, n + 1 if n % 2 else n - 1): above[key, (n - 1) // 2] - own for (key, n), own in sums.items() if n}
    return sums | beside


def boosted_probability(models: dict[Key, BoostedTrees], group: Column, fold: Column | None = None, features: str = "features") -> Column:
    """The probability of label 1 by the model of each row's group and, if given, of the fold it is in."""

    @F.arrow_udf("double")
    def probability(groups: pa.Array, folds: pa.Array, vectors: pa.Array) -> pa.Array:
        p = np.zeros(len(groups))
        for key, model in models.items():
            fold_is = pc.is_null(folds) if key[1] is None else pc.equal(folds, key[1])
            own = np.flatnonzero(pc.fill_null(pc.and_(pc.equal(groups, key[0]), fold_is), False).to_numpy(zero_copy_only=False))
            if len(own):
                p[own] = model.probability(Entries.of(vectors.take(pa.array(own)), model.bins))
        return pa.array(p)

    return probability(group, F.lit(None).cast("int") if fold is None else fold, F.unwrap_udt(features))
