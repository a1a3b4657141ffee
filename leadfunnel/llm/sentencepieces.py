"""Sample segmentations of texts into SentencePiece pieces, and decode them again.

A text is a chain of segments, cut only where no piece of the model can span the border (mostly
words with the space before them), each with a lattice of the pieces that fit. Distinct
segmentations of the whole text are drawn without replacement by Gumbel top-k: partial
segmentations wait in a queue, ordered by the highest perturbed log probability below them, and
the best one is extended first, as in an A* search. Once a partial segmentation is so unlikely
that no second draw could share it, the rest of its text is drawn at once. All draws are seeded
by the row's key, so they can be repeated.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from leadfunnel.llm.common import gives_memory_back, read_documents
from leadfunnel.llm.tokens import mix, span_hashes, text_bytes

SPACE, NEWLINE = 0x20, 0x0A
BATCH_BYTES = 1 << 19  # texts that share one lattice of their different segments
LONG_SEGMENT = 48  # bytes; longer segments are searched for more borders that no piece spans
SHARED = -16.0  # a partial segmentation less likely than exp(SHARED) is taken to be drawn once at most
FLATTEN = 0.4
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class Pieces:
    """The pieces of a model as bytes, with a space for each word mark."""

    texts: list[bytes]
    numbers: np.ndarray  # model id of each text
    single: np.ndarray  # id of the piece for each single byte
    size: int

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        single = np.zeros(256, np.int32)
        for i in ids:
            if model.is_byte(i):
                single[int(model.id_to_piece(i)[3:5], 16)] = i
        return cls([model.id_to_piece(i).replace("▁", " ").encode() for i in plain], np.array(plain, np.int32), single, len(ids))

    @cached_property
    def index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Sorted hashes, their ids, a bitmap of hash tops that sorts out most misses, longest piece."""
        data, offsets = text_bytes(pa.array(self.texts, pa.binary()))
        hashes = piece_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        tops = np.zeros(1 << 20, bool)
        tops[(hashes >> np.uint64(44)).astype(np.int64)] = True
        return hashes[order], self.numbers[order], tops, int(np.diff(offsets).max())

    @cached_property
    def joined(self) -> np.ndarray:
        """True for each two bytes that stand side by side in some piece."""
        table = np.zeros((256, 256), bool)
        for text in self.texts:
            table[list(text[:-1]), list(text[1:])] = True
        return table

    @cached_property
    def weights(self) -> np.ndarray:
        """Weight of each id: pieces learnt earlier are more frequent, about as 1 / rank.

        The power flattens the distribution, so that samples differ (subword regularisation).
        """
        return (np.arange(self.size) + 10.0) ** -FLATTEN

    @cached_property
    def table(self) -> pa.Array:
        """The bytes of every id."""
        texts = [b""] * self.size
        for i, text in zip(self.numbers, self.texts, strict=True):
            texts[i] = text
        for byte, i in enumerate(self.single):
            texts[i] = bytes([byte])
        return pa.array(texts, pa.large_binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids: their bytes without the space that stands before each text."""
        data, offsets = text_bytes(self.table.take(ids.flatten()))
        cuts = offsets[np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))]
        some = np.diff(cuts) > 0
        data = np.delete(data, cuts[:-1][some])
        cuts = cuts - np.append(0, np.cumsum(some))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts), pa.py_buffer(data)]).cast(pa.string())


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(data.astype(np.uint64) + np.uint64(0x2B992DDFA232), starts, ends)


def find_pieces(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every piece found inside the given segments, shorter pieces first."""
    hashes, numbers, tops, longest = pieces.index
    end = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
    start, stop, ids = [], [], []
    at = np.flatnonzero((data & 0xC0) != 0x80)
    finder = SpanHasher(data.astype(np.uint64) + np.uint64(0x2B992DDFA232))
    for length in range(1, longest + 1):
        at = at[at + length <= end[at]]
        if not len(at):
            break
        values = finder.hashes(at, length)
        hit = np.flatnonzero(tops[(values >> np.uint64(44)).astype(np.int64)])
        place = np.minimum(np.searchsorted(hashes, values[hit]), len(hashes) - 1)
        true = hashes[place] == values[hit]
        start.append(at[hit[true]].astype(np.int32))  # half the memory of the largest arrays here
        stop.append(start[-1] + np.int32(length))
        ids.append(numbers[place[true]])
    start, stop, ids = (np.concatenate([*part, np.zeros(0, np.int32)]) for part in (start, stop, ids))
    return start, stop, ids


def segment_edges(data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Where segments begin, and the end: at texts and at borders that no piece can span.

    Borders are looked for at spaces and newlines, and between all characters of long segments.
    """
    near = (data == SPACE) | (data == NEWLINE)
    near[1:] |= data[:-1] == NEWLINE
    near[0] = False
    at = np.flatnonzero(near)
    begins = np.zeros(len(data) + 1, bool)
    begins[at[~pieces.joined[data[at - 1], data[at]]]] = True
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    size = np.diff(edges)
    long = np.flatnonzero(size > LONG_SEGMENT)
    if not len(long):
        return edges
    bounds = np.append(0, np.cumsum(size[long]))
    place = np.arange(bounds[-1]) + np.repeat(edges[long] - bounds[:-1], size[long])
    start, stop, _ = find_pieces(data[place], bounds, pieces)
    spanning = np.cumsum(np.bincount(start + 1, minlength=len(place) + 1) - np.bincount(stop, minlength=len(place) + 1))[:-1]
    begins[place[(spanning == 0) & ((data[place] & 0xC0) != 0x80)]] = True
    return np.flatnonzero(begins)


@dataclass
class Lattice:
    """All ways on from every byte of some different segments."""

    rows: np.ndarray  # first edge of each byte position, and the end
    target: np.ndarray  # position after the edge, or -1 at the end of the segment
    ids: np.ndarray
    chance: np.ndarray  # probability of the edge from its position
    upto: np.ndarray  # position + cumulative probability, for drawing

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray, pieces: Pieces) -> Lattice:
        n = len(data)
        end = np.repeat(offsets[1:].astype(np.int32), np.diff(offsets))
        start, stop, ids = find_pieces(data, offsets, pieces)
        # Characters without a piece of their own are spelt in bytes.
        first = np.append(np.flatnonzero((data & 0xC0) != 0x80), n)
        whole = np.zeros(n + 1, bool)
        follow = np.zeros(n, np.int64)
        follow[first[:-1]] = first[1:]
        whole[start[follow[start] == stop]] = True
        spelt = np.flatnonzero(np.repeat(~whole[first[:-1]], np.diff(first))).astype(np.int32)
        start, stop, ids = np.concatenate([start, spelt]), np.concatenate([stop, spelt + np.int32(1)]), np.concatenate([ids, pieces.single[data[spelt]]])
        order = np.argsort(start[::-1], kind="stable")  # longer pieces first, they are the likelier ones
        start, stop, ids = start[::-1][order], stop[::-1][order], ids[::-1][order]
        # Total weight of all ways from each position to the end of its segment, last positions first.
        # In logarithms, as segments can be long.
        total = np.zeros(n + 1)
        last = stop == end[start]
        away = end[start] - start
        weight = np.log(pieces.weights)[ids]
        by = np.argsort(away, kind="stable")
        cuts = np.searchsorted(away[by], np.arange(1, int(away.max(initial=0)) + 2))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = by[a:b]
            weight[own] += np.where(last[own], 0.0, total[stop[own]])
            new = np.flatnonzero(np.diff(start[own], prepend=-1))
            total[start[own[new]]] = np.logaddexp.reduceat(weight[own], new) if len(own) else 0
        chance = np.exp(weight - total[start])
        rows = np.searchsorted(start, np.arange(n + 1))
        sums = np.append(0, np.cumsum(chance))
        upto = start + (sums[1:] - sums[rows[start]])
        ends = rows[1:][np.diff(rows) > 0] - 1
        upto[ends] = start[ends] + 1.0
        return cls(rows, np.where(last, -1, stop), ids.astype(np.int32), chance, upto)


class SpanHasher:
    """The hashes of piece_hashes, for many spans of one length at a time."""

    def __init__(self, values: np.ndarray):
        from leadfunnel.llm.tokens import _BASE, _powers

        up, self.down = _powers(_BASE, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix((self.sums[starts + length] - self.sums[starts]) * self.down[starts])


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit seeds."""
    return ((mix(seeds) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


@dataclass
class Drawn:
    """The segmentations drawn from some texts, each as far as it was searched."""

    row: np.ndarray  # text of each draw, ascending; best draws first
    number: np.ndarray  # from 1 in each text
    log_prob: np.ndarray
    segment: np.ndarray  # where the search stopped: the segment, counted over all texts ...
    position: np.ndarray  # ... and the position in the lattice
    heads: list[list[int]]  # ids up to there
    threshold: np.ndarray  # for each text, the perturbed score of the best one not drawn


class Search:
    """Queues of partial segmentations, one queue for each text, searched side by side."""

    def __init__(self, lattice: Lattice, starts: np.ndarray, cuts: np.ndarray, keys: np.ndarray):
        self.lattice, self.keys, self.end = lattice, keys, cuts[1:]
        self.starts = np.append(starts, -1)
        self.scores = np.full((len(keys), 64), -np.inf)
        self.nodes = np.zeros((len(keys), 64), np.int64)
        self.used = np.zeros(len(keys), np.int64)
        size = 64 * len(keys)
        self.log_prob, self.count = np.zeros(size), 0
        self.segment, self.position, self.piece, self.parent = (np.zeros(size, np.int64) for _ in range(4))
        first = -np.log(-np.log(uniform(keys)))
        rows = np.arange(len(keys))
        self.push(rows, rows * 0, first, np.zeros(len(keys)), cuts[:-1], self.starts[cuts[:-1]], rows * 0, rows * 0 - 1)

    def push(self, row, slot, score, log_prob, segment, position, piece, parent) -> None:
        while (place := self.used[row] + slot).max(initial=0) >= self.scores.shape[1]:
            self.scores = np.hstack([self.scores, np.full_like(self.scores, -np.inf)])
            self.nodes = np.hstack([self.nodes, np.zeros_like(self.nodes)])
        self.scores[row, place] = score
        self.nodes[row, place] = self.count + np.arange(len(row))
        self.used += np.bincount(row, minlength=len(self.used))
        end = self.count + len(row)
        for name, new in (("log_prob", log_prob), ("segment", segment), ("position", position), ("piece", piece), ("parent", parent)):
            own = getattr(self, name)
            if end > len(own):
                own = np.concatenate([own, np.zeros(max(len(own), len(row)), own.dtype)])
                setattr(self, name, own)
            own[self.count : end] = new
        self.count = end

    def pop(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and node of the best entry of each of the given queues."""
        at = self.scores[rows].argmax(axis=1)
        score, node = self.scores[rows, at], self.nodes[rows, at]
        self.scores[rows, at] = -np.inf
        return score, node

    def extend(self, row, score, node, log_prob, segment, position, turn: int) -> None:
        """Queue all children, scored so that the best of them has the score above them."""
        a, b = self.lattice.rows[position], self.lattice.rows[position + 1]
        each = b - a
        group = np.repeat(np.arange(len(row)), each)
        first = np.cumsum(each) - each
        slot = np.arange(len(group)) - first[group]
        edge = a[group] + slot
        own = log_prob[group] + np.log(np.maximum(self.lattice.chance[edge], 1e-300))
        noisy = own - np.log(-np.log(uniform(mix(self.keys[row[group]] + np.uint64(turn)) + slot.astype(np.uint64))))
        best = np.maximum.reduceat(noisy, first)[group]
        above = score[group]
        with np.errstate(divide="ignore"):
            gap = above - noisy + np.log1p(-np.exp(noisy - best))
        lowered = np.where(noisy == best, above, above - np.maximum(0.0, gap) - np.log1p(np.exp(-np.abs(gap))))
        target = self.lattice.target[edge]
        done = target < 0
        after = segment[group] + done
        self.push(row[group], slot, lowered, own, after, np.where(done, self.starts[after], target), self.lattice.ids[edge], node[group])


def top_draws(lattice: Lattice, starts: np.ndarray, cuts: np.ndarray, keys: np.ndarray, k: int) -> Drawn:
    """The k segmentations of each text with the highest perturbed log probabilities.

    ``starts`` are the lattice positions of all segments, ``cuts`` the first segment of each text.
    """
    search = Search(lattice, starts, cuts, keys)
    left = np.full(len(keys), k)
    rows, found, turn = np.arange(len(keys)), [], 0
    while len(rows):
        turn += 1
        score, node = search.pop(rows)
        some = score > -np.inf
        rows, score, node = rows[some], score[some], node[some]
        log_prob, segment, position = search.log_prob[node], search.segment[node], search.position[node]
        ended = (segment == search.end[rows]) | (log_prob < SHARED)
        found.append((rows[ended], node[ended]))
        left[rows[ended]] -= 1
        if not ended.all():
            on = ~ended
            search.extend(rows[on], score[on], node[on], log_prob[on], segment[on], position[on], turn)
        rows = rows[left[rows] > 0]
    row, node = (np.concatenate([part[i] for part in found]) for i in (0, 1))
    order = np.argsort(row, kind="stable")
    row, node = row[order], node[order]
    number = np.arange(len(row)) - np.searchsorted(row, row) + 1
    piece, parent = search.piece[: search.count].tolist(), search.parent[: search.count].tolist()
    heads = []
    for at in node.tolist():
        head = []
        while parent[at] >= 0:
            head.append(piece[at])
            at = parent[at]
        heads.append(head[::-1])
    return Drawn(row, number, search.log_prob[node], search.segment[node], search.position[node], heads, search.scores.max(axis=1))


def complete(lattice: Lattice, starts: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw the ways from all given positions to the ends of their segments at once.

    Returned are the ids, how many each start has, and the log probability of each way.
    """
    active, position = np.arange(len(starts)), starts
    counts, log_prob, steps = np.zeros(len(starts), np.int64), np.zeros(len(starts)), []
    while len(active):
        aim = position + uniform(seeds[active] + np.uint64(len(steps) * 0x9E37))
        edge = lattice.rows[position]
        short = np.flatnonzero(lattice.upto[edge] < aim)
        while len(short):  # the last edge of a position is never short
            edge[short] += 1
            short = short[lattice.upto[edge[short]] < aim[short]]
        steps.append((active, lattice.ids[edge]))
        counts[active] += 1
        log_prob[active] += np.log(lattice.chance[edge])
        position = lattice.target[edge]
        more = position >= 0
        active, position = active[more], position[more]
    first = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.int32)
    for step, (active, found) in enumerate(steps):
        ids[first[active] + step] = found
    return ids, counts, log_prob


def sample_texts(texts: pa.Array, keys: np.ndarray, pieces: Pieces, k: int) -> Iterator[tuple[int, int, float, float, np.ndarray]]:
    """Row, sample number, log probability, log inclusion probability and ids of every draw."""
    data, offsets = text_bytes(texts)
    data, offsets = np.insert(data, offsets[:-1], SPACE), offsets + np.arange(len(offsets))
    edges = segment_edges(data, offsets, pieces)
    hashes = piece_hashes(data, edges[:-1], edges[1:])
    _, one, kind = np.unique(hashes, return_index=True, return_inverse=True)
    size = np.diff(edges)[one]
    bounds = np.append(0, np.cumsum(size))
    lattice = Lattice.build(data[np.arange(bounds[-1]) + np.repeat(edges[one] - bounds[:-1], size)], bounds, pieces)
    starts = bounds[kind]
    cuts = np.searchsorted(edges, offsets)
    drawn = top_draws(lattice, starts, cuts, keys, k)
    # The rest of each draw: the segment it stopped in from where it stopped, and all later ones.
    each = cuts[1:][drawn.row] - drawn.segment
    ends = np.cumsum(each)
    where = np.arange(ends[-1]) - np.repeat(ends - each - drawn.segment, each)
    position = starts[where]
    position[(ends - each)[each > 0]] = drawn.position[each > 0]
    own = mix(keys[drawn.row] + drawn.number.astype(np.uint64))
    ids, counts, log_prob = complete(lattice, position, mix(np.repeat(own, each) + (where - np.repeat(cuts[drawn.row], each)).astype(np.uint64)))
    tokens, logs = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(log_prob))
    for i, head in enumerate(drawn.heads):
        a, b = ends[i] - each[i], ends[i]
        total = float(drawn.log_prob[i] + logs[b] - logs[a])
        rest = ids[tokens[a] : tokens[b]]
        yield int(drawn.row[i]), int(drawn.number[i]), total, log_inclusion(total, drawn.threshold[drawn.row[i]]), np.concatenate([np.array(head, np.int32), rest])


def log_inclusion(log_prob: float, threshold: float) -> float:
    """log(1 - exp(-exp(log_prob - threshold))): how likely a segmentation is among those drawn."""
    gap = log_prob - threshold
    return 0.0 if gap > 4 else float(gap) if gap < -30 else math.log(-math.expm1(-math.exp(gap)))


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2, seed: int = 31, copy: Column | None = None, decoded: bool = False) -> DataFrame:
    """k different segmentations of every text, drawn without replacement.

    One row per document and draw: doc_id, sample (from 1), n_tokens, log_prob, log_inclusion
    (the log probability of being among the k drawn) and the model's piece ids in ``tokens``.
    Texts with fewer than k segmentations give all they have; a null or empty text has one, a
    lone space. Draws are seeded by doc_id, so repeated rows repeat their draws, unless ``copy``
    tells them apart. With ``decoded``, a ``text`` column holds what the tokens decode to. Other
    columns are ignored; an empty table gives an empty result.
    """
    pieces = Pieces.load(model_path)

    @gives_memory_back
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            keys = mix(batch.column("key").to_numpy().view(np.uint64))
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + BATCH_BYTES, side="right")) - 1)
                rows, number, log_prob, inclusion, ids = zip(*sample_texts(batch.column("text").slice(low, high - low), keys[low:high], pieces, k), strict=True)
                lengths = np.array([len(own) for own in ids])
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(np.concatenate(ids)))
                doc_ids = batch.column("doc_id").take(pa.array(np.array(rows) + low))
                texts = [pieces.decode(tokens)] if decoded else []
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(number, pa.int32()), pa.array(lengths, pa.int32()), pa.array(log_prob), pa.array(inclusion), tokens, *texts], names)
                low = high

    names = ["doc_id", "sample", "n_tokens", "log_prob", "log_inclusion", "tokens", *(["text"] if decoded else [])]
    schema = StructType([docs.schema["doc_id"]])
    for name, kind in zip(names[1:], [IntegerType(), IntegerType(), DoubleType(), DoubleType(), ArrayType(IntegerType()), StringType()], strict=False):
        schema = schema.add(name, kind)
    key = F.xxhash64(F.lit(seed), "doc_id", *([] if copy is None else [copy]))
    return docs.select("doc_id", "text", key.alias("key")).mapInArrow(sample, schema)


def decode_tokens(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` with a ``text`` column, the exact text that was encoded (null ids: empty)."""
    pieces = Pieces.load(model_path)
    tokens = tokens.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces.decode(batch.column("tokens"))], [*batch.schema.names, "text"])

    return tokens.mapInArrow(decode, StructType([*tokens.schema.fields]).add("text", StringType()))


def document_segmentations(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, with the MD5 digest of the text they decode to.

    The digest equals that of the document's own text. The model defaults to the one in TOKENIZER_DIR.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    tokens = sample_segmentations(read_documents(spark, tables_dir), path, decoded=True)
    return tokens.withColumn("text_md5", F.md5("text")).drop("text")
