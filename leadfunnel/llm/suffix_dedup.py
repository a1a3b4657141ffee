"""Remove byte strings that occur more than once in the corpus, by suffix order.

Suffixes can only be compared where they stand together. Every string of ``length`` bytes is
therefore dealt by its anchor, the smallest hash among its 32-byte pieces: equal strings have
equal anchors. Strings whose anchor occurs once in the corpus are unique. The others are sent
to buckets as short passages, each different passage once per pack of documents, and every
bucket finds the repeats in its passages on their Burrows-Wheeler transform.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadfunnel.llm.bwt import SEPARATOR, repeated_starts
from leadfunnel.llm.common import gives_memory_back, read_documents, staged
from leadfunnel.llm.packs import PACKED, buckets_for, dump, known, load, numbered, pack_documents, recurring
from leadfunnel.llm.tokens import SLAB_BYTES, covered, mix, span_hashes, text_bytes

PIECE = 32
PASSAGE_BUCKETS = 8  # passage buckets for each bucket of hashes: a transform takes about 70 times its text


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring string starts with the same anchor: anchor, first start, end of starts.

    Only strings inside one document count. ``data`` holds whole documents end to end.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = np.empty(len(data) - 7, np.uint64)
    for i in range(8):
        part = data[i : i + (len(data) - i) // 8 * 8]
        wide[i::8] = np.frombuffer(part.tobytes(), np.uint64)
    hashes = wide[: len(data) - PIECE + 1].copy()
    for i in range(8, PIECE, 8):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
        hashes += wide[i : len(data) - PIECE + 1 + i]
    hashes = mix(hashes)
    span, lowest = 1, hashes
    pieces = length - PIECE + 1
    while span * 2 <= pieces:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if pieces > span:
        lowest = np.minimum(lowest[: span - pieces], lowest[pieces - span :])
    # A string that starts at its anchor is the last of a run: with the same anchor after it, the
    # text repeats itself, and that is another place.
    new = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (hashes[: len(lowest) - 1] == lowest[:-1]), [True]])
    new[offsets[offsets < len(lowest)]] = True
    beyond = np.maximum(offsets[1:] - length + 1, offsets[:-1])  # strings starting here leave their document
    new[beyond[beyond < len(lowest)]] = True
    edges = np.flatnonzero(new)
    first, end = edges[:-1], edges[1:]
    owner = np.searchsorted(offsets, first, side="right") - 1
    inside = first + length <= offsets[owner + 1]
    return lowest[first[inside]], first[inside], end[inside]


def document_runs(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slabs of whole documents: number of the first, bytes, offsets and their anchor runs."""
    data, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLAB_BYTES, side="right")) - 1)
        own, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        yield low, own, bounds, *anchor_runs(own, bounds, length)
        low = high


def passages(batch: pa.RecordBatch, length: int, buckets: int) -> tuple[np.ndarray, ...]:
    """The different passages of a pack, by bucket.

    A passage is the text of all strings of one run. Returned are the text of the pack, start,
    size and bucket of each passage, how often it occurs, and for each run in the pack its
    passage, its document and its start there.
    """
    data, offsets = text_bytes(batch.column("text"))
    runs = [np.asarray(found, np.int64).reshape(-1, 3) for found in batch.column("runs").to_numpy(zero_copy_only=False)]
    owner = np.repeat(np.arange(len(runs)), [len(own) for own in runs])
    anchor, first, end = np.concatenate([*runs, np.zeros((0, 3), np.int64)]).T
    start, stop = offsets[owner] + first, offsets[owner] + end - 1 + length
    content = span_hashes(data.astype(np.uint64) + np.uint64(0x51ED27), start, stop)
    bucket = (mix(anchor.view(np.uint64) + np.uint64(9)) >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)
    order = np.lexsort((content, bucket))
    new = np.ones(len(order), bool)
    new[1:] = (content[order][1:] != content[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
    passage = np.empty(len(order), np.int64)
    passage[order] = np.cumsum(new) - 1
    one = order[new]
    return data, start[one], (stop - start)[one], bucket[one], content[one], np.bincount(passage, minlength=len(one)), passage, owner, first


def repeated_in_bucket(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], length: int) -> list[np.ndarray]:
    """For each pack (text, sizes, content hashes, counts): which strings of its passages repeat."""
    sizes, content, counts = (np.concatenate([row[i] for row in rows]) for i in (1, 2, 3))
    unique, one, passage = np.unique(content, return_index=True, return_inverse=True)
    count = np.bincount(passage, counts)
    text = np.concatenate([row[0] for row in rows])
    start = np.cumsum(sizes) - sizes
    # All different passages, each closed by a separator, which no string of a text can hold.
    width = sizes[one] + 1
    place = np.cumsum(width) - width
    source = np.arange(width.sum()) + np.repeat(start[one] - place, width)
    joined = np.append(text, np.uint8(SEPARATOR))[source]
    joined[place + width - 1] = SEPARATOR
    repeated = repeated_starts(joined, length) | np.repeat(count > 1, width)
    strings = sizes - length + 1
    take = np.arange(strings.sum()) + np.repeat(place[passage] - (np.cumsum(strings) - strings), strings)
    cuts = np.cumsum([int((row[1] - length + 1).sum()) for row in rows])[:-1]
    return np.split(repeated[take], cuts)


def whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Extend removed bytes to all bytes of their characters."""
    if not removed.any():
        return removed
    first = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_or.reduceat(removed, first), np.diff(np.append(first, len(data))))


def remove_repeats(docs: DataFrame, length: int = 200, carry: tuple[str, ...] = ("doc_id",), characters: bool = False) -> DataFrame:
    """One row per row of ``docs``: n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    A byte of the UTF-8 text goes when it lies in a string of ``length`` bytes that also starts
    anywhere else, in the same or another document; strings are judged on the texts as given
    and never cross documents. ``n_spans`` counts the maximal runs removed. A cut may fall
    inside a character, so the rest is binary; with ``characters``, a character that is cut goes
    altogether and the rest is valid UTF-8. ``carry`` names columns to return as well. A null text counts as empty; repeated rows are
    documents of their own; other columns are ignored. ``length`` must be 64 or more.
    """
    if length < 2 * PIECE:
        raise ValueError(f"length must be at least {2 * PIECE}")
    packs = pack_documents(docs.select(*dict.fromkeys([*carry, "text"])))
    buckets = buckets_for(packs)
    passage_buckets = PASSAGE_BUCKETS * buckets

    def anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = np.concatenate([np.zeros(0, np.uint64), *[mix(anchor) for _, _, _, anchor, _, _ in document_runs(batch.column("text"), length)]])
        return found, np.ones(len(found), bool)

    @gives_memory_back
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, runs = load(batch.column("content")[i]), []
                for _, _, offsets, anchor, first, end in document_runs(own.column("text"), length):
                    hit = known(mix(anchor), batch.column("found")[i], np.uint32)
                    owner = np.searchsorted(offsets, first[hit], side="right") - 1
                    rows = np.column_stack([anchor[hit].view(np.int64), first[hit] - offsets[owner], end[hit] - offsets[owner]])
                    runs += [part.ravel() for part in np.split(rows, np.searchsorted(owner, np.arange(1, len(offsets) - 1)))]
                own = own.append_column("runs", pa.array(runs, pa.list_(pa.int64())))
                some = pa.array([len(part) > 0 for part in runs], pa.bool_())
                halves = [(own.filter(some), False), (own.filter(pc.invert(some)), True)]
                halves = [(dump(half), done) for half, done in halves if len(half)]
                if halves:
                    yield pa.RecordBatch.from_arrays([pa.array([half for half, _ in halves], pa.binary()), pa.array([done for _, done in halves])], ["content", "done"])

    @gives_memory_back
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data, start, size, bucket, content, count, _, _, _ = passages(load(batch.column("content")[i]), length, passage_buckets)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=passage_buckets))
                rows = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    text = np.concatenate([data[x : x + n] for x, n in zip(start[a:b], size[a:b], strict=True)])
                    rows.append((int(bucket[a]), batch.column("pack")[i].as_py(), pa.compress(text.tobytes(), "zstd", asbytes=True), size[a:b].tobytes(), content[a:b].tobytes(), count[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), *[pa.binary()] * 4], strict=True)], names)

    @gives_memory_back
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, places = [], []
        for batch in batches:
            for bucket, pack, text, *numbers in zip(*[batch.column(name) for name in names], strict=True):
                size, content, count = (np.frombuffer(part.as_buffer(), kind) for part, kind in zip(numbers, (np.int64, np.uint64, np.int64), strict=True))
                rows.append((np.frombuffer(pa.decompress(text.as_buffer(), int(size.sum()), "zstd"), np.uint8), size, content, count))
                places.append((pack.as_py(), bucket.as_py()))
        found = [np.packbits(part).tobytes() for part in repeated_in_bucket(rows, length)]
        yield pa.RecordBatch.from_arrays([pa.array([pack for pack, _ in places]), pa.array([bucket for _, bucket in places]), pa.array(found, pa.binary())], ["pack", "bucket", "repeated"])

    @gives_memory_back
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = load(batch.column("content")[i])
                data, offsets = text_bytes(own.column("text"))
                removed = np.zeros(len(data), bool)
                if batch.column("found")[i].is_valid:
                    _, _, size, bucket, _, _, passage, owner, first = passages(own, length, passage_buckets)
                    strings = size - length + 1
                    total = np.bincount(bucket, strings, passage_buckets).astype(np.int64)
                    bits = {part["bucket"].as_py(): part["repeated"].as_buffer() for part in batch.column("found")[i].values}
                    repeated = np.concatenate([np.unpackbits(np.frombuffer(bits[b], np.uint8), count=total[b]) for b in np.flatnonzero(total)]).astype(bool)
                    place = (np.cumsum(strings) - strings)[passage]
                    each = strings[passage]
                    shift = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                    hit = repeated[np.repeat(place, each) + shift]
                    removed = covered(len(data), (np.repeat(offsets[owner] + first, each) + shift)[hit], length)
                if characters:
                    removed = whole_characters(data, removed)
                opens = removed.copy()
                opens[1:] &= ~removed[:-1]
                opens[offsets[:-1][offsets[:-1] < len(data)]] |= removed[offsets[:-1][offsets[:-1] < len(data)]]
                lost, spans = (np.diff(np.append(0, np.cumsum(part))[offsets]) for part in (removed, opens))
                left = data[~removed]
                cuts = offsets - np.append(0, np.cumsum(removed))[offsets]
                kept = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(left.tobytes())])
                yield pa.RecordBatch.from_arrays([*[own.column(name) for name in carry], pa.array(np.diff(offsets)), pa.array(lost), pa.array(spans), kept], [*carry, "n_bytes", "n_removed", "n_spans", "kept"])

    names = ["bucket", "pack", "text", "size", "content", "count"]
    marked = recurring(packs, anchors, buckets, np.uint32).mapInArrow(mark, f"{PACKED}, done boolean")
    marked = staged(marked, "marked")
    open_packs = numbered(marked.filter("not done"))
    sent = open_packs.mapInArrow(send, "bucket long, pack long, text binary, size binary, content binary, count binary")
    answered = sent.groupBy("bucket").applyInArrow(find, "pack long, bucket long, repeated binary")
    found = answered.groupBy("pack").agg(F.collect_list(F.struct("bucket", "repeated")).alias("found"))
    repeated = open_packs.join(found, "pack", "left").select("content", "found")
    whole = marked.filter("done").select("content", F.lit(None).cast("array<struct<bucket: bigint, repeated: binary>>").alias("found"))
    schema = StructType([docs.schema[name] for name in carry])
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    return repeated.unionByName(whole).mapInArrow(cut, schema)


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 200 bytes that the corpus holds more than once; the rest as a digest."""
    left = remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
