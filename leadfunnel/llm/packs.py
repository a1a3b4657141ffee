"""Ask the whole corpus which hashes of a pack of documents occur anywhere else.

Documents are put into packs of a few megabytes. Each pack sends its hashes, every one once,
to buckets by value, and a bucket sends back those that it has seen at two places. All packs
and all buckets are of like size, however often a passage is repeated: a passage found in a
third of all documents costs one entry for each pack that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.common import staged

PACK_BYTES = 4 << 20
PACKED = "content binary"


def dump(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def load(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(content.as_buffer()).read_next_batch()


def parts(batch: pa.RecordBatch, size: int = PACK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a text column into slices of whole documents of about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + size, side="right")))
        yield batch.slice(low, high - low)
        low = high


def pack_documents(docs: DataFrame) -> DataFrame:
    """All columns of docs, in packs: pack (unique) and content."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([pa.array([dump(part)], pa.binary())], ["content"])

    return staged(numbered(docs.mapInArrow(build, PACKED)), "packs")


def numbered(packs: DataFrame) -> DataFrame:
    return packs.select(F.monotonically_increasing_id().alias("pack"), "content")


def squeeze(values: np.ndarray) -> bytes:
    """Sorted values as gaps, byte by byte, which compresses well."""
    gaps = np.diff(values, prepend=values.dtype.type(0))
    return gaps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def expand(data: pa.Buffer, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def buckets_for(packs: DataFrame) -> int:
    """Buckets in proportion to the packs, so that a bucket's size does not follow the corpus."""
    return 1 << max(6, (packs.count() // 4).bit_length())


def split_value(hashes: np.ndarray, buckets: int, kind: type) -> np.ndarray:
    """Bucket and value of each hash: the top bits choose the bucket, lower bits are the value."""
    return (hashes >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64), hashes.astype(kind)


def recurring(packs: DataFrame, hashes_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], buckets: int, kind: type = np.uint64) -> DataFrame:
    """pack, content and ``found``: those hashes a pack asks for that occur at two places.

    ``hashes_of`` gives all hashes of a pack, one for each place, and which of them it asks
    for. ``found`` is a list of squeezed values; packs without any are left out of it (null).
    With 32-bit values a few hashes may be found by chance.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                hashes, asked = hashes_of(load(batch.column("content")[i]))
                if not len(hashes):
                    continue
                order = np.argsort(hashes)
                hashes, asked = hashes[order], asked[order]
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                flags = (np.diff(np.append(first, len(hashes))) > 1).astype(np.uint8) | (np.logical_or.reduceat(asked, first).astype(np.uint8) << 1)
                bucket, values = split_value(hashes[first], buckets, kind)
                rows = []
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[b], cuts[b + 1])
                    within = np.argsort(values[own], kind="stable")
                    rows.append((int(b), squeeze(values[own][within]), flags[own][within].tobytes()))
                number, data, marks = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array([batch.column("pack")[i].as_py()] * len(rows), pa.int64()), pa.array(data, pa.binary()), pa.array(marks, pa.binary())], ["bucket", "pack", "data", "flags"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(pack, expand(data.as_buffer(), kind), np.frombuffer(flags.as_buffer(), np.uint8)) for batch in batches for pack, data, flags in zip(batch.column("pack").to_pylist(), batch.column("data"), batch.column("flags"), strict=True)]
        every = np.sort(np.concatenate([values for _, values, _ in rows]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        del every
        out = []
        for pack, values, flags in rows:
            asked = (flags & 2) > 0
            found = values[asked]
            seen = (flags[asked] & 1) > 0
            if len(twice):
                seen = seen | (twice[np.minimum(np.searchsorted(twice, found), len(twice) - 1)] == found)
            if seen.any():
                out.append((pack, squeeze(found[seen])))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in out], pa.int64()), pa.array([x for _, x in out], pa.binary())], ["pack", "found"])

    sent = packs.mapInArrow(send, "bucket long, pack long, data binary, flags binary")
    answered = sent.groupBy("bucket").applyInArrow(answer, "pack long, found binary")
    return packs.join(answered.groupBy("pack").agg(F.collect_list("found").alias("found")), "pack", "left")


def known(hashes: np.ndarray, found: pa.Scalar, kind: type = np.uint64) -> np.ndarray:
    """Which hashes are among those found for the pack."""
    if not found.is_valid or not len(found):
        return np.zeros(len(hashes), bool)
    values = np.unique(np.concatenate([expand(part.as_buffer(), kind) for part in found.values]))
    own = hashes.astype(kind)
    return values[np.minimum(np.searchsorted(values, own), len(values) - 1)] == own
