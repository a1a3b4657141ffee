"""Words, word hashes and rolling hashes of whole Arrow text columns, computed with NumPy.

A text column is handled as its UTF-8 bytes: all separators used here are ASCII, so byte
classes find exactly the words a regular expression over code points would. Work is done in
slabs of a few megabytes, so memory follows the slab (or one long text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLAB_BYTES = 2 << 20


def byte_class(separators: bytes) -> np.ndarray:
    """A 256-entry table that is True for bytes belonging to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words [^\x20\x09-\x0D]+
SPACED = byte_class(b" \t\n\x0b\x0c\r")
# Words [^\x00-\x2F\x3A-\x60\x7B-\x7F]+: lower-case letters, digits and everything beyond ASCII
ALPHANUMERIC = byte_class(bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
# Upper-case ASCII letters mapped to lower case, all other bytes unchanged
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of base and of its inverse modulo 2**64."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        size = max(1 << 16, 1 << int(n - 1).bit_length())
        both = []
        for factor in (base, pow(base, -1, 2**64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        _POWERS[base] = (both[0], both[1])
    up, down = _POWERS[base]
    return up[:n], down[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """64-bit hashes of values[start:end] for every given span, in time linear in both."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(values: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive values, one for each start."""
    starts = np.arange(max(0, len(values) - length + 1))
    return span_hashes(values, starts, starts + length, base)


@dataclass
class Slab:
    """Some whole documents of a batch: their bytes and the words in them."""

    first: int  # position of the first document in the batch
    data: np.ndarray  # bytes of the texts, end to end
    offsets: np.ndarray  # byte offset of each document, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    words: np.ndarray  # word offset of each document, and the end

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.starts), np.uint64)
        low = 0
        while low < len(out):
            high = max(low + 1, int(np.searchsorted(self.ends, self.starts[low] + SLAB_BYTES)))
            base = self.starts[low]
            piece = _BYTE_CODES[self.data[base : self.ends[high - 1]]]
            out[low:high] = span_hashes(piece, self.starts[low:high] - base, self.ends[low:high] - base)
            low = high
        return out

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.words))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Word position and document of every run of ``length`` words inside one document."""
        document = self.document_of_word()
        start = np.arange(len(document))
        inside = start + length <= self.words[1:][document]
        return start[inside], document[inside]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text or binary column; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slabs(column: pa.Array, classes: np.ndarray = SPACED, lower: bool = False) -> Iterator[Slab]:
    """Cut a text column into slabs of whole documents and find their words."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLAB_BYTES, side="right")) - 1)
        piece = data[offsets[first] : offsets[last]]
        if lower:
            piece = LOWER[piece]
        own = offsets[first : last + 1] - offsets[first]
        starts, ends = word_spans(piece, own, classes)
        yield Slab(first, piece, own, starts, ends, np.searchsorted(starts, own))
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes that stays inside one document."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = classes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """True for every position that lies in one of the runs [start, start + length)."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
