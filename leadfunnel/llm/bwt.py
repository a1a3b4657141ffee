"""Repeated strings of a minimum length from a Burrows-Wheeler transform.

Common prefixes of neighbouring suffixes are derived in order of increasing length: the
interval of every string w in suffix order is extended backwards to the intervals of cw, level
by level, and the first level that ends an interval at a boundary is the common prefix there.
The expansion stops at the minimum length; what has no value by then shares at least as much.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 0xFF  # never part of UTF-8


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all rotations of text, sorted by their first ``depth`` bytes or more,
    and the first eight bytes of each as a number.
    """
    n = len(text)
    wide = np.concatenate([text, np.resize(text, 8)])
    heads = np.empty(n, np.uint64)
    for i in range(8):  # eight interleaved views of the text, read eight bytes at a time
        part = wide[i : i + (n + 7 - i) // 8 * 8]
        heads[i::8] = np.frombuffer(part.tobytes(), ">u8")[: len(heads[i::8])]
    order = np.argsort(heads)
    heads = heads[order]
    new = np.concatenate([[True], heads[1:] != heads[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    length = 8
    while length < depth and len(tied):
        rows = order[tied]
        key = rank[rows] << 32 | rank[(rows + length) % n]
        by = np.argsort(key)
        rows, key = rows[by], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        order[tied] = rows
        rank[rows] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        tied = tied[~(new & np.append(new[1:], True))]  # only rows like another one can still move
        length *= 2
    return order, heads


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """True where a string of ``length`` (8 or more) bytes starts that also starts elsewhere."""
    n = len(text)
    if n < 2:
        return np.zeros(n, bool)
    order, heads = suffix_order(text, length)
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    step = place[order - 1]  # where a row goes when its text is extended to the left
    first = text[order]
    # Common prefixes under eight bytes can be read off the heads; known[i] is about rows i - 1 and i.
    change = np.concatenate([[np.uint64(1 << 63)], heads[1:] ^ heads[:-1], [np.uint64(1 << 63)]])
    known = change != 0
    # The search goes on from the eight-byte strings whose interval ends at a prefix of seven.
    edges = np.flatnonzero(known)
    fresh = change[edges[1:]] < 256
    size = np.diff(edges)
    rows = np.flatnonzero(np.repeat(fresh, size)).astype(np.int32)
    interval = np.repeat(np.arange(len(size), dtype=np.int32), size)[rows]
    for _ in range(8, length):
        if not len(rows):
            break
        rows = step[rows]
        by = np.argsort(rows)
        rows, interval = rows[by], interval[by]
        letter = first[rows]
        ends = np.flatnonzero(np.append((interval[1:] != interval[:-1]) | (rows[1:] != rows[:-1] + 1) | (letter[1:] != letter[:-1]), True))
        after = rows[ends] + 1
        fresh = ~known[after]
        known[after] = True
        size = np.diff(ends, prepend=-1)
        stay = np.repeat(fresh, size)
        rows, interval = rows[stay], np.repeat(np.arange(len(ends), dtype=np.int32), size)[stay]
    out = np.zeros(n, bool)
    out[order] = ~known[:-1] | ~known[1:]
    return out
