"""Remove word sequences that occur more than once in the corpus.

Every run of ``length`` words holds one whole block of a document that is cut into blocks of
half that length. First all blocks are looked up among the rolling windows of the same size of
the whole corpus. A repeated run must touch a block that is found there, so only runs around
such blocks are compared in full; neighbouring repeated runs make up the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadfunnel.llm.common import read_documents, staged
from leadfunnel.llm.packs import PACKED, buckets_for, dump, known, load, numbered, pack_documents, recurring
from leadfunnel.llm.tokens import Slab, covered, slabs, window_hashes


def rolling(slab: Slab, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, word position and document of every run of ``length`` words."""
    start, document = slab.windows(length)
    return window_hashes(slab.hashes(), length)[start], start, document


def block_windows(batch: pa.RecordBatch, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all rolling windows, and which of them are blocks of the reference grid."""
    hashes, asked = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for slab in slabs(batch.column("text")):
        values, start, document = rolling(slab, block)
        hashes.append(values)
        asked.append((start - slab.words[document]) % block == 0)
    return np.concatenate(hashes), np.concatenate(asked)


def runs_around(slab: Slab, marks: list[np.ndarray], length: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word position of every run that holds a marked block of its document."""
    values, start, document = rolling(slab, length)
    blocks = np.concatenate([slab.words[i] + block * own for i, own in enumerate(marks)]).astype(np.int64)
    hit = covered(len(slab.starts), np.maximum(blocks - (length - block), 0), length - block + 1)[start]
    return values[hit], start[hit]


def kept_words(slab: Slab, removed: np.ndarray) -> list[str]:
    """The words left of each document, joined by single spaces."""
    stay = ~removed
    sizes = slab.ends[stay] - slab.starts[stay] + 1
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(slab.starts[stay] - (ends - sizes), sizes)
    out = np.append(slab.data, np.uint8(0x20))[source]
    out[ends - 1] = 0x20
    cuts = np.append(0, ends)[np.append(0, np.cumsum(stay))[slab.words]]
    return [out[a : max(a, b - 1)].tobytes().decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and the text that is left.

    Words are runs of characters other than ASCII white space. A word goes when it lies in a run
    of ``length`` words that also starts at any other place, in the same or another document;
    runs are judged on the texts as given. The words left are joined by single spaces. Null and
    empty texts have no words; texts shorter than a run are kept; repeated rows count as
    documents of their own, so long texts in them vanish; other columns are ignored.
    """
    block = (length + 1) // 2
    packs = pack_documents(docs.select("doc_id", "text"))
    buckets = buckets_for(packs)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, marks = load(batch.column("content")[i]), []
                for slab in slabs(own.column("text")):
                    values, start, document = rolling(slab, block)
                    grid = (start - slab.words[document]) % block == 0
                    values, start, document = values[grid], start[grid], document[grid]
                    hit = known(values, batch.column("found")[i], np.uint32)
                    number = (start[hit] - slab.words[document[hit]]) // block
                    marks += np.split(number.astype(np.int32), np.searchsorted(document[hit], np.arange(1, slab.size)))
                own = own.append_column("marks", pa.array(marks, pa.list_(pa.int32())))
                open_rows = pa.array([len(found) > 0 for found in marks], pa.bool_())
                halves = [(own.filter(open_rows), False), (own.filter(pc.invert(open_rows)), True)]
                halves = [(dump(half), done) for half, done in halves if len(half)]
                if halves:
                    yield pa.RecordBatch.from_arrays([pa.array([half for half, _ in halves], pa.binary()), pa.array([done for _, done in halves])], ["content", "done"])

    marked = recurring(packs, partial(block_windows, block=block), buckets, np.uint32)
    sorted_out = staged(marked.mapInArrow(mark, f"{PACKED}, done boolean"), "marked")

    def runs_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        marks = [np.asarray(found) for found in batch.column("marks").to_numpy(zero_copy_only=False)]
        hashes = [np.zeros(0, np.uint64)]
        for slab in slabs(batch.column("text")):
            hashes.append(runs_around(slab, marks[slab.first : slab.first + slab.size], length, block)[0])
        hashes = np.concatenate(hashes)
        return hashes, np.ones(len(hashes), bool)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = load(batch.column("content")[i])
                for slab in slabs(own.column("text")):
                    start = np.zeros(0, np.int64)
                    if batch.column("found")[i].is_valid:
                        values, start, _ = rolling(slab, length)
                        start = start[known(values, batch.column("found")[i])]
                    removed = covered(len(slab.starts), start, length)
                    lost = np.diff(np.append(0, np.cumsum(removed))[slab.words])
                    columns = [pa.array(np.diff(slab.words)), pa.array(lost), pa.array(kept_words(slab, removed), pa.string())]
                    yield pa.RecordBatch.from_arrays([own.column("doc_id").slice(slab.first, slab.size), *columns], ["doc_id", "n_words", "n_removed", "text"])

    repeated = recurring(numbered(sorted_out.filter("not done")), runs_of, buckets)
    whole = sorted_out.filter("done").select("content", F.lit(None).cast("array<binary>").alias("found"))
    schema = StructType([docs.schema["doc_id"]]).add("n_words", "long").add("n_removed", "long").add("text", "string")
    return repeated.select("content", "found").unionByName(whole).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove runs of 35 words that the corpus holds more than once; the text left as a digest."""
    left = remove_repeats(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
