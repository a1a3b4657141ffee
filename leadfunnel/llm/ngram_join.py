"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents with equal shingle sets are one node. A set can only be similar to another if both
hold a common shingle among their first few, in one global order that puts frequent shingles
last. Nodes with the same size and the same first shingles form a group; groups that share
such a shingle are compared. Members are first compared by the parities of their shingle
counts in a few slots, which rule out most pairs without their texts; the rest are then
verified exactly.

A shingle shared by many groups is worked off in cells of bounded size, so no task ever holds
all of them, and a cell returns a tree of links instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadfunnel.llm.common import read_documents, staged
from leadfunnel.llm.graph import connected_components
from leadfunnel.llm.tokens import Slab, mix, slabs, window_hashes

SKETCH_BITS = 20
SKETCH_PARTS = 64
CELL_MEMBERS = 512


def shingle_sets(slab: Slab, length: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document.

    A text with fewer words than a shingle has its whole word sequence as one shingle.
    """
    hashes = slab.hashes()
    start, document = slab.windows(length)
    values = window_hashes(hashes, length)[start]
    order = np.lexsort((values, document))
    values, document = values[order], document[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (document[1:] != document[:-1])
    values, document = values[new], document[new]
    sets = np.split(values, np.searchsorted(document, np.arange(1, slab.size)))
    sizes = np.diff(slab.words)
    for i in np.flatnonzero((sizes > 0) & (sizes < length)):
        own = hashes[slab.words[i] : slab.words[i + 1]]
        sets[i] = window_hashes(own, len(own)) + np.uint64(len(own))
    return sets


def frequency_sketch(docs: DataFrame, length: int) -> np.ndarray:
    """How often shingles occur in the whole corpus, counted in a fixed number of slots."""
    width = (1 << SKETCH_BITS) // SKETCH_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for slab in slabs(batch.column("text"), lower=True):
                start, _ = slab.windows(length)
                counts += np.bincount(slots(window_hashes(slab.hashes(), length)[start]), minlength=len(counts))
        rows = [part.tobytes() for part in counts.astype(np.int32).reshape(SKETCH_PARTS, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(rows, pa.binary())], ["part", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            for row in batch.column("counts"):
                total += np.frombuffer(row.as_buffer(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((SKETCH_PARTS, width), np.int64)
    for part, counts in docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect():
        out[part] = np.frombuffer(counts, np.int64)
    # Logarithmic steps keep the order independent of small differences and the table small.
    return np.log2(out.ravel() + 1).astype(np.uint8)


def slots(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size must share with any similar one."""
    return -(-percent * size // 100)


def slot_parities(own: np.ndarray) -> bytes:
    """Whether each slot holds an odd number of the shingles; there are at least as many slots."""
    width = max(64, 1 << (len(own) - 1).bit_length())
    counts = np.bincount((own & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def folded(parities: int, width: int, to: int) -> int:
    """The parities of the same shingles in fewer slots."""
    while width > to:
        width //= 2
        parities = (parities >> width) ^ (parities & ((1 << width) - 1))
    return parities


def with_partner(sizes: list[int], parities: list[bytes], percent: int) -> list[bool]:
    """Which of some sets, in order of size, can be similar to another one.

    Where the parities of two sets differ, one of them has a shingle that the other lacks. So the
    number of such slots bounds their similarity from above, and no similar pair is lost.
    """
    numbers, widths = [int.from_bytes(own, "little") for own in parities], [8 * len(own) for own in parities]
    found = [False] * len(sizes)
    for i, size in enumerate(sizes):
        for j in range(i + 1, len(sizes)):
            if 100 * size < percent * sizes[j]:
                break
            if found[i] and found[j]:
                continue
            differ = (numbers[i] ^ folded(numbers[j], widths[j], widths[i])).bit_count()
            if 100 * (size + sizes[j] - differ) >= percent * (size + sizes[j] + differ):
                found[i] = found[j] = True
    return found


def describe(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Per row of docs: doc_id, set size, identity of the set, its first shingles and slot parities."""
    frequency = frequency_sketch(docs, length)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column("text"), lower=True):
                sizes, ids, first, parities = [], [], [], []
                for own in shingle_sets(slab, length):
                    sizes.append(len(own))
                    both = (mix(own + np.uint64(k)).sum(dtype=np.uint64) for k in (1, 2))
                    ids.append(b"".join(int(x).to_bytes(8, "little") for x in both) if len(own) else None)
                    order = np.lexsort((own, frequency[slots(own)]))[: len(own) - needed(len(own), percent) + 1]
                    first.append(own[order].view(np.int64) if len(own) else None)
                    parities.append(slot_parities(own) if len(own) else None)
                own_rows = [batch.column(name).slice(slab.first, slab.size) for name in names[:2]]
                yield pa.RecordBatch.from_arrays([*own_rows, pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(first, pa.list_(pa.int64())), pa.array(parities, pa.binary())], names)

    names = ["doc_id", "text_key", "n_shingles", "set_id", "first", "parities"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(build, f"doc_id {kind}, text_key long, n_shingles long, set_id binary, first array<long>, parities binary")


def candidate_cells(nodes: DataFrame) -> DataFrame:
    """set_id and cell of every node that has to be compared with another one.

    Nodes with equal size and equal first shingles are one group, and groups are what is looked
    up by shingle. Shingles with exactly the same groups behind them stand for the same
    comparisons, so one of them is enough. The members of a frequent shingle are split into
    blocks; every pair of blocks is one cell.
    """
    groups = nodes.groupBy("group").agg(F.first("first").alias("first"), F.count("*").alias("size"))
    postings = groups.select("group", "size", F.explode("first").alias("shingle"))
    lists = postings.groupBy("shingle").agg(
        F.sum("size").alias("members"),
        F.sum(F.xxhash64("group").cast("decimal(38,0)")).alias("check"),
        F.min("group").alias("lowest"),
    )
    chosen = lists.filter("members > 1").groupBy("members", "check", "lowest").agg(F.min("shingle").alias("shingle"))
    chosen = chosen.select("shingle", F.ceil(F.col("members") / CELL_MEMBERS).cast("int").alias("blocks"))
    members = postings.join(chosen, "shingle").select("group", "shingle", "blocks").join(nodes.select("group", "set_id"), "group")
    dealt = members.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("set_id", F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))


def of_similar_size(cells: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Cells without the members whose size no other member of the cell comes near enough to.

    A cell has a bounded number of members, so its window is small.
    """
    size = F.col("n_shingles")
    order = Window.partitionBy("cell").orderBy("n_shingles")
    sized = cells.join(nodes.select("set_id", "n_shingles"), "set_id").withColumns({"below": F.lag(size).over(order), "above": F.lead(size).over(order)})
    near = [F.coalesce(100 * small >= percent * large, F.lit(False)) for small, large in ((F.col("below"), size), (size, F.col("above")))]
    return sized.filter(near[0] | near[1]).select("set_id", "cell")


def of_similar_content(cells: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Cells without the members whose slot parities rule out all others of the cell."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sizes, parities = None, [], [], []

        def finish() -> Iterator[tuple[bytes, int]]:
            kept = [own for own, found in zip(ids, with_partner(sizes, parities, percent), strict=True) if found]
            return zip(kept, [cell] * len(kept), strict=True)

        for batch in batches:
            out = []
            for key, own, size, bits in zip(*(batch.column(name).to_pylist() for name in ("cell", "set_id", "n_shingles", "parities")), strict=True):
                if key != cell:
                    out += finish()
                    cell, ids, sizes, parities = key, [], [], []
                ids.append(own)
                sizes.append(size)
                parities.append(bits)
            yield rows(out)
        yield rows(list(finish()))

    def rows(found: list[tuple[bytes, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([own for own, _ in found], pa.binary()), pa.array([cell for _, cell in found], pa.int64())], ["set_id", "cell"])

    described = cells.join(nodes.select("set_id", "n_shingles", "parities"), "set_id")
    return described.repartition("cell").sortWithinPartitions("cell", "n_shingles").mapInArrow(choose, "set_id binary, cell long")


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """set_id and text of one document for each of the given nodes."""
    keyed = docs.select(row_key(F.col("doc_id"), F.xxhash64("text")).alias("row_key"), "text")
    wanted = nodes.select("set_id", row_key(F.col("row.doc_id"), F.col("row.text_key")).alias("row_key"))
    return keyed.join(wanted, "row_key").select("set_id", "text").dropDuplicates(["set_id"])


def links_between(cells: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Links that connect all similar nodes that share a cell.

    First, each node is compared in one of its cells. That connects most groups of copies, and
    cells whose members are all connected by then have nothing to add.
    """
    first = cells.groupBy("set_id").agg(F.min("cell").alias("cell")).select("cell").distinct()
    found = staged(verified_links(cells.join(first, "cell", "left_semi").join(texts, "set_id"), length, percent), "first-links")
    known = connected_components(found).withColumnRenamed("node", "set_id")
    rest = cells.join(first, "cell", "left_anti")
    mixed = rest.join(known, "set_id", "left").groupBy("cell").agg(F.min(F.coalesce("component", "set_id")).alias("a"), F.max(F.coalesce("component", "set_id")).alias("b"))
    rest = rest.join(mixed.filter("a != b").select("cell"), "cell", "left_semi")
    return found.unionByName(verified_links(rest.join(texts, "set_id"), length, percent))


def links_in(members: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between some shingle sets, from exact overlaps."""
    sizes = np.array([len(own) for own in members])
    values, column = np.unique(np.concatenate(members), return_inverse=True)
    row = np.repeat(np.arange(len(members)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(members), len(members)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        table = np.zeros((len(members), min(4096, int(shared.sum()) - low)), np.float32)
        table[row[a:b], column[a:b] - low] = 1
        overlap += table @ table.T
    similar = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    open_rows = np.ones(len(members), bool)
    for root in range(len(members)):
        if not open_rows[root]:
            continue
        open_rows[root], ahead = False, [root]
        while ahead:
            found = np.flatnonzero(similar[ahead.pop()] & open_rows)
            open_rows[found] = False
            ahead += found.tolist()
            yield from ((int(i), root) for i in found)


def verified_links(cells: DataFrame, length: int, percent: int) -> DataFrame:
    """Verify the members of each cell; rows of a cell stand together and are read as a stream.

    Texts are sent rather than shingles, which take more room and hardly compress.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, members = None, [], []

        def finish() -> Iterator[pa.RecordBatch]:
            found = list(links_in(members, percent)) if len(members) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.binary()), pa.array([ids[i] for _, i in found], pa.binary())], ["a", "b"])

        for batch in batches:
            keys, names = batch.column("cell").to_pylist(), batch.column("set_id").to_pylist()
            sets = (own for slab in slabs(batch.column("text"), lower=True) for own in shingle_sets(slab, length))
            for i, key in enumerate(keys):
                if key != cell:
                    yield from finish()
                    cell, ids, members = key, [], []
                ids.append(names[i])
                members.append(next(sets))
        yield from finish()

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(verify, "a binary, b binary")


def components(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, component and component_id of every row of docs.

    ``component`` names the group of linked documents; it is null for texts without shingles.
    """
    sets = staged(describe(docs, length, percent), "shingles")
    same = sets.filter("set_id is not null").groupBy("set_id")
    nodes = same.agg(F.min(F.struct("doc_id", "text_key")).alias("row"), F.min("doc_id").alias("lowest_id"), F.first("first").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("parities").alias("parities"))
    nodes = staged(nodes.withColumn("group", F.xxhash64("n_shingles", "first")), "nodes")
    cells = of_similar_size(candidate_cells(nodes), nodes, percent)
    cells = staged(of_similar_content(cells, nodes, percent), "cells")
    compared = nodes.join(cells.select("set_id").distinct(), "set_id", "left_semi")
    texts = staged(texts_of(docs, compared), "compared")
    linked = connected_components(links_between(cells, texts, length, percent))
    named = nodes.select("set_id", "lowest_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    lowest = named.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    named = named.join(lowest, "component").select("set_id", "component", "component_id")
    found = sets.select("doc_id", "text_key", "n_shingles", "set_id").join(named, "set_id", "left")
    own = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_key", "n_shingles", "component", own.alias("component_id"))


def link_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of ``length``-word shingles (ASCII letters
    lower-cased) have a Jaccard similarity of at least ``percent`` %. ``component_id`` is the
    smallest doc_id that can be reached over links. A null or empty text has no shingles and no
    links; a null id never names a component that has other ids. Other columns are ignored.
    """
    return components(docs, length, percent).select("doc_id", "n_shingles", "component_id")


def keep_first(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of linked ones: the one with the smallest id.

    Of rows with the same id and text one stays. Texts without shingles are in no group.
    """
    found = components(docs, length, percent)
    key = F.coalesce("component", F.concat(F.lit("row"), F.xxhash64("doc_id", "text_key").cast("string")).cast("binary"))
    first = found.groupBy(key.alias("component")).agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    first = first.select(row_key(F.col("first.doc_id"), F.col("first.text_key")).alias("row_key"))
    rows = docs.withColumn("row_key", row_key(F.col("doc_id"), F.xxhash64("text")))
    return rows.join(first, "row_key").dropDuplicates(["row_key"]).select(*docs.columns)


def row_key(doc_id: Column, text_key: Column) -> Column:
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("null")), text_key.cast("string"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents that share at least 90 % of their three-word shingles."""
    return link_documents(read_documents(spark, tables_dir), length=3, percent=90)
