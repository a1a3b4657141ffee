"""A Merkle tree over the rows of a table, with a proof for every row.

The rows of each group are leaves in order of their id. Their places are found without sorting
them: the ids of a group form a bitmap, kept as 64-bit words without the empty ones, and a
directory holds how many ids lie before each word. The place of a row is then a count of bits.
Nodes are gathered by place into arrays of at most 2**SLOTS slots, each of which is reduced by
SLOTS levels at once, so a tree of any size takes a few passes and no task holds a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadfunnel.llm.common import read_documents, staged

SLOTS = 10
SPAN = 15  # the directory sums 2**SPAN words at a time


def digest(*parts: Column) -> Column:
    """SHA-256 of some texts, one after the other, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*columns: Column) -> Column:
    """Digest of the values of a row: `-` for null, else the length in bytes, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def shifted(column: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", column, bits if isinstance(bits, Column) else F.lit(bits))


def rows_before(words: DataFrame, words_apart: int) -> DataFrame:
    """``words`` (grp, word, n_rows) with ``before``, the rows of the group in all earlier words.

    Sums are taken over spans of words, then over spans of spans, so no window is large.
    """
    inside = Window.partitionBy("grp", "upper").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    spans = words.withColumn("upper", shifted(F.col("word"), SPAN))
    known = spans.withColumn("before", F.coalesce(F.sum("n_rows").over(inside), F.lit(0)))
    if words_apart < 1 << SPAN:
        return known.drop("upper")
    above = rows_before(spans.groupBy("grp", F.col("upper").alias("word")).agg(F.sum("n_rows").alias("n_rows")), words_apart >> SPAN)
    above = above.select("grp", F.col("word").alias("upper"), F.col("before").alias("earlier"))
    return known.join(above, ["grp", "upper"]).withColumn("before", F.col("before") + F.col("earlier")).drop("upper", "earlier")


def placed(leaves: DataFrame) -> tuple[DataFrame, int]:
    """``leaves`` (grp, id, digest, record) with ``place`` in the group and the group's ``size``; the largest size.

    A null id comes first. Rows with the same id are ordered by their digests.
    """
    low, high = leaves.agg(F.min("id"), F.max("id")).first()
    low, high = (low or 0) >> 6, (high or 0) >> 6
    keyed = leaves.withColumns({"word": F.coalesce(shifted(F.col("id"), 6) - low + 1, F.lit(0)), "bit": F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")})
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))
    words = keyed.groupBy("grp", "word").agg(F.count("*").alias("n_rows"), F.bit_or(one).alias("bits"))
    words = staged(rows_before(words, high - low + 2), "id-bitmaps")
    sizes = words.groupBy("grp").agg(F.sum("n_rows").alias("size"))
    largest = sizes.agg(F.max("size")).first()[0] or 0
    found = keyed.join(words.join(sizes, "grp"), ["grp", "word"])
    repeats = F.col("n_rows") > F.bit_count("bits")
    by_bits = found.filter(~repeats).withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower)))
    by_order = found.filter(repeats).withColumn("place", F.col("before") + F.row_number().over(Window.partitionBy("grp", "word").orderBy("id", "digest")) - 1)
    return by_bits.unionByName(by_order).select("grp", "place", "size", "digest", "record"), largest


def parents(level: Column) -> Column:
    """The digests of every two neighbours; a last one without a neighbour is digested alone."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: digest(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))


def blocks_of(nodes: DataFrame) -> DataFrame:
    """Nodes in arrays of neighbouring slots, with all levels above them up to the block's top."""
    slots = F.array_sort(F.collect_list(F.struct("place", "digest", "record")))
    blocks = nodes.groupBy("grp", shifted(F.col("place"), SLOTS).alias("block")).agg(F.first("size").alias("size"), slots.alias("slots"))
    # A level is added as long as the group has several nodes on the one below.
    grown = F.aggregate(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        F.array(F.transform("slots", lambda slot: slot["digest"])),
        lambda levels, k: F.when(F.col("size") > F.call_function("shiftleft", F.lit(1).cast("long"), k), F.concat(levels, F.array(parents(F.element_at(levels, -1))))).otherwise(levels),
    )
    return blocks.withColumn("levels", grown)


def siblings(levels: Column, slot: Column) -> Column:
    """What stands left and right of a slot's node on each level of its block, below the top."""

    def beside(level: Column, k: Column) -> Column:
        place = shifted(slot, k)
        odd = place % 2 == 1
        return F.struct(F.when(odd, F.get(level, place - 1)).otherwise("").alias("left"), F.when(odd, "").otherwise(F.coalesce(F.get(level, place + 1), F.lit(""))).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), beside)


def proofs(nodes: DataFrame, largest: int) -> DataFrame:
    """grp, digest, record, root and path of every node (grp, place, size, digest, record)."""
    tiers = [staged(blocks_of(nodes), "tree")]
    top = F.element_at(F.element_at("levels", -1), 1)
    while (largest := -(-largest >> SLOTS)) > 1:
        size = shifted(F.col("size") + (1 << SLOTS) - 1, SLOTS)
        upper = tiers[-1].select("grp", F.col("block").alias("place"), size.alias("size"), top.alias("digest"), F.lit(None).cast("string").alias("record"))
        tiers.append(staged(blocks_of(upper), "tree"))
    none = F.array().cast("array<struct<left: string, right: string>>")
    above = tiers[-1].select("grp", F.col("block"), top.alias("root"), none.alias("above"))
    for tier in reversed(tiers):
        slot = F.explode(F.transform("slots", lambda s: F.struct(s["place"].alias("place"), s["digest"].alias("digest"), s["record"].alias("record"), siblings(F.col("levels"), s["place"].bitwiseAND((1 << SLOTS) - 1).cast("int")).alias("path"))))
        nodes = tier.join(above, ["grp", "block"]).select("grp", "root", "above", slot.alias("slot"))
        nodes = nodes.select("grp", "root", "slot.*", F.concat("slot.path", "above").alias("whole")).drop("path").withColumnRenamed("whole", "path")
        above = nodes.select("grp", F.col("place").alias("block"), "root", F.col("path").alias("above"))
    return nodes.select("grp", "digest", "record", "root", "path")


def in_order(groups: DataFrame) -> tuple[DataFrame, int]:
    """Roots of groups (grp, digest) as the nodes of one tree, in the order of ``grp``."""
    ordered = staged(groups.orderBy("grp").withColumn("row", F.monotonically_increasing_id()), "groups")
    parts = ordered.groupBy(shifted(F.col("row"), 33).alias("part")).agg(F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = ordered.count()
    placed_groups = ordered.withColumn("part", shifted(F.col("row"), 33)).join(parts.withColumn("earlier", earlier), "part")
    place = F.col("earlier") + F.col("row").bitwiseAND((1 << 33) - 1)
    return placed_groups.select(F.lit("").alias("grp"), place.alias("place"), F.lit(size).cast("long").alias("size"), "digest", F.struct("grp").alias("record")), size


def manifest(rows: DataFrame, leaf: Column, group: str = "lang", key: str = "doc_id", carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``rows``: the key, leaf, subroot, root, path, and the columns in ``carry``.

    The leaves of each group are ordered by ``key`` (an integer column). Every two neighbours,
    or a last one alone, become the digest of their digests until one is left: the subroot. The
    subroots, in the order of ``group`` (null first, then bytewise), give the root in the same
    way. ``path`` lists, from the leaf up, the digests that stand left and right of the row's own
    node, '' where there is none; see ``folded``.

    Every row is a leaf, repeated rows too; rows with the same key are ordered by their digests,
    and a null key comes first. An empty table gives an empty result. Other columns are ignored,
    whatever their names.
    """
    names = [key, *(carry or {})]
    named = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    record = F.struct(F.col(key).alias(names[0]), *[column.alias(name) for name, column in (carry or {}).items()])
    leaves = staged(rows.select(named.alias("grp"), F.col(key).cast("long").alias("id"), leaf.alias("digest"), record.alias("record")), "leaves")
    below = staged(proofs(*placed(leaves)), "proofs")
    roots = below.groupBy("grp").agg(F.first("root").alias("digest"))
    upper = proofs(*in_order(roots)).select(F.col("record.grp").alias("grp"), F.col("root").alias("whole_root"), F.col("path").alias("above"))
    found = below.join(upper, "grp")
    return found.select(*[F.col("record")[name].alias(name) for name in names], F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("whole_root").alias("root"), F.concat("path", "above").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents by language, and whether a tampered copy still passes.

    In the copy, n_chars is one too high where 7 divides the CRC-32 of the document's id. A
    document is verified if its digest in that copy leads to the root along its path.
    """
    docs = read_documents(spark, tables_dir)
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(hit, record_digest(*values[:3], F.col("n_chars") + 1, values[4]))
    rows = manifest(docs, record_digest(*values), carry={"changed": changed})
    rows = rows.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return rows.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
