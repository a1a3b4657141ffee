"""Merkle manifest against a tree built in plain Python."""

import hashlib
import random
import zlib

import pytest

from leadfunnel.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, leaf string, grp string, place string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def tree(nodes):
    """The root, and for each node the digests left and right of its way up."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(groups):
            beside = ("left", nodes[i - 1]) if i % 2 else ("right", nodes[i + 1] if i + 1 < len(nodes) else "")
            for member in own:
                paths[member].append(beside)
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], paths


def expected(rows):
    langs = sorted({row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((row for row in rows if row[2] == lang), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))) for lang in langs]
    trees = [tree([leaf(row) for row in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), upper in zip(groups, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            node = leaf(row, int(row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0))
            for side, other in path + upper:
                node = digest(other, node) if side == "left" else digest(node, other)
            yield row[0], leaf(row), subroot, root, digest(*[other for _, other in path + upper]), node, node == root


def rows_of(count, seed=1, spread=3):
    """Invented documents; the extra columns bear names that the operator uses itself."""
    rng = random.Random(seed)
    ids = rng.sample(range(-count, spread * count), count)
    langs = ["de", "en", "é", None, "zz", ""]
    return [(i, rng.choice([f"text {i}", "é\U0001f600", "", None]), rng.choice(langs[: 1 + i % 6]), rng.choice(["a", None]), rng.choice([i, None]), "x", "y", "z") for i in ids]


@pytest.mark.parametrize("rows", [rows_of(2500), rows_of(300, spread=10**15), rows_of(1), rows_of(5)[:2], [*rows_of(40), *rows_of(40)[:9], (None, "a", "en", None, 1, None, None, None), (None, "b", "en", None, 1, None, None, None), (7, "same id", "en", "s", 3, None, None, None)]])
def test_manifest_equals_a_tree_in_plain_python(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(row) for row in merkle.document_manifest(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert merkle.document_manifest(spark, str(tmp_path)).count() == 0
