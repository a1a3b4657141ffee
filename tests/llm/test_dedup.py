"""Exact removal of repeats and the similarity join, against brute force."""

import re
from collections import Counter

import numpy as np
import pytest

from leadfunnel.llm import ngram_join, substring_dedup, suffix_dedup
from leadfunnel.llm.bwt import repeated_starts

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def key(row):
    return tuple((value is None, value if value is not None else 0) for value in row)


def same(got, want):
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def cut(items, length):
    """For each sequence, which elements lie in a run of ``length`` found at two places."""
    seen = Counter(tuple(own[i : i + length]) for own in items for i in range(len(own) - length + 1))
    out = []
    for own in items:
        gone = bytearray(len(own))
        for i in range(len(own) - length + 1):
            if seen[tuple(own[i : i + length])] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(gone)
    return out


@pytest.mark.parametrize("length", [35, 6])
def test_repeated_word_runs_are_removed(corpus, rows, length):
    items = [SPLIT.findall(text or "") for _, text in rows]
    want = [(doc_id, len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g)) for (doc_id, _), own, gone in zip(rows, items, cut(items, length), strict=True)]
    same(substring_dedup.remove_repeats(corpus, length).collect(), want)


def test_repeated_byte_strings_are_removed(corpus, rows):
    items = [(text or "").encode() for _, text in rows]
    want = []
    for (doc_id, _), own, gone in zip(rows, items, cut(items, 200), strict=True):
        spans = len(re.findall(b"\1+", bytes(gone)))
        want.append((doc_id, len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone, strict=True) if not g)))
    same([(*row[:4], bytes(row[4])) for row in suffix_dedup.remove_repeats(corpus).collect()], want)


def test_whole_characters_leave_valid_text(corpus):
    for row in suffix_dedup.remove_repeats(corpus, length=64, characters=True).collect():
        bytes(row["kept"]).decode()


def test_transform_finds_repeats_of_a_minimum_length():
    random = np.random.default_rng(0)
    for _ in range(60):
        text = random.integers(97, 97 + random.integers(1, 4), random.integers(2, 80)).astype(np.uint8)
        length = int(random.integers(8, 14))
        around = bytes(text) * 20
        found = [around[i : i + length] for i in range(len(text))]
        assert repeated_starts(text, length).tolist() == [Counter(found)[own] > 1 for own in found]


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(corpus, rows, length, percent):
    low = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = []
    for _, text in rows:
        own = SPLIT.findall((text or "").translate(low))
        sets.append({tuple(own[i : i + length]) for i in range(max(1, len(own) - length + 1))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if own == old else own for own in group]
    lowest = {own: min((rows[i][0] for i in range(len(rows)) if group[i] == own and rows[i][0] is not None), default=None) for own in set(group)}
    want = [(doc_id, len(own), lowest[part]) for (doc_id, _), own, part in zip(rows, sets, group, strict=True)]
    same(ngram_join.link_documents(corpus, length, percent).collect(), want)


def test_one_document_of_each_group_stays(corpus):
    kept = [row["doc_id"] for row in ngram_join.keep_first(corpus).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and not {1, 2, None} & set(kept)


def test_many_near_copies_are_one_component(spark):
    base = [f"w{i}" for i in range(120)]
    docs = [(i, " ".join([*base[: i % 110], f"x{i}", *base[i % 110 + 1 :]])) for i in range(700)]
    got = ngram_join.link_documents(spark.createDataFrame(docs, "doc_id int, text string"))
    assert {row["component_id"] for row in got.collect()} == {0}


@pytest.mark.parametrize("operator", [substring_dedup.remove_repeats, suffix_dedup.remove_repeats, ngram_join.link_documents, ngram_join.keep_first])
def test_an_empty_table_stays_empty(empty, operator):
    assert operator(empty).count() == 0


def test_slot_parities_keep_every_similar_pair():
    random = np.random.default_rng(5)
    base = random.integers(0, 2**63, 1500, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[:n], random.integers(0, 2**63, extra, dtype=np.uint64)])) for n in (1, 2, 60, 64, 65, 500, 520, 1023, 1025, 1400) for extra in (0, 1, 7, 90)]
    sets.sort(key=len)
    for percent in (80, 90):
        found = ngram_join.with_partner([len(own) for own in sets], [ngram_join.slot_parities(own) for own in sets], percent)
        for i, own in enumerate(sets):
            shared = [len(np.intersect1d(own, other)) for other in sets]
            similar = [100 * n >= percent * (len(own) + len(other) - n) for n, other in zip(shared, sets, strict=True)]
            assert found[i] or sum(similar) == 1
    apart = [random.integers(0, 2**63, 300, dtype=np.uint64) for _ in range(2)]
    assert ngram_join.with_partner([300, 300], [ngram_join.slot_parities(own) for own in apart], 80) == [False, False]
