"""Find licences in texts: exact phrases, and an exact containment join with notice templates.

The join compares word sets. A text is cut into overlapping blocks, long enough that any
passage as long as the longest template lies within one block. Template words are ordered by
how rare they are in the whole corpus; a block can contain the needed share of a template only
if it holds one of the template's first (rarest) words. Those blocks are tested by length, by
position and then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadfunnel.llm.common import read_documents
from leadfunnel.llm.tokens import ALPHANUMERIC, Slab, slabs

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Operative sentences of common public licence notices, lower-cased, without punctuation.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "apache": "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "agpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "mpl": "this source code form is subject to the terms of the mozilla public license if a copy of the mpl was not distributed with this file you can obtain one at",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely",
    **dict.fromkeys(
        ["cc-by", "cc-by-sa", "cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"],
        "this work is licensed under the creative commons attribution international license",
    ),
}

# Creative Commons notices differ only in the terms named after these words, in several spellings.
# A text must name exactly the terms of a label to get it.
TERMS_FOLLOW = "commons attribution"
TERMS = {
    **dict.fromkeys(["sharealike", "alike"], "sa"),
    **dict.fromkeys(["noncommercial", "commercial"], "nc"),
    **dict.fromkeys(["noderivatives", "noderivs", "derivatives", "derivative", "derivs"], "nd"),
    **dict.fromkeys(["share", "non", "no", "works"], ""),
}
# The GNU notices differ in the name of the licence alone; a block must hold one of these names.
NAMES = {
    "gpl": ["gnu general public license"],
    "agpl": ["affero general public license"],
    "lgpl": ["lesser general public license", "library general public license"],
}
TEMPLATE_TERMS = {label: frozenset(label.split("-")[2:]) for label in TEMPLATES if label.startswith("cc-by")}


def hash_words(words: list[str]) -> np.ndarray:
    """Word hashes as they appear in a slab."""
    found = [slab.hashes() for slab in slabs(pa.array(words, pa.string()), ALPHANUMERIC)]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


@dataclass
class Vocabulary:
    """The words of all templates, found by hash."""

    words: list[str]
    keys: np.ndarray
    number: np.ndarray

    @classmethod
    def of(cls, templates: dict[str, str]) -> Vocabulary:
        words = sorted({word for text in templates.values() for word in text.split()})
        hashes = hash_words(words)
        order = np.argsort(hashes)
        return cls(words, hashes[order], order)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions that hold a template word, and the number of that word."""
        if not self.words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        place = np.flatnonzero(self.keys[at] == hashes)
        return place, self.number[at[place]]


def word_ranks(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Rank of each template word by its frequency in all texts, rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.words), np.int64)
        for batch in batches:
            for slab in slabs(batch.column("text"), ALPHANUMERIC, lower=True):
                counts += np.bincount(vocabulary.find(slab.hashes())[1], minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["word", "n"])

    counts = np.zeros(len(vocabulary.words), np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").sum("n").collect():
        counts[word] = n
    ranks = np.empty(len(counts), np.int64)
    ranks[np.lexsort((np.arange(len(counts)), counts))] = np.arange(len(counts))
    return ranks


@dataclass
class ContainmentIndex:
    """Templates as sets of word ranks, with the prefix that any match must touch."""

    labels: list[str]
    vocabulary: Vocabulary
    ranks: np.ndarray
    sets: list[np.ndarray]  # sorted ranks
    needed: list[int]
    half_block: int
    terms: dict[str, frozenset[str]]  # what a text must name to match, for labels that have terms
    names: dict[str, list[np.ndarray]]  # phrases of which a block must hold one, as word hashes

    @classmethod
    def build(cls, templates: dict[str, str], vocabulary: Vocabulary, ranks: np.ndarray, threshold: float, terms: dict[str, frozenset[str]], names: dict[str, list[str]]) -> ContainmentIndex:
        number = {word: i for i, word in enumerate(vocabulary.words)}
        sets = [np.unique(ranks[[number[word] for word in text.split()]]) for text in templates.values()]
        longest = max((len(text.split()) for text in templates.values()), default=1)
        hashed = {label: [hash_words(name.split()) for name in own] for label, own in names.items()}
        return cls(list(templates), vocabulary, ranks, sets, [ceil(threshold * len(s) - 1e-9) for s in sets], longest, terms, hashed)

    def matches(self, slab: Slab, hashes: np.ndarray) -> dict[int, dict[str, float]]:
        """Containment of each template found, by document of the slab."""
        place, word = self.vocabulary.find(hashes)
        rank, owner = self.ranks[word], np.searchsorted(slab.words, place, side="right") - 1
        part = (place - slab.words[owner]) // self.half_block
        named = named_terms(slab, hashes) if self.terms else {}
        called = {label: np.concatenate([phrase_places(slab, hashes, name) for name in own]) for label, own in self.names.items()}
        out: dict[int, dict[str, float]] = {}
        for label, own, needed in zip(self.labels, self.sets, self.needed, strict=True):
            prefix = own[: len(own) - needed + 1]
            hits = np.flatnonzero(np.isin(rank, prefix))
            # A block is two neighbouring parts, so a word lies in the block of its part and of the one before.
            blocks = {(int(owner[i]), int(p)) for i in hits for p in (part[i], part[i] - 1) if p >= 0}
            for document, first in sorted(blocks):
                begin = slab.words[document] + first * self.half_block
                end = min(begin + 2 * self.half_block, slab.words[document + 1])
                low, high = np.searchsorted(place, [begin, end])
                if high - low < needed:
                    continue
                block = np.unique(rank[low:high])
                start = np.flatnonzero(np.isin(own, block))
                if not len(start) or min(len(own) - start[0], len(block) - np.searchsorted(block, own[start[0]])) < needed or len(start) < needed:
                    continue
                if label in self.terms and not any(begin <= at < end and terms == self.terms[label] for at, terms in named.items()):
                    continue
                if label in called and not ((called[label] >= begin) & (called[label] < end)).any():
                    continue
                best = out.setdefault(document, {})
                best[label] = max(best.get(label, 0.0), len(start) / len(own))
        return out


def phrase_places(slab: Slab, hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Word positions in the slab where the words of a phrase stand side by side in one text."""
    start, _ = slab.windows(len(phrase))
    for k, word in enumerate(phrase):
        start = start[hashes[start + k] == word]
    return start


def named_terms(slab: Slab, hashes: np.ndarray) -> dict[int, frozenset[str]]:
    """The terms of each Creative Commons notice, by its word position in the slab."""
    lead = hash_words(TERMS_FOLLOW.split())
    known = dict(zip(hash_words(list(TERMS)).tolist(), TERMS.values(), strict=True))
    out = {}
    for start in phrase_places(slab, hashes, lead).tolist():
        at, end = start + len(lead), slab.words[np.searchsorted(slab.words, start, side="right")]
        terms = set()
        while at < end and int(hashes[at]) in known:
            terms.add(known[int(hashes[at])])
            at += 1
        out[start] = frozenset(terms - {""})
    return out


def scan(docs: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs``: the licence phrases and notices in its text.

    ``labels`` joins the labels of phrases and of templates of which a block of the text holds
    at least ``threshold`` of the distinct words (and, for the Creative Commons templates given
    here, a notice with the same terms; for the GNU ones, the name of the licence); ``score`` is 1 with a phrase, else the best
    containment found, else 0. Null and empty texts have no words, no places and empty labels.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    terms, names_needed = (TEMPLATE_TERMS, NAMES) if templates is None else ({}, {})
    templates, phrases = TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases
    vocabulary = Vocabulary.of(templates)
    index = ContainmentIndex.build(templates, vocabulary, word_ranks(docs, vocabulary), threshold, terms, names_needed)
    searched = [(hash_words(phrase.split()), label) for phrase, label in phrases.items()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for slab in slabs(batch.column("text"), ALPHANUMERIC, lower=True):
                hashes = slab.hashes()
                notices = index.matches(slab, hashes)
                places = [phrase_places(slab, hashes, phrase) for phrase, _ in searched]
                starts = np.concatenate([*places, np.zeros(0, np.int64)])
                which = np.repeat(np.arange(len(places)), [len(found) for found in places])
                owner = np.searchsorted(slab.words, starts, side="right") - 1
                order = np.lexsort((starts, owner))
                starts, which, owner = starts[order], which[order], owner[order]
                cuts = np.searchsorted(owner, np.arange(slab.size + 1))
                for document in range(slab.size):
                    a, b = cuts[document], cuts[document + 1]
                    base = {searched[i][1] for i in set(which[a:b])}
                    notice = notices.get(document, {})
                    first, last = (int(starts[i] - slab.words[document]) for i in (a, b - 1)) if b > a else (None, None)
                    score = 1.0 if base else max(notice.values(), default=0.0)
                    rows.append((int(slab.words[document + 1] - slab.words[document]), int(b - a), first, last, ",".join(sorted(base)), ",".join(sorted(base | set(notice))), score))
            columns = list(zip(*rows, strict=True)) or [[]] * len(types)
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *names])

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64()]
    schema = StructType([docs.schema["doc_id"]])
    for name, kind in zip(names, ["long"] * 4 + ["string"] * 2 + ["double"], strict=True):
        schema = schema.add(name, kind)
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for licence phrases and notices."""
    return scan(read_documents(spark, tables_dir))
