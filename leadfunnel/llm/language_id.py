"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training adds its log frequency in each language. An unseen word is scored by
its character n-grams of the longest order of which any was seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from leadfunnel.llm.common import gives_memory_back, hashed_share, id_remainder, read_documents, staged
from leadfunnel.llm.packs import parts
from leadfunnel.llm.tokens import Slab, byte_class, slabs, span_hashes, text_bytes

UNDETERMINED = "und"
ORDERS = (5, 4, 3, 2, 1)
# After lower-casing: letters a-z and everything beyond ASCII belong to words.
LETTERS = byte_class(bytes([*range(0x00, 0x61), *range(0x7B, 0x80)]))
NON_LETTERS = r"[\x00-\x60\x7B-\x7F]+"
# Evidence of longer texts is scaled down to that of this many words, so scores stay graded.
EVIDENCE_WORDS = 30


@dataclass
class Table:
    """Log frequencies per language of some strings, found by hash."""

    keys: np.ndarray  # sorted hashes
    logs: np.ndarray  # a row for each key, a column for each language

    @classmethod
    def build(cls, strings: list[str], counts: np.ndarray) -> Table:
        """From counts with a row for each string and a column for each language."""
        if not len(strings):
            return cls(np.zeros(0, np.uint64), counts)
        data, offsets = text_bytes(pa.array(strings, pa.string()))
        keys = string_hashes(data, offsets[:-1], offsets[1:])
        found = counts + 0.5
        order = np.argsort(keys)
        return cls(keys[order], np.log(found / found.sum(axis=0))[order])

    @classmethod
    def collect(cls, counts: DataFrame, languages: list[str]) -> Table:
        """From rows of lang, a string and its count."""
        lang, strings, count = (column.combine_chunks() for column in counts.toArrow().columns)
        coded = strings.dictionary_encode()
        table = np.zeros((len(coded.dictionary), len(languages)))
        table[coded.indices.to_numpy(), pc.index_in(lang, pa.array(languages, lang.type)).to_numpy()] = count.to_numpy()
        return cls.build(coded.dictionary, table)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the rows of those that are."""
        if not len(self.keys):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[at] == hashes
        return known, at[known]


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(data.astype(np.uint64) + np.uint64(0x1F3D5B79), starts, ends)


@dataclass
class LanguageModel:
    languages: list[str]
    words: Table
    grams: dict[int, Table]

    def totals(self, slab: Slab) -> np.ndarray:
        """Summed word scores of each document (rows) in each language (columns)."""
        out = np.zeros((slab.size, len(self.languages)))
        if not len(slab.starts):
            return out
        owner = slab.document_of_word()
        known, rows = self.words.find(string_hashes(slab.data, slab.starts, slab.ends))
        add_rows(out, owner[known], self.words.logs[rows])
        first = np.flatnonzero((slab.data & 0xC0) != 0x80)  # first byte of each character
        left, owner = np.flatnonzero(~known), owner[~known]
        edges = np.append(first, len(slab.data))
        begin, end = np.searchsorted(first, slab.starts[left]), np.searchsorted(first, slab.ends[left])
        for order in ORDERS:
            if not len(begin):
                break
            each = np.maximum(end - begin - order + 1, 0)
            word = np.repeat(np.arange(len(begin)), each)
            at = np.arange(len(word)) - np.repeat(np.cumsum(each) - each, each) + begin[word]
            known, rows = self.grams[order].find(string_hashes(slab.data, edges[at], edges[at + order]))
            word = word[known]
            hits = np.bincount(word, minlength=len(begin))
            add_rows(out, owner[word], self.grams[order].logs[rows] / hits[word][:, None])
            begin, end, owner = begin[hits == 0], end[hits == 0], owner[hits == 0]
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (its posterior share) of each text."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if not self.languages:
            return list(names), scores
        for slab in slabs(pc.utf8_lower(texts), LETTERS):
            totals = self.totals(slab)
            totals /= np.maximum(1, np.diff(slab.words) / EVIDENCE_WORDS)[:, None]
            shares = np.exp(totals - totals.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            here = slice(slab.first, slab.first + slab.size)
            names[here] = np.array(self.languages, object)[shares.argmax(axis=1)]
            scores[here] = shares.max(axis=1)
        names[~letters], scores[~letters] = UNDETERMINED, 0.0
        return list(names), scores


def add_rows(out: np.ndarray, owner: np.ndarray, rows: np.ndarray) -> None:
    for language in range(out.shape[1]):
        out[:, language] += np.bincount(owner, rows[:, language], len(out))


def train(docs: DataFrame, max_documents: int = 10_000, max_words: int = 100_000, seed: int = 5) -> LanguageModel:
    """Learn from a sample of about ``max_documents`` labelled rows, spread evenly over languages.

    The model keeps the ``max_words`` most frequent words of each language, and the n-grams of
    all words in the sample. Rows without a language or text are passed over; without any
    labelled row the model has no languages and predicts ``und``.
    """
    labelled = docs.filter("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        nothing = Table.build([], np.zeros((0, 0)))
        return LanguageModel([], nothing, dict.fromkeys(ORDERS, nothing))
    share = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, max_documents / len(sizes) / size)])
    sample = labelled.filter(hashed_share("doc_id", seed) < share[F.col("lang")])
    words = sample.select("lang", F.explode(F.split(F.lower("text"), NON_LETTERS)).alias("word")).filter("word != ''")
    counts = staged(words.groupBy("lang", "word").count(), "language-words")
    languages = sorted(sizes)
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    known = counts.withColumn("place", F.row_number().over(frequent)).filter(F.col("place") <= max_words).drop("place")
    return LanguageModel(languages, Table.collect(known, languages), {n: Table.collect(count_grams(counts, n), languages) for n in ORDERS})


def count_grams(counts: DataFrame, order: int) -> DataFrame:
    """How often each run of ``order`` characters stands in the counted words, per language."""
    starts = F.sequence(F.lit(1), F.length("word") - (order - 1))
    grams = F.transform(starts, lambda i: F.substring("word", i, F.lit(order)))
    long = counts.filter(F.length("word") >= order)
    return long.select("lang", F.explode(grams).alias("gram"), "count").groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) added, predicted from the text alone.

    ``keep`` names the columns to return (all, if not given).

    A null text or one without a letter gets ``und`` and 0. A text of which no n-gram is known
    gets some learned language at an even score. Existing columns of these names are replaced;
    each of several repeated rows gets the same answer; an empty table stays empty.
    """
    keep = [name for name in keep or docs.columns if name not in ("lang_pred", "score")]
    schema = StructType([docs.schema[name] for name in keep]).add("lang_pred", StringType()).add("score", DoubleType())

    @gives_memory_back
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in parts(batch)):
            names, scores = model.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([*[part.column(name) for name in keep], pa.array(names, pa.string()), pa.array(scores)], [*keep, "lang_pred", "score"])

    return docs.mapInArrow(score, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the ids is held out of training."""
    docs = read_documents(spark, tables_dir).withColumn("held_out", id_remainder("doc_id", 4) == 2)
    model = train(docs.filter("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model, ["doc_id", "held_out"])
