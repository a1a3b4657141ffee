"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression, so the filter is a single scan without a
shuffle or a user function. Cost per text is linear, apart from the sort that finds repeated
word windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.llm.common import read_documents

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of the languages in STOP_WORD_LANGUAGES.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "was", "with", "a", "be", "at", "as", "it",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "ein", "eine", "für",
    "le", "la", "les", "des", "et", "en", "un", "une", "du", "que", "qui", "dans", "pour", "de",
    "el", "los", "las", "y", "por", "con", "una", "se", "no", "es", "lo",
)
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when the measure lies outside [at_least, at_most]; null never fails."""

    name: str
    measure: Column
    at_least: float | None = None
    at_most: float | None = None

    def holds(self) -> Column:
        checks = F.lit(True)
        if self.at_least is not None:
            checks = checks & (self.measure >= F.lit(self.at_least))
        if self.at_most is not None:
            checks = checks & (self.measure <= F.lit(self.at_most))
        return checks


def default_rules() -> list[Rule]:
    """The thresholds; each measure is a ratio over the counts made by ``measures``."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return [
        Rule("mean_word_length", F.col("word_chars") / words, at_least=2, at_most=15),
        Rule("symbols_per_word", F.col("n_symbols") / words, at_most=0.1),
        Rule("stop_word_share", F.when(F.col("has_stop_words"), F.col("n_stop_words") / words), at_least=0.02),
        Rule("repeated_line_share", F.col("n_dup_lines") / lines, at_most=0.5),
    ]


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times, also inside lambdas, in ``body``."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_window_words(words: Column, length: int = 3) -> Column:
    """Words that lie in a window of ``length`` words found at least twice in the text.

    Windows are compared by 64-bit hashes. Sorting (hash, position) pairs puts equal windows
    side by side; the covered words are then counted from the gaps between their positions.
    """

    def repeats(pairs: Column) -> Column:
        def equal(i: Column) -> Column:
            own = F.get(pairs, i)["h"]
            return F.coalesce(own == F.get(pairs, i - 1)["h"], F.lit(False)) | F.coalesce(own == F.get(pairs, i + 1)["h"], F.lit(False))

        return F.filter(F.transform(pairs, lambda pair, i: F.when(equal(i), pair["i"])), lambda i: i.isNotNull())

    def count(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(length), F.coalesce(F.get(starts, i + 1) - at, F.lit(length))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def from_hashes(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = bound(pairs, lambda p: bound(F.sort_array(repeats(p)), count))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(found)

    def hashes(own: Column) -> Column:
        starts = F.slice(own, F.lit(1), F.greatest(F.size(own) - (length - 1), F.lit(0)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(own, i + k) for k in range(1, length)]))

    return bound(words, lambda own: bound(hashes(own), from_hashes))


def in_listed_language(docs: DataFrame, text: Column) -> Column:
    """Whether STOP_WORDS covers the language of a text.

    Without a ``lang`` it counts as covered unless its script is another one: those take two
    bytes or more for each letter, Latin letters mostly one.
    """
    latin = 2 * F.octet_length(text) < 3 * F.length(text) + 1
    if "lang" not in docs.columns:
        return latin
    return F.coalesce(F.lower(F.substring_index(F.col("lang").cast("string"), "-", 1)).isin(*STOP_WORD_LANGUAGES), latin)


def measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that rules are built from; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        in_listed_language(docs, text).alias("has_stop_words"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(without(F.col("text"), WHITE_SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        "has_stop_words",
    )


def judge(docs: DataFrame, rules: list[Rule] | None = None, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its counts, the rules it fails and whether it is kept.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` % of their words in repeated three-word windows. Null and empty
    texts have no words and fail. A ``lang`` column, if there is one, tells where the stop-word
    rule applies; other columns of ``docs`` are ignored. Repeated rows are judged one by one; an
    empty table gives an empty result.
    """
    rules = default_rules() if rules is None else rules
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    failed = F.filter(F.array(*[F.when(~rule.holds(), F.lit(rule.name)) for rule in rules], F.lit(None).cast("string")), lambda name: name.isNotNull())
    judged = measures(docs).withColumns({"base_failed": base, "failed_rules": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document of the corpus by the default rules."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"]
    return judge(read_documents(spark, tables_dir)).select(*columns)
