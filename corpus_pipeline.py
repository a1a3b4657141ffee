"""Prepare a text corpus for training: each stage works on all that the one before kept.

Every stage takes the documents left so far and the folder of the input tables. All but the
last return documents again; the last returns their tokens.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.llm import language_id, mixing, ngram_join, sentencepieces, suffix_dedup
from leadfunnel.llm.common import read_documents, staged

MIN_LANGUAGE_SCORE = 0.5


def beside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Run a stage that keeps the columns of docs and adds some of its own.

    Only the columns in ``used`` keep their names inside the stage, so no other one can clash
    with what the stage adds. Afterwards all have their names and order again, and what was
    added is gone.
    """
    names = [name if name in used else f"column_{i}" for i, name in enumerate(docs.columns)]
    found = stage(docs.toDF(*names))
    return found.select(*[F.col(inner).alias(name) for inner, name in zip(names, docs.columns, strict=True)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits clearly.

    Extra columns stay as they are, whatever their names.
    """

    def stage(docs: DataFrame) -> DataFrame:
        scored = language_id.identify(docs, language_id.train(docs))
        return scored.filter((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))

    return beside(docs, stage, "doc_id", "text", "lang")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Extra columns stay as they are, whatever their names.
    """
    return beside(docs, ngram_join.keep_first, "doc_id", "text")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that the remaining documents repeat.

    All copies of such a passage go. ``n_chars`` is counted anew; extra columns stay as they
    are, whatever their names.
    """

    def stage(docs: DataFrame) -> DataFrame:
        cut = suffix_dedup.remove_repeats(docs, carry=tuple(name for name in docs.columns if name != "text"), characters=True)
        cut = cut.withColumn("text", F.col("kept").cast("string"))
        return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))

    return beside(docs, stage, "doc_id", "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights, in one random order.

    Extra columns stay as they are, whatever their names.
    """
    return beside(docs, mixing.mix_sources, "doc_id", "text", "source")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one segmentation of each row as training tokens.

    Copies of a document are seeded by their place in the mixture, so each has a draw of its own.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL_FILE)
    return sentencepieces.sample_segmentations(docs, model, k=1, copy=F.monotonically_increasing_id())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each result is written before the next stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
