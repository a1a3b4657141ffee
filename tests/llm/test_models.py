"""Language, quality and licences of texts: rules by hand, models by held-out accuracy."""

import random
import re

import pytest

from leadfunnel.llm import language_id, license_scan, quality_classifier, quality_rules
from tests.llm.conftest import words


@pytest.fixture(scope="module")
def spoken(spark):
    """Invented words of two made-up languages; every fourth text is held out."""
    rng = random.Random(2)
    sounds = {"aa": "bak dol gim pun".split(), "bb": "shé rya oui lœx".split()}
    rows = []
    for i in range(240):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 4))) for _ in range(30)), lang))
    return spark.createDataFrame(rows, "doc_id int, text string, lang string")


def test_held_out_texts_get_their_language(spoken):
    model = language_id.train(spoken.filter("doc_id % 4 < 2"))
    got = language_id.identify(spoken.filter("doc_id % 4 >= 2"), model).collect()
    assert all(row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in got)


def test_language_of_odd_texts(spoken, corpus, empty):
    model = language_id.train(spoken)
    for row in language_id.identify(corpus, model).collect():
        letters = bool(re.search(r"[^\W\d_]", row["text"] or ""))
        assert (row["lang_pred"] != "und") == letters and 0 <= row["score"] <= 1
    assert language_id.identify(empty, model).count() == 0
    assert {row["lang_pred"] for row in language_id.identify(corpus, language_id.train(empty)).collect()} == {"und"}


def test_held_out_texts_get_their_quality(spark):
    rng = random.Random(3)
    pool = words(rng, 60)
    docs = [(i, " ".join(words(rng, 50, pool)) if i % 3 else f"{rng.choice(pool)}!! " * 50) for i in range(300)]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality")
    model = quality_classifier.train(docs, labels.filter("doc_id % 5 > 0"))
    got = quality_classifier.score_quality(docs.filter("doc_id % 5 = 0"), model).collect()
    assert all((row["score"] > 0.5) == (row["doc_id"] % 3 > 0) for row in got)


def test_quality_scores_of_odd_texts_and_without_labels(corpus, empty):
    model = quality_classifier.train(corpus, corpus.selectExpr("doc_id", "1 as quality").limit(0))
    got = quality_classifier.score_quality(corpus, model)
    assert got.columns.count("score") == 1 and {row["score"] for row in got.collect()} == {0.5}
    assert quality_classifier.score_quality(empty, model).count() == 0


def test_rule_counts_match_plain_python(corpus, rows):
    got = sorted(tuple(-1 if x is None else x for x in row) for row in quality_rules.judge(corpus).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    want = []
    for doc_id, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        counts = {}
        for window in windows:
            counts[window] = counts.get(window, 0) + 1
        inside = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
        failed = len(own) < 50 or 100 * len(inside) > 50 * len(own)
        want.append((-1 if doc_id is None else doc_id, len(own), sum(map(len, own)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside), failed))
    assert got == sorted(want)


def test_repeated_windows_that_overlap(spark):
    texts = ["a b c a b c a b", "a a a a", "a b c d", "x y z q x y z", "a b a b a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {row["doc_id"]: row["n_repeat_words"] for row in quality_rules.measures(docs).collect()}
    assert got == {0: 8, 1: 4, 2: 0, 3: 6, 4: 5}


def test_licences_are_found(spark, empty):
    notice = license_scan.TEMPLATES["bsd"].split()
    texts = ["Under the GNU General-Public License, or CC BY 4.0. MIT license", "some words " * 70 + " ".join(notice[:-2]) + " more words" * 50, " ".join(notice[:9]), "apache", None, "apache license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {row["doc_id"]: row for row in license_scan.scan(docs).collect()}
    assert (got[0]["base_labels"], got[0]["n_base"], got[0]["first_word"], got[0]["last_word"]) == ("cc-by,gpl,mit", 3, 2, 11)
    assert (got[1]["base_labels"], got[1]["labels"], got[1]["first_word"]) == ("", "bsd", None) and 0.8 <= got[1]["score"] < 1
    assert [got[i]["labels"] for i in (2, 3, 4, 5)] == ["", "", "", "apache"]
    assert license_scan.scan(empty).count() == 0


def test_creative_commons_notices_are_told_apart(spark):
    notice = "This work is licensed under a Creative Commons {} International License."
    names = {"Attribution 4.0": "cc-by", "Attribution-ShareAlike 4.0": "cc-by-sa", "Attribution-NonCommercial 4.0": "cc-by-nc", "Attribution-Non-Commercial-Share Alike 4.0": "cc-by-nc-sa"}
    names |= {"Attribution-NoDerivatives 4.0": "cc-by-nd", "Attribution-NonCommercial-NoDerivs 4.0": "cc-by-nc-nd"}
    texts = {notice.format(name): label for name, label in names.items()}
    texts[" ".join([*texts][:2])] = "cc-by,cc-by-sa"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [row["labels"] for row in license_scan.scan(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_gnu_notices_are_told_apart(spark):
    notice = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3"
    kinds = [("program", "", "gpl"), ("program", "Affero ", "agpl"), ("library", "Lesser ", "lgpl"), ("library", "Library ", "lgpl"), ("program", "Lesser ", "lgpl")]
    docs = spark.createDataFrame([(i, notice.format(thing, name)) for i, (thing, name, _) in enumerate(kinds)], "doc_id int, text string")
    assert [row["labels"] for row in license_scan.scan(docs).orderBy("doc_id").collect()] == [label for *_, label in kinds]


def test_notices_equal_a_search_through_all_blocks(spark):
    """Notices with words left out, at the edge of the threshold, against every block of every text."""
    rng = random.Random(8)
    templates = {label: license_scan.TEMPLATES[label] for label in ("mit", "bsd", "isc", "zlib")}
    texts = []
    for _ in range(150):
        notice = rng.choice([*templates.values()]).split()
        left = [word for word in notice if rng.random() > 0.2]
        texts.append(" ".join(words(rng, rng.randint(0, 80)) + left + words(rng, rng.randint(0, 80))))
    half = max(len(text.split()) for text in templates.values())

    def labels(text):
        own, found = text.split(), set()
        for begin in range(0, len(own), half):
            block = set(own[begin : begin + 2 * half])
            found |= {label for label, notice in templates.items() if len(block & set(notice.split())) >= 0.8 * len(set(notice.split())) - 1e-9}
        return ",".join(sorted(found))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [row["labels"] for row in license_scan.scan(docs, templates, {}).orderBy("doc_id").collect()]
    assert got == [labels(text) for text in texts] and len(set(got)) > 4


def test_a_small_language_keeps_its_words(spark):
    """Invented words; the larger language has more different words than the bound, and more often."""
    rows = [(i, "bak dol gim pun kob lum " * 20, "aa") for i in range(40)] + [(100, "shery ryane", "bb")]
    model = language_id.train(spark.createDataFrame(rows, "doc_id int, text string, lang string"), max_words=2)
    assert len(model.words.keys) == 4 and len(model.grams[5].keys) == 2 and len(model.grams[3].keys) == 12


def test_stop_words_in_capitals_and_other_languages(spark):
    latin = [f"W{chr(65 + i % 26)}{chr(65 + i // 26)}" for i in range(60)]
    cyrillic = " ".join("слово" + chr(1072 + i % 30) + chr(1072 + i // 30) for i in range(60))
    rows = [(0, " ".join(["THE", "OF", *latin]), "en"), (1, cyrillic, "ru"), (2, cyrillic, None), (3, " ".join(latin), "pl"), (4, " ".join(latin), "en"), (5, " ".join(latin), None)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string")).orderBy("doc_id").collect()
    assert [row["kept"] for row in got] == [True, True, True, True, False, False]
