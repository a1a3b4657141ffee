"""Vector search, source mixing and SentencePiece sampling."""

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadfunnel.llm import mixing, sentencepieces, vector_search
from leadfunnel.llm.tokens import mix

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), sentencepieces.MODEL_FILE)
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


def test_search_is_exact_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(0, 0.3, (1500, 8)), 1).tolist()
    rows = [(i, own) for i, own in enumerate(vectors)] + [(50, vectors[3]), (50, vectors[3])] + [(9000 + i, vectors[7]) for i in range(300)]
    odd = [(None, vectors[0]), (100_000, None), (100_050, [None] * 8), (100_100, [math.nan] * 8), (100_150, [math.inf] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>").repartition(5)
    ids, values = np.array([i for i, _ in rows]), np.floor(256 * np.array([own for _, own in rows]))
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = values @ values[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(int(ids[q]), k, int(ids[j]), int(scores[j])) for k, j in enumerate(order, 1)]
    assert sorted(map(tuple, vector_search.nearest_by_product(table).collect())) == sorted(want)


def test_no_vector_is_nearer_than_its_annulus_allows():
    """Bounds of clustered vectors against all distances; most annuli are ruled out."""
    random = np.random.default_rng(9)
    centres = random.integers(-200, 200, (12, 6))
    vectors = np.repeat(centres, 50, axis=0) + random.integers(-9, 9, (600, 6)).astype(float)
    norm = (vectors**2).sum(axis=1).max()
    pivots = vector_search.Pivots(np.zeros((0, 7)), np.zeros(0), norm)
    pivots.points = pivots.lengthen(vectors[::50])
    gaps = pivots.distances(vectors)
    nearest, near = gaps.argmin(axis=1), gaps.min(axis=1)
    key = 2 * nearest + (near > np.median(near))
    filled = np.unique(key)
    annuli = vector_search.Annuli(filled // 2, np.array([near[key == i].min() for i in filled]), np.array([near[key == i].max() for i in filled]), np.ones(len(filled), int))
    bounds = annuli.lower_bounds(pivots.query_distances(vectors))
    exact = np.sqrt((vectors**2).sum(axis=1)[:, None] + norm - 2 * vectors @ vectors.T)
    least = np.stack([exact[:, key == i].min(axis=1) for i in filled], axis=1)
    assert (bounds <= least + 1e-3).all()
    reach = np.sort(exact, axis=1)[:, 5]
    assert (bounds <= reach[:, None]).mean() < 0.75


def test_search_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id int, embedding array<float>")
    assert [tuple(row) for row in vector_search.nearest_by_product(table).collect()] == [(0, 1, 1, 256 * 128)]
    assert vector_search.nearest_by_product(table.limit(0)).count() == 0


def test_mixture_meets_target_weights(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'ten chars.' as text", "case when id % 3 = 0 then 'a' when id % 300 = 1 then 'b' end as source")
    targets = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, targets).cache()
    sizes = Counter(row["source"] for row in mixed.select("source").collect())
    assert abs(sizes["a"] - 7500) < 400 and abs(sizes["b"] - 7500) < 900 and abs(sizes[None] - 15_000) < 600
    assert mixed.columns == [*docs.columns, "mix_copy", "mix_rate"]
    again = mixing.mix_sources(docs.repartition(7), targets)
    assert mixed.groupBy("doc_id").count().exceptAll(again.groupBy("doc_id").count()).count() == 0


def test_draws_invert_the_poisson_distribution(spark):
    """Small and very large mean rates against probabilities summed term by term."""
    rates = [0.0, 0.01, 1.0, 7.5, 30.0, 900.0, 1_000_000.0]
    table = spark.createDataFrame([(str(rate), rate) for rate in rates], "mix_source string, mix_rate double")
    found = {row["mix_rate"]: row for row in mixing.with_poisson_steps(table).collect()}
    assert set(found) == set(rates[1:])
    for rate, row in found.items():
        k = range(row["mix_low"], row["mix_low"] + len(row["mix_steps"]))
        want = np.cumsum([math.exp(i * math.log(rate) - rate - math.lgamma(i + 1)) for i in k])
        assert np.abs(want - row["mix_steps"]).max() < 1e-7 and abs(row["mix_steps"][-1] - 1) < 1e-7


def test_a_tiny_source_fills_its_share(spark):
    docs = spark.range(2_001).selectExpr("id as doc_id", "if(id = 0, 'x', repeat('y', 100)) as text", "if(id = 0, 'tiny', 'large') as source")
    targets = spark.createDataFrame([("tiny", 1.0), ("large", 1.0)], "source string, weight double")
    count = mixing.mix_sources(docs, targets).filter("source = 'tiny'").count()
    assert abs(count - 100_000) < 6 * math.sqrt(100_000)


def test_mixing_odd_rows(corpus, empty):
    mixed = mixing.mix_sources(corpus, epochs=3.0)
    assert set(mixed.columns) == {*corpus.columns, "mix_copy", "mix_rate"} and mixed.count() > 0
    assert mixing.mix_sources(empty).count() == 0


@needs_model
def test_samples_differ_and_decode_exactly(corpus, empty, rows):
    tokens = sentencepieces.sample_segmentations(corpus, MODEL, k=3)
    got = sentencepieces.decode_tokens(tokens, MODEL).collect()
    texts = {(doc_id, text or "") for doc_id, text in rows}
    assert {(row["doc_id"], row["text"]) for row in got} == texts
    assert len({(row["doc_id"], row["text"], tuple(row["tokens"])) for row in got}) == len({(row["doc_id"], row["text"], row["sample"]) for row in got})
    assert all(row["log_inclusion"] <= 0 and row["log_prob"] <= 1e-9 for row in got)
    assert sentencepieces.sample_segmentations(empty, MODEL).count() == 0


@needs_model
def test_documents_are_encoded_and_decoded(spark, corpus, rows, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    got = sentencepieces.document_segmentations(spark, str(tmp_path), MODEL).collect()
    assert {(row["doc_id"], row["text_md5"]) for row in got} == {(doc_id, hashlib.md5((text or "").encode()).hexdigest()) for doc_id, text in rows}


@needs_model
def test_draws_follow_the_probabilities_of_segmentations():
    pieces = sentencepieces.Pieces.load(MODEL)
    count = 4000
    drawn = list(sentencepieces.sample_texts(pa.array(["other"] * count), mix(np.arange(count).astype(np.uint64)), pieces, 2))
    first = Counter(tuple(ids.tolist()) for _, number, _, _, ids in drawn if number == 1)
    chance = {tuple(ids.tolist()): math.exp(log_prob) for _, _, log_prob, _, ids in drawn}
    for ids, probability in chance.items():
        assert abs(first[ids] / count - probability) < 5 * math.sqrt(probability / count) + 1e-3
    pairs = {}
    for row, _, _, _, ids in drawn:
        pairs.setdefault(row, set()).add(tuple(ids.tolist()))
    assert all(len(own) == 2 for own in pairs.values())


@needs_model
def test_every_segmentation_of_the_whole_text_counts():
    """Probabilities refer to all ways through a text, also in indented, long and unspaced runs."""
    pieces = sentencepieces.Pieces.load(MODEL)
    ids = dict(zip(pieces.texts, pieces.numbers.tolist(), strict=True))
    texts = ["if a:\n        return  b\n\n    c", "x" * 43 + "other" * 30, "www.example.org/" + "some/long-path_" * 9, "статистика" * 8 + "漢字かな" * 9 + "😀", " " * 40, "-" * 3000]
    for row, _, log_prob, _, own in sentencepieces.sample_texts(pa.array(texts), mix(np.arange(len(texts)).astype(np.uint64)), pieces, 2):
        text = " " + texts[row]
        total = [0.0] * (len(text) + 1)  # log weight of all ways from each character to the end
        for i in reversed(range(len(text))):
            ways = [math.log(pieces.weights[ids[part]]) + total[j] for j in range(i + 1, min(len(text), i + 25) + 1) if (part := text[i:j].encode()) in ids]
            if text[i].encode() not in ids:
                ways.append(sum(math.log(pieces.weights[pieces.single[byte]]) for byte in text[i].encode()) + total[i + 1])
            total[i] = float(np.logaddexp.reduce(ways))
        assert math.isclose(log_prob, np.log(pieces.weights[own]).sum() - total[0], abs_tol=1e-6)


@needs_model
def test_pieces_of_several_spaces_are_drawn():
    pieces = sentencepieces.Pieces.load(MODEL)
    wide = {int(i): text for i, text in zip(pieces.numbers, pieces.texts, strict=True) if text.startswith(b"  ")}
    texts = [text.decode()[1:] for text in wide.values()] * 300
    drawn = sentencepieces.sample_texts(pa.array(texts), mix(np.arange(len(texts)).astype(np.uint64)), pieces, 1)
    assert wide and set(wide) <= {i for *_, ids in drawn for i in ids.tolist()}
