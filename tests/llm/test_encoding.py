"""Byte-pair encoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from leadfunnel.llm import word_bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), word_bpe.VOCABULARY_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the vocabulary")

# Invented texts at the borders of the rules: endings, composition, capitals, special tokens.
HARD = [
    "it's don't 'sup 'll''re ?'s '' 'tis they've've I'D",
    "é É İI ΣΑΣ ὈΔΥΣ ǅ ﬁ ẞ",
    "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|><|endoftext|>́x",
    "12½ ٣४ ² \x00\x1c\x1f a\x85b c​\xa0d",
    "中文 漢字かな \U0001f600\U0001f469‍\U0001f469 \U00010d50 Ɤ",
    "</w> a</w>b",
    "x" * 40_000,
    "-" * 3000,
    "'",
    "a'",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def random_texts(count):
    rng = random.Random(3)
    letters = "abcdest'  \ńéÀßΣς12½!?.-<|>w/ 中"
    return ["".join(rng.choices(pool, k=rng.randint(1, 30))) for pool in (letters, "abnoti") for _ in range(count)]


def test_ids_and_texts_equal_those_of_the_library(library):
    vocabulary = word_bpe.Vocabulary.load(PATH)
    encoder = word_bpe.Encoder(vocabulary)
    texts = HARD + random_texts(3000)
    ids = encoder.encode(pa.array(texts))
    decoded = word_bpe.decode(ids, word_bpe.decoder(vocabulary.names)).to_pylist()
    for text, own, back in zip(texts, ids.to_pylist(), decoded, strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own, "<u4").tolist() == want, text[:80]
        assert back == library.decode(want, skip_special_tokens=False)


def test_documents_with_odd_rows(spark, corpus, rows, empty, library, tmp_path):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    got = [tuple(row) for row in word_bpe.document_tokens(spark, str(tmp_path), PATH).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert word_bpe.encode_texts(empty, PATH, decoded=True).count() == 0


def test_decoding_apart_gives_the_same_texts(corpus):
    both = word_bpe.encode_texts(corpus, PATH, decoded=True)
    apart = word_bpe.decode_ids(word_bpe.encode_texts(corpus, PATH), PATH)
    assert both.exceptAll(apart).count() == 0 and apart.exceptAll(both).count() == 0
