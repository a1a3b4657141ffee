"""Small made-up corpora: random syllable words, copies, near copies and odd rows."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
SYLLABLES = "ka lo mi ne ru sa to vi pé wu".split()


def words(rng, count, pool=None):
    return [rng.choice(pool) if pool else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="session")
def texts():
    """Invented texts with repeats of every kind, nulls and empty texts."""
    rng = random.Random(4)
    base = words(rng, 220)
    near = [*base]
    near[40] = "other"
    passage = words(rng, 90)
    long = words(rng, 30_000)
    return [
        " ".join(base),
        " ".join(base),
        " ".join(near),
        "  \n".join(base[:3]) + "\t" + " ".join(passage),
        " ".join([*words(rng, 40), *passage, *words(rng, 40)]),
        "na " * 200,
        "ñ€😀 " * 60,
        " ".join(long),
        " ".join([*long[:60], *words(rng, 10)]),
        "one two",
        "One two",
        "word",
        "",
        None,
        " \n\t ",
        "x" * 700,
        " ".join(words(rng, 34)),
        *[" ".join(words(rng, rng.randint(30, 150))) for _ in range(20)],
    ]


@pytest.fixture(scope="session")
def corpus(spark, texts):
    """The texts with clashing extra columns, a repeated row and a null id."""
    rows = [(i, text, "xx" if i % 3 else None, "s" if i % 2 else None, 1, "extra") for i, text in enumerate(texts)]
    rows += [rows[0], (None, texts[3], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def rows(corpus):
    return [(row["doc_id"], row["text"]) for row in corpus.collect()]
