"""The stages of the corpus pipeline on made-up texts."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="the last stage needs a model folder")
def test_stages_keep_the_columns_of_documents(spark, corpus, tmp_path):
    clashing = ("score", "kept", "runs", "n_removed", "n_bytes", "row_key", "component", "mix_copy", "found")
    docs = corpus.drop("score").withColumns({name: F.concat(F.lit(name), "doc_id") for name in clashing})
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, "").write.parquet(path := str(tmp_path / str(number)))
        docs = spark.read.parquet(path)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert docs.filter(" or ".join(f"{name} != concat('{name}', doc_id)" for name in clashing)).count() == 0
    assert docs.count() > 0 and "tokens" in docs.columns


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="the stage needs a model folder")
def test_copies_of_a_document_get_different_tokens(spark, texts):
    docs = spark.createDataFrame([(1, texts[0])] * 12, "doc_id int, text string").repartition(3)
    tokens = [tuple(row["tokens"]) for row in corpus_pipeline.encode_pieces(spark, docs, "").collect()]
    assert len(tokens) == len(set(tokens)) == 12
