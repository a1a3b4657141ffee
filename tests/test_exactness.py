"""Values at the edges: exact ties, many distinct scores, sheets landed together, replays."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadfunnel.functions.numeric import percent
from leadfunnel.operators.scoring import score_distribution
from leadfunnel.operators.snapshots import late_snapshot_audit
from leadfunnel.operators.validation import ranking_metrics, stratified_folds


def metrics_by_sorting(p, y):
    order = np.argsort(-p, kind="stable")
    p, y = p[order], y[order]
    ends = np.append(np.flatnonzero(np.diff(p)), len(p) - 1)
    hits, misses = np.cumsum(y)[ends], np.cumsum(1 - y)[ends]
    own_hits, own_misses = np.diff(hits, prepend=0), np.diff(misses, prepend=0)
    auc = (own_misses * (hits - own_hits / 2)).sum() / (hits[-1] * misses[-1])
    return auc, (own_hits * hits / (hits + misses)).sum() / hits[-1]


@pytest.mark.parametrize("partitions", [4, 8, 8])
def test_ranking_metrics_are_exact_on_many_distinct_scores(spark, partitions):
    random = np.random.default_rng(1)
    p = random.beta(1, 9, 50_000)
    y = (random.random(50_000) < p).astype(int)
    rows = spark.createDataFrame(pd.DataFrame({"month": "Jun", "model": "logistic", "p": p, "label": y})).repartition(partitions)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = ranking_metrics(rows).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    auc, precision = metrics_by_sorting(p, y)
    assert abs(got["roc_auc"] - auc) < 1e-9 and abs(got["avg_precision"] - precision) < 1e-9


def test_folds_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(20_000).select(F.lit("Jun").alias("month"), F.lit(1).alias("file_id"), F.col("id").alias("sheet_row"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    few, many = (stratified_folds(rows, buckets=n).select("sheet_row", "fold") for n in (4096, 8192))
    assert few.exceptAll(many).count() == 0


def test_percent_rounds_exact_ties_to_even(spark):
    row = spark.range(1).select(percent(F.lit(23), F.lit(160)).alias("tie"), percent(F.lit(1), F.lit(0)).alias("none")).first()
    assert tuple(row) == (14.38, 0.0)


def test_score_on_a_bin_edge_belongs_to_the_upper_bin(spark):
    scores = spark.createDataFrame([("Jun", 0.58), ("Jun", 1.0), ("Jun", 0.0)], "month string, p_register double")
    found = {row["bin"] for row in score_distribution(scores).filter("leads > 0").collect()}
    assert found == {0, 29, 49}


def test_sheets_landed_together_are_not_late(spark):
    at = dt.datetime(2026, 7, 1)
    day = dt.timedelta(days=1)
    schema = "file_id bigint, branch string, month string, as_of timestamp, landed_at timestamp"
    together = spark.createDataFrame([(1, "A", "Jul", at + day, at), (2, "A", "Jul", at, at)], schema)
    assert late_snapshot_audit(together).count() == 0
    later = spark.createDataFrame([(1, "A", "Jul", at + day, at), (2, "A", "Jul", at, at + day)], schema)
    assert [row["file_id"] for row in late_snapshot_audit(later).collect()] == [2]
