import itertools
import random

from pyspark.sql import functions as F

from leadfunnel.operators.validation import ranking_metrics, select_model, stratified_folds


def brute_force(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    ap = 0.0
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        k = sum(1 for s in scores if s >= t)
        new_pos = sum(1 for s, y in zip(scores, labels) if s == t and y == 1)
        ap += (new_pos / len(pos)) * tp / k
    brier = sum((s - y) ** 2 for s, y in zip(scores, labels)) / len(scores)
    return auc, ap, brier


def test_ranking_metrics_match_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = []
    for model in ("a", "b"):
        for _ in range(300):
            s = round(rng.random(), 2)  # few distinct values: many ties
            rows.append(("Jun", model, s, int(rng.random() < s)))
    rows.append(("Jun", "a", 1.0, 1))
    rows.append(("Jun", "a", 0.0, 0))
    df = spark.createDataFrame(rows, "month string, model string, p double, label int")
    got = {r["model"]: r for r in ranking_metrics(df, buckets=16).collect()}
    for model in ("a", "b"):
        sub = [(r[2], r[3]) for r in rows if r[1] == model]
        auc, ap, brier = brute_force([s for s, _ in sub], [y for _, y in sub])
        assert abs(got[model]["roc_auc"] - auc) < 1e-12
        assert abs(got[model]["avg_precision"] - ap) < 1e-12
        assert abs(got[model]["brier"] - brier) < 1e-12


def test_select_model_margin_and_ties(spark):
    rows = [
        ("Jun", "logistic", 0.90), ("Jun", "tree", 0.92), ("Jun", "boosting", 0.92),
        ("Jul", "logistic", 0.90), ("Jul", "tree", 0.80), ("Jul", "boosting", 0.9199),
        ("Aug", "logistic", 0.95), ("Aug", "tree", 0.95), ("Aug", "boosting", 0.90),
    ]
    df = spark.createDataFrame(rows, "month string, model string, roc_auc double")
    got = {r["month"]: r for r in select_model(df, ("logistic", "tree", "boosting"), 0.02).collect()}
    assert (got["Jun"]["chosen"], got["Jun"]["best"]) == ("tree", "tree")
    assert (got["Jul"]["chosen"], got["Jul"]["best"]) == ("logistic", "boosting")
    assert (got["Aug"]["chosen"], got["Aug"]["best"]) == ("logistic", "logistic")


def test_folds_balanced_deterministic_and_partition_free(spark):
    rows = [("Jun" if i % 3 else "Jul", i // 7, i, int(i % 11 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "month string, file_id long, sheet_row long, label int")
    a = stratified_folds(df, buckets=64)
    b = stratified_folds(df.repartition(7, "sheet_row"), buckets=64)
    assert a.exceptAll(b).count() == 0
    sizes = a.groupBy("month", "label", "fold").count().groupBy("month", "label").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.countDistinct("fold").alias("folds")
    )
    assert all(r["spread"] <= 1 and r["folds"] == 5 for r in sizes.collect())
    # Not dealt in row order: consecutive rows do not cycle through the folds.
    ordered = [r["fold"] for r in a.orderBy("sheet_row").collect()]
    assert ordered[:25] != [i % 5 for i in range(25)]
