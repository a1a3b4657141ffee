import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from leadfunnel.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    """Leads with two numbers (one of them also negative) and five indicators, in two months."""
    rng = random.Random(3)
    made = []
    for i in range(3000):
        talk, shift, level = rng.choice([0.0, 0.0, float(rng.randrange(1, 50))]), float(rng.randrange(-3, 4)), rng.randrange(6)
        chance = 0.1 + 0.5 * (talk > 20) + 0.2 * (shift < 0) + 0.15 * (level == 2)
        features = {0: talk, 1: shift} | ({1 + level: 1.0} if level else {})
        vector = Vectors.sparse(7, {k: v for k, v in features.items() if v})
        made.append(("Jun" if i % 3 else "Jul", i % 7, i, int(rng.random() < chance), i % 2, vector if i % 5 else Vectors.dense(vector.toArray())))
    columns = ["month", "file_id", "sheet_row", "label", "fold", "features"]
    return spark.createDataFrame(made, columns).withColumns({c: F.col(c).cast("int") for c in ("label", "fold")}).cache()


def test_all_folds_at_once_agree_with_single_fits(rows):
    models = boosting.fit_boosted_trees(rows, folds=2, trees=6)
    assert set(models) == {(month, fold) for month in ("Jun", "Jul") for fold in (0, 1)}
    p = boosting.boosted_probability(models, F.col("month"), F.col("fold"))
    got = {r["sheet_row"]: r["p"] for r in rows.select("sheet_row", p.alias("p")).collect()}
    for month, fold in models:
        own = rows.filter(F.col("month") == month)
        single = GBTClassifier(maxIter=6, maxDepth=3, stepSize=0.1, maxBins=64, seed=1).fit(own.filter(F.col("fold") != fold))
        held = single.transform(own.filter(F.col("fold") == fold)).select("sheet_row", vector_to_array("probability")[1].alias("p")).collect()
        # Equally good splits of a few rows may fall either way, so a few rows can differ.
        assert sum(abs(got[r["sheet_row"]] - r["p"]) for r in held) / len(held) < 0.01


def test_trees_do_not_depend_on_partitioning(rows):
    one, other = (boosting.fit_boosted_trees(r, trees=6)["Jun", None] for r in (rows.coalesce(1), rows.repartition(7, "sheet_row")))
    assert all((a.value == b.value).all() and (a.lo == b.lo).all() for a, b in zip(one.trees, other.trees, strict=True))
    assert one.importances.argmax() == 0 and abs(one.importances.sum() - 1) < 1e-9


def test_a_level_of_trees_is_one_job_for_all_models(spark, rows):
    tracker, group = spark.sparkContext.statusTracker(), "boosting-jobs"
    spark.sparkContext.setJobGroup(group, "")
    boosting.fit_boosted_trees(rows, folds=2, trees=10)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(tracker.getJobIdsForGroup(group)) < 45


def test_single_trees_of_all_folds_take_one_job_a_level_and_agree_with_single_fits(spark, rows):
    tracker, group = spark.sparkContext.statusTracker(), "share-trees"
    spark.sparkContext.setJobGroup(group, "")
    models = boosting.fit_share_trees(rows, folds=2)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(tracker.getJobIdsForGroup(group)) < 15
    got = {r["sheet_row"]: r["p"] for r in rows.select("sheet_row", boosting.boosted_probability(models, F.col("month"), F.col("fold")).alias("p")).collect()}
    for month, fold in models:
        own = rows.filter(F.col("month") == month)
        single = DecisionTreeRegressor(labelCol="label", maxDepth=4, minInstancesPerNode=50, maxBins=64, seed=1).fit(own.filter(F.col("fold") != fold))
        held = single.transform(own.filter(F.col("fold") == fold)).select("sheet_row", "prediction").collect()
        assert sum(abs(got[r["sheet_row"]] - r["prediction"]) for r in held) / len(held) < 0.01


def test_growing_a_level_needs_no_shuffle(spark, rows):
    tracker, group = spark.sparkContext.statusTracker(), "boosting-stages"
    spark.sparkContext.setJobGroup(group, "")
    boosting.fit_boosted_trees(rows, folds=2, trees=5)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {job: len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(group)}
    # One stage deals out the rows, which later jobs skip, and one sums them up.
    assert all(stages[job] <= 2 for job in sorted(stages)[-15:])


def test_a_fold_without_other_rows_gets_no_splits(rows):
    own = rows.filter("month = 'Jul' and fold = 0")
    models = boosting.fit_boosted_trees(own, folds=2, trees=2)
    assert not any(tree.value.any() for tree in models["Jul", 0].trees) and models["Jul", 1].trees[0].value.any()
