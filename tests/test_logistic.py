import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from leadfunnel.operators import logistic, scoring


@pytest.fixture(scope="module")
def rows(spark):
    """Leads with a large and a small number and four indicators; in May none has label 1."""
    rng = random.Random(5)
    made = []
    for i in range(3000):
        month = ("Jun", "Jul", "May")[i % 3]
        talk, dials, level = float(rng.randrange(0, 2000)), float(rng.randrange(4)), rng.randrange(5)
        chance = 0.1 + 0.4 * (talk > 900) + 0.1 * dials * (level == 2)
        vector = Vectors.sparse(6, {k: v for k, v in ({0: talk, 1: dials} | ({1 + level: 1.0} if level else {})).items() if v})
        made.append((month, i, int(month != "May" and rng.random() < chance), i % 2, vector if i % 5 else Vectors.dense(vector.toArray())))
    columns = ["month", "sheet_row", "label", "fold", "features"]
    return spark.createDataFrame(made, columns).withColumns({c: F.col(c).cast("int") for c in ("label", "fold")}).cache()


def test_all_folds_at_once_agree_with_single_fits_in_few_jobs(spark, rows):
    tracker, group = spark.sparkContext.statusTracker(), "logistic-jobs"
    spark.sparkContext.setJobGroup(group, "")
    models = logistic.fit_logistic(rows, folds=2)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert set(models) == {(month, fold) for month in ("Jun", "Jul", "May") for fold in (0, 1)}
    assert 0 < len(tracker.getJobIdsForGroup(group)) < 60
    p = logistic.logistic_probability(models, F.col("month"), F.col("fold"))
    got = {r["sheet_row"]: r["p"] for r in rows.select("sheet_row", p.alias("p")).collect()}
    for month, fold in models:
        own = rows.filter(F.col("month") == month)
        train = own.filter(F.col("fold") != fold)
        single = scoring.candidate_estimator("logistic", train.count()).setTol(1e-10).fit(train)
        held = single.transform(own.filter(F.col("fold") == fold)).select("sheet_row", vector_to_array("probability")[1].alias("p")).collect()
        assert held and all(abs(got[r["sheet_row"]] - r["p"]) < 1e-4 for r in held)
