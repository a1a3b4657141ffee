"""Models tested on the next month, and scores kept current by a stream."""

import math
from dataclasses import replace

import pytest

from leadfunnel.operators import matrix, validation
from leadfunnel.plans.modelling import ModelStage
from leadfunnel.plans.run import LeadRun
from leadfunnel.sources.tables import read_table
from leadfunnel.spec import DEFAULT_SPEC

FEW_FITS = replace(DEFAULT_SPEC, cv_folds=2)


def test_levels_of_another_month_set_no_indicator(spark):
    spec = replace(DEFAULT_SPEC, categorical_features=("source", "campaign"))
    leads = spark.createDataFrame([("Google", "x"), ("Referral", "new")], "source string, campaign string")
    got = matrix.with_known_levels(leads, {"source": ["Google", "Meta"], "campaign": ["a", "x"]}, spec)
    assert [tuple(row) for row in got.collect()] == [("Google", "x"), ("Google", "a")]


def test_metrics_of_the_next_month_by_hand(spark):
    rows = [("Jul", "m", "Jun", 1, 1, 0.75), ("Jul", "m", "Jun", 0, 0, 0.25), ("Jul", "m", "Jun", 0, 1, 0.75), ("Aug", "m", "Jul", 1, 0, 0.5)]
    stage_b = spark.createDataFrame([("Jun", 0.5), ("Jul", 0.0)], "month string, rate double")
    got = {row["month"]: row.asDict() for row in validation.next_month_metrics(spark.createDataFrame(rows, ModelStage.NEXT_MONTH_SCHEMA), stage_b).collect()}
    july = got["Jul"]
    assert (july["leads"], july["roc_auc"], july["avg_precision"], july["predicted"], july["actual"]) == (3, 0.75, 0.5, 0.875, 2)
    assert math.isclose(july["brier"], (0.0625 + 0.0625 + 0.5625) / 3) and math.isclose(july["rel_error"], 1.125 / 2)
    assert got["Aug"]["roc_auc"] is None and got["Aug"]["avg_precision"] is None and got["Aug"]["rel_error"] == 0


def test_each_month_is_scored_by_the_model_of_the_one_before(spark, small_dir, tmp_path):
    run = LeadRun(spark, small_dir, work_dir=str(tmp_path))
    got = ModelStage(run, boosting_trees=2).next_month.collect()
    assert sorted((row["train_month"], row["month"], row["model"]) for row in got) == sorted((a, b, m) for a, b in (("Jun", "Jul"), ("Jul", "Aug")) for m in ("logistic", "tree", "boosting"))
    leads = {row["month"]: row["count"] for row in run.clean.groupBy("month").count().collect()}
    for row in got:
        assert row["leads"] == leads[row["month"]] and 0.5 < row["roc_auc"] <= 1 and 0 < row["brier"] < 0.25 and row["predicted"] > 0


@pytest.fixture(scope="module")
def batch(spark, small_dir):
    sheets = read_table(spark, small_dir, "sheet_files").select("file_id", "branch", "as_of", "landed_at")
    return read_table(spark, small_dir, "lead_rows").join(sheets, "file_id")
