import tempfile

from leadfunnel.plans import pipeline


def _table(spark, rows):
    return spark.createDataFrame(rows, "month string, value long")


def test_whole_run_publishes_every_result(spark, small_dir):
    manifest = pipeline.analyze_month_job(spark, small_dir)
    rows = manifest.collect()
    assert {r["table"] for r in rows} == set(pipeline.RESULTS)
    months = {r["month"] for r in rows if r["table"] == "clean_leads"}
    assert months and all(r["rows"] > 0 for r in rows if r["table"] in ("clean_leads", "funnel", "lead_scores"))
    assert {r["month"] for r in rows if r["table"] == "funnel"} == months


def test_stage_tables_keep_each_attempt_whole(spark, small_dir):
    from leadfunnel.plans.run import LeadRun

    run = LeadRun(spark, small_dir, work_dir=tempfile.mkdtemp(prefix="work-"))
    assert run.stored("stage") is None
    first = run.materialize(_table(spark, [("Jun", 1), ("Jul", 2)]), "stage")
    second = run.materialize(_table(spark, [("Jun", 10)]), "stage")
    # A second write never touches the files an earlier reader is using.
    assert sorted(tuple(r) for r in first.collect()) == [("Jul", 2), ("Jun", 1)]
    assert [tuple(r) for r in second.collect()] == [("Jun", 10)]
    assert [tuple(r) for r in run.stored("stage").select("month", "value").collect()] == [("Jun", 10)]
