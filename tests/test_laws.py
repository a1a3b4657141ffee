"""Laws the results must satisfy on real data, including fitted models."""

from pyspark.sql import functions as F

from leadfunnel.plans import jobs


def test_audit_balances_with_clean_table(spark, odd_dir):
    audit = {(r["month"], r["rule"]): r["affected"] for r in jobs.cleaning_audit(spark, odd_dir).collect()}
    months = {m for m, _ in audit}
    kept = sum(audit[(m, "rows_loaded")] - audit[(m, "duplicates_removed")] for m in months)
    assert kept == jobs.clean_leads(spark, odd_dir).count()
    assert all((m, r) in audit for m in months for r in ("unknown_stage", "never_dialed", "unassigned"))


def test_clean_leads_key_and_flags(spark, odd_dir):
    clean = jobs.clean_leads(spark, odd_dir)
    assert clean.groupBy("file_id", "sheet_row").count().filter("count > 1").count() == 0
    feats = jobs.engineer_features(spark, odd_dir)
    bad = feats.filter(~F.col("registered").isin(0, 1) | ~F.col("completed_docs").isin(0, 1) | ~F.col("is_connected").isin(0, 1))
    assert bad.count() == 0


def test_branch_funnel_sums_to_funnel(spark, small_dir):
    b = jobs.branch_funnel(spark, small_dir).groupBy("month", "step").agg(F.sum("leads").alias("leads"))
    f = jobs.funnel(spark, small_dir).select("month", "step", "leads")
    assert b.exceptAll(f).count() == 0 and f.exceptAll(b).count() == 0


def test_model_laws(spark, small_dir):
    q = jobs.lead_quality_scores(spark, small_dir)
    assert q.filter((F.col("lead_quality_score") < 0) | (F.col("lead_quality_score") > 100)).count() == 0
    assert q.groupBy("month").agg(F.min("lead_quality_score").alias("m")).filter("m != 0").count() == 0
    w = jobs.quality_weights(spark, small_dir).groupBy("month").agg(F.sum("weight_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 0.5 for r in w)
    scores = jobs.lead_scores(spark, small_dir)
    assert scores.filter((F.col("p_register") < 0) | (F.col("p_register") > F.col("p_complete_docs") + 1e-4) | (F.col("p_complete_docs") > 1)).count() == 0
    cal = jobs.calibration_check(spark, small_dir).collect()
    assert all(r["passed"] and r["out_of_range"] == 0 and r["bad_flags"] == 0 for r in cal)
    cmp = jobs.model_comparison(spark, small_dir).collect()
    assert {r["model"] for r in cmp} == {"logistic", "tree", "boosting"}
    perf = jobs.rm_performance(spark, small_dir)
    wrong = perf.filter(
        ((F.col("efficiency") >= 1.10) & (F.col("verdict") != "Outperformed"))
        | ((F.col("efficiency") <= 0.90) & (F.col("verdict") != "Underperformed"))
    )
    assert wrong.count() == 0
    counts = jobs.verdict_counts(spark, small_dir).groupBy("month").agg(F.sum("rms").alias("n"))
    rms = perf.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    assert counts.exceptAll(rms).count() == 0
    dist = jobs.score_distribution(spark, small_dir).groupBy("month").agg(F.sum("leads").alias("n"), F.count(F.lit(1)).alias("bins"))
    n = jobs.clean_leads(spark, small_dir).groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    assert dist.select("month", "n").exceptAll(n).count() == 0
    assert all(r["bins"] == 50 for r in dist.collect())


def test_scores_by_branch_match_brute_force(spark, small_dir):
    got = jobs.lead_scores_by_branch(spark, small_dir).toPandas()
    scores = jobs.lead_scores(spark, small_dir).select("month", "file_id", "sheet_row", "p_register", "risk_category").toPandas()
    leads = jobs.engineer_features(spark, small_dir).select("month", "file_id", "sheet_row", "registered").toPandas()
    branches = jobs.clean_leads(spark, small_dir).select("file_id", "branch").distinct().toPandas()
    rows = scores.merge(leads, on=["month", "file_id", "sheet_row"]).merge(branches, on="file_id")
    assert len(rows) == len(scores)
    want = {}
    for (month, branch), g in rows.groupby(["month", "branch"]):
        want[(month, branch)] = (len(g), g["p_register"].sum(), int(g["registered"].sum()), g["p_register"].mean(),
                                 int((g["risk_category"] == "High Probability").sum()),
                                 int((g["risk_category"] == "Low Probability").sum()))
    assert len(got) == len(want)
    for r in got.itertuples():
        n, expected, actual, mean, high, low = want[(r.month, r.branch)]
        assert r.leads == n and r.registrations == actual and r.high_probability == high and r.low_probability == low
        assert abs(r.expected_registrations - expected) <= 0.005 + 1e-9 and abs(r.mean_p_register - mean) <= 5e-5 + 1e-12
        assert r.high_probability + r.medium_probability + r.low_probability == r.leads
