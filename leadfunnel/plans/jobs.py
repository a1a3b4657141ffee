"""Named jobs: each takes a Spark session and the folder holding the landed tables
and returns a DataFrame. They share one :class:`LeadRun` per folder and session, so the
cleaned table and fitted models are built once however many jobs ask for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.functions import round_half_even
from leadfunnel.operators import bottlenecks as findings
from leadfunnel.operators import (
    assignment,
    cleaning,
    descriptive,
    digest,
    features,
    forecast,
    headers,
    history,
    interventions,
    marketing,
    matrix,
    performance,
    planning,
    restatements,
    scoring,
    snapshots,
    trends,
)
from leadfunnel.plans import outreach
from leadfunnel.plans.run import run_for


def clean_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned lead table, written partitioned by month and read back."""
    return run_for(spark, tables_dir).clean


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many rows each cleaning rule touched (rows loaded, duplicates, untagged, unparsable, ...)."""
    run = run_for(spark, tables_dir)
    columns_loaded = len(cleaning.data_columns(run.tables.lead_rows))
    return cleaning.audit_kept_rows(run.kept_raw, columns_loaded, run.spec)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows failing validation, written to their own table and read back."""
    run = run_for(spark, tables_dir)
    bad = cleaning.quarantine_rows(run.kept_raw, run.tables.rm_roster, run.tables.campaigns, run.spec)
    return run.materialize(bad, "quarantine").select("month", "file_id", "sheet_row", "lead_id", "rule")


def unassigned_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, unassigned leads by the parsed-date rule and by the raw-text rule, with where they disagree."""
    run = run_for(spark, tables_dir)
    return cleaning.unassigned_modes(run.kept_raw, run.spec)


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned lead with its funnel flags, document progress, buckets, talk band and stage order."""
    return run_for(spark, tables_dir).leads.select(*features.FEATURE_COLUMNS)


def funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-step onboarding funnel per month: leads, share, step conversion and leakage."""
    run = run_for(spark, tables_dir)
    return descriptive.funnel(run.leads, run.spec)


def branch_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-step funnel per landing branch and month, computed in one job."""
    run = run_for(spark, tables_dir)
    return descriptive.funnel(run.leads, run.spec, by=("branch", "month"))


def funnel_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six step-to-step transitions per month: leads lost, drop rate and a critical flag."""
    return descriptive.funnel_transitions(funnel(spark, tables_dir))


def funnel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month: first-to-last drop and the steps losing most leads and most share."""
    return descriptive.funnel_summary(funnel(spark, tables_dir))


def largest_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the funnel step after the first that loses the most leads."""
    return descriptive.largest_leak(funnel(spark, tables_dir))


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline monthly KPIs: volume, registrations, connection, effort, completion and gap to target."""
    run = run_for(spark, tables_dir)
    return descriptive.executive_kpis(run.leads, run.tables.monthly_targets, run.spec)


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of the headline KPIs across the loaded months, in calendar order."""
    return descriptive.monthly_trend(executive_kpis(spark, tables_dir))


def rm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per RM and month: volume, outcomes, effort, friction shares and a rank by registrations."""
    run = run_for(spark, tables_dir)
    return descriptive.rm_summary(run.leads, run.spec)


def rm_workload_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RM's lead load per month against an even split (±20% counts as balanced)."""
    return descriptive.rm_workload_balance(run_for(spark, tables_dir).leads)


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquisition source and month: volume, registrations, connection, completion and drop-off."""
    return descriptive.source_summary(run_for(spark, tables_dir).leads)


def campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and month: volume, outcomes, drop-off and share of the month's registrations."""
    return descriptive.campaign_summary(run_for(spark, tables_dir).leads)


def allocation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per allocation type and month: the same segment metrics as the other summaries."""
    return descriptive.allocation_summary(run_for(spark, tables_dir).leads)


def source_quadrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source placed in a volume-by-conversion quadrant split at the medians across sources."""
    return descriptive.source_quadrants(source_summary(spark, tables_dir))


def registration_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration rate with a 90% Wilson interval for every source, campaign and RM of a month."""
    run = run_for(spark, tables_dir)
    return descriptive.registration_intervals(run.leads, run.spec.wilson_z)


def target_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations against the monthly target: gap, share done, capped progress and gauge zone."""
    run = run_for(spark, tables_dir)
    return descriptive.target_progress(run.clean, run.tables.monthly_targets, run.spec)


def stage_b_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the registration rate among leads with all six documents, with its Wilson interval."""
    run = run_for(spark, tables_dir)
    return descriptive.stage_b_rate(run.leads, run.spec.wilson_z)


def disposition_friction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, leads stuck in the four friction buckets (not interested, busy, no pickup, follow-up)."""
    run = run_for(spark, tables_dir)
    return descriptive.disposition_friction(run.leads, run.spec)


def stage_friction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, leads in the two document-failure stages."""
    run = run_for(spark, tables_dir)
    return descriptive.stage_friction(run.clean, run.spec)


def worst_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the lowest-converting source and campaign among those with enough leads."""
    return descriptive.worst_segment(run_for(spark, tables_dir).leads)


def late_snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sheets that arrived after a newer snapshot of their branch and month, so were not used."""
    return snapshots.late_snapshot_audit(run_for(spark, tables_dir).tables.sheet_files)


def snapshot_stage_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and month, how leads moved between stages from the earliest to the current sheet."""
    t = run_for(spark, tables_dir).tables
    return snapshots.snapshot_stage_moves(t.lead_rows, t.sheet_files)


def lead_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's stage, documents and RM over the landed snapshots, as validity intervals."""
    t = run_for(spark, tables_dir).tables
    return history.lead_history(t.lead_rows, t.sheet_files)


def kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every landed sheet changed its month's headline figures, to explain restated numbers."""
    t = run_for(spark, tables_dir).tables
    return restatements.kpi_restatements(t.lead_rows, t.sheet_files)


def early_lead_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid-month, each open lead's chance to register by month end, learned from the month before."""
    return outreach.early_scores(run_for(spark, tables_dir)).select("month", "file_id", "sheet_row", "lead_id", "p", "outcome")


def month_end_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the mid-month sheets, the registrations a month will end with, against its target."""
    return outreach.month_end_outlook(run_for(spark, tables_dir))


def connection_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much a call would raise each unreached lead's chance to complete its documents."""
    return outreach.connection_uplift(run_for(spark, tables_dir))


def missing_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and found headers of every landed sheet; sheets with missing columns are logged as warnings."""
    report = headers.missing_column_report(run_for(spark, tables_dir).tables.sheet_files)
    headers.warn_of_missing_columns(report)
    return report


def conversion_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources, campaigns and RMs against their rate of the month before, flagged where it moved beyond chance."""
    return trends.conversion_drift_alerts(registration_intervals(spark, tables_dir))


# ---- model-backed jobs ---------------------------------------------------------


def model_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form design matrix (early-lifecycle features, completion label) of every lead."""
    run = run_for(spark, tables_dir)
    return matrix.model_matrix_long(run.leads, run.spec)


def lead_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead's 0-100 quality score from the month's class-balanced penalised logistic model."""
    return run_for(spark, tables_dir).models.quality_scores


def quality_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised coefficients of each month's quality model with direction and share of weight."""
    return run_for(spark, tables_dir).models.quality_weights


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead's cross-validation fold (five, shuffled, keeping the completion balance)."""
    return run_for(spark, tables_dir).models.folds


def out_of_fold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead's completion probability from each candidate model fitted without its fold."""
    return run_for(spark, tables_dir).models.out_of_fold


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated ROC-AUC, average precision and Brier score of the three candidates per month."""
    return run_for(spark, tables_dir).models.comparison


def model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Stage A model chosen per month: logistic unless another wins by the AUC margin."""
    return run_for(spark, tables_dir).models.selection


def next_month_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Stage A candidate fitted on one month and tested on the next, to see whether scores hold up."""
    return run_for(spark, tables_dir).models.next_month


def lead_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead's registration probability (Stage A times Stage B) with its risk band."""
    return run_for(spark, tables_dir).models.lead_scores


def model_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen model explained: odds ratios, tree rules or feature importances."""
    return run_for(spark, tables_dir).models.explanation()


# ---- planning, forecasts, interventions, marketing, bottlenecks --------------------


def _totals(run):
    """Per-month N, R, K and target with the derived planning ratios."""

    t = descriptive.with_targets(descriptive.month_totals(run.leads), run.tables.monthly_targets, run.spec)
    return planning.planning_base(t)


def target_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six headline planning metrics per month against the target."""
    return planning.target_summary(_totals(run_for(spark, tables_dir)))


def realistic_ceiling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations if document completion doubled (capped), and the shortfall left."""
    return planning.realistic_ceiling(_totals(run_for(spark, tables_dir)))


def path_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion needed, volume needed and a blended plan to reach the monthly target."""
    return planning.path_to_target(_totals(run_for(spark, tables_dir)))


def lever_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-lever what-ifs per month (conversion, volume, completion) with their gap to target."""
    return planning.lever_sweep(_totals(run_for(spark, tables_dir)))


def source_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, registrations and rate per source and month, the base of the forecasts."""
    return forecast.source_rates(run_for(spark, tables_dir).leads)


def forecast_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected registrations per source under each volume plan, with rate-uncertainty bounds."""
    run = run_for(spark, tables_dir)
    return forecast.forecast_by_source(forecast.source_rates(run.leads), run.tables.volume_plans, run.spec.wilson_z)


def forecast_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total expected registrations per plan with a resampled 90% interval from outcome noise."""
    run = run_for(spark, tables_dir)
    rates = forecast.source_rates(run.leads)
    by_source = forecast.forecast_by_source(rates, run.tables.volume_plans, run.spec.wilson_z)
    plans = forecast.planned_volumes(rates, run.tables.volume_plans)
    return forecast.forecast_total(by_source, plans, run.spec.forecast_draws, run.spec.seed, run.spec.forecast_confidence)


def forecast_by_rm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected registrations per RM under each plan, from lead share, rate and efficiency."""
    run = run_for(spark, tables_dir)
    totals = forecast.plan_totals(forecast.source_rates(run.leads), run.tables.volume_plans)
    return forecast.forecast_by_rm(run.models.scored_leads, totals)


def rm_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RM's registrations against what their lead mix predicts, with efficiency and a verdict."""
    run = run_for(spark, tables_dir)
    return performance.rm_performance(run.models.scored_leads, run.spec)


def rm_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each RM's trend in efficiency over the loaded months, with bounds from the noise of single months."""
    return trends.rm_learning_curve(run_for(spark, tables_dir).models.scored_leads)


def verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of RMs per performance verdict per month, zeros included."""
    return performance.verdict_counts(rm_performance(spark, tables_dir))


def rm_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five weakest and five strongest RMs by efficiency per month."""
    return performance.rm_extremes(rm_performance(spark, tables_dir))


def worst_rm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the RM with the lowest efficiency against predicted registrations."""
    return performance.worst_rm(rm_performance(spark, tables_dir))


def coaching_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations gained by coaching the bottom-quartile RMs up to the median efficiency."""
    return performance.coaching_uplift(rm_performance(spark, tables_dir))


def model_free_uplifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four interventions sized per month without a model: source shift, completion, connection, recovery."""
    run = run_for(spark, tables_dir)
    return interventions.model_free_uplifts(run.leads, forecast.source_rates(run.leads), run.spec)


def ranked_interventions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All interventions of a month ranked by uplift, with running uplift and projection."""
    run = run_for(spark, tables_dir)
    regs = descriptive.month_totals(run.leads).select("month", "registrations")
    return interventions.ranked_interventions(model_free_uplifts(spark, tables_dir), coaching_uplift(spark, tables_dir), regs)


def intervention_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline, total uplift, best case and shortfall against target per month."""
    return interventions.intervention_summary(ranked_interventions(spark, tables_dir), _totals(run_for(spark, tables_dir)))


def _ranking(spark, tables_dir, with_quality: bool):
    """Sources and campaigns ranked by registrations per thousand leads, shared by the marketing jobs."""
    run = run_for(spark, tables_dir)
    quality = run.models.quality_scores if with_quality else None
    return marketing.channel_ranking(run.leads, quality)


def channel_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources and campaigns ranked by registrations per thousand leads, with shares and quality."""
    return _ranking(spark, tables_dir, True)


def top_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most efficient campaigns of each month."""
    return marketing.top_campaigns(_ranking(spark, tables_dir, False))


def budget_reallocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A month's lead volume re-split across sources by efficiency, with the expected gain."""
    return marketing.budget_reallocation(_ranking(spark, tables_dir, False))


def marketing_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best sources by quality, conversion and volume, best campaign and reallocation gain."""
    ranking = _ranking(spark, tables_dir, True)
    return marketing.marketing_highlights(ranking, marketing.budget_reallocation(ranking))


def quality_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lead-quality score by RM, source and campaign per month."""
    run = run_for(spark, tables_dir)
    q = run.leads.join(run.models.quality_scores.drop("lead_id"), ["month", "file_id", "sheet_row"])
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("rm_name", "source", "campaign")])

    g = q.select("month", "lead_quality_score", F.inline(dims)).groupBy("month", "dimension", "value").agg(
        F.count(F.lit(1)).alias("leads"), F.avg("lead_quality_score").alias("_q")
    )
    return g.select("month", "dimension", "value", "leads", round_half_even("_q", 1).alias("avg_quality"))


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of leads per risk band per month."""
    return scoring.risk_summary(run_for(spark, tables_dir).models.lead_scores)


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of registration probabilities in 50 bins on [0, 1] and the median, per month."""
    return scoring.score_distribution(run_for(spark, tables_dir).models.lead_scores)


def top_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 leads most likely to register per month, for callers to prioritise."""
    return scoring.top_leads(run_for(spark, tables_dir).models.scored_leads)


def lead_scores_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration scores summarised per landing branch and month, to compare branches."""
    return scoring.scores_by_segment(run_for(spark, tables_dir).models.scored_leads, "branch")


def open_lead_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active RM each open lead should go to for most expected registrations at balanced loads."""
    run = run_for(spark, tables_dir)
    return assignment.open_lead_assignment(run.models.scored_leads, run.tables.rm_roster)


def calibration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored probabilities against actual registrations, with range and flag checks, per month."""
    return scoring.calibration_check(run_for(spark, tables_dir).models.scored_leads)


def bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten bottleneck findings of each month with culprit, metric and root cause."""
    run = run_for(spark, tables_dir)
    return findings.bottlenecks(
        largest_leak(spark, tables_dir),
        worst_rm(spark, tables_dir),
        worst_segment(spark, tables_dir),
        disposition_friction(spark, tables_dir),
        stage_friction(spark, tables_dir),
        run.spec,
    )


def bottleneck_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's findings split into critical and monitor, with counts."""
    return findings.bottleneck_severity(bottlenecks(spark, tables_dir))


def executive_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly narrative digest as ordered text lines."""
    return digest.executive_digest(
        executive_kpis(spark, tables_dir),
        bottlenecks(spark, tables_dir),
        ranked_interventions(spark, tables_dir),
        realistic_ceiling(spark, tables_dir),
        path_to_target(spark, tables_dir),
    )
