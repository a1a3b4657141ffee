"""The whole monthly run: landed sheets to every result table, and their publication.

:func:`analyze` builds every result as a DataFrame over one shared run (cleaned table
written once, models fitted once, scored table written once). :func:`write_result_tables`
publishes them into one stable folder, a table per result: months in this run replace their
earlier results, other months are left alone, and all results change in one step at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.plans import jobs
from leadfunnel.plans.run import run_for
from leadfunnel.plans.store import PublishedTables
from leadfunnel.session import work_path

RESULTS = (
    "clean_leads",
    "cleaning_audit",
    "quarantine_bad_rows",
    "unassigned_modes",
    "executive_kpis",
    "monthly_trend",
    "rm_summary",
    "rm_workload_balance",
    "late_snapshot_audit",
    "snapshot_stage_moves",
    "source_summary",
    "campaign_summary",
    "allocation_summary",
    "funnel",
    "branch_funnel",
    "funnel_transitions",
    "funnel_summary",
    "target_progress",
    "source_quadrants",
    "registration_intervals",
    "lead_quality_scores",
    "quality_weights",
    "quality_by_segment",
    "model_comparison",
    "model_selection",
    "stage_b_rate",
    "lead_scores",
    "model_explanation",
    "risk_summary",
    "score_distribution",
    "top_leads",
    "calibration_check",
    "lead_scores_by_branch",
    "rm_performance",
    "verdict_counts",
    "rm_extremes",
    "source_rates",
    "forecast_by_source",
    "forecast_total",
    "forecast_by_rm",
    "model_free_uplifts",
    "coaching_uplift",
    "ranked_interventions",
    "intervention_summary",
    "target_summary",
    "realistic_ceiling",
    "path_to_target",
    "lever_sweep",
    "channel_ranking",
    "top_campaigns",
    "budget_reallocation",
    "marketing_highlights",
    "bottlenecks",
    "bottleneck_severity",
    "executive_digest",
)


def analyze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every result table of the monthly run, as DataFrames over one shared run."""
    return {name: getattr(jobs, name)(spark, tables_dir) for name in RESULTS}


def write_result_tables(results: dict[str, DataFrame], out_dir: str, threads: int = 8, months: Sequence[str] = (), file_format: str = "parquet") -> PublishedTables:
    """Publish all results into ``out_dir`` in one step, replacing only the months processed.

    These are the months named, or else those that a result has rows for. A result without rows
    for a named month loses the rows it had there. ``file_format`` may be csv.

    Tables are written from a small thread pool: most are small aggregates whose jobs
    are dominated by scheduling latency, so concurrent submission keeps the cluster busy.
    """
    store = PublishedTables(next(iter(results.values())).sparkSession, out_dir, file_format)
    store.publish(results, months or None, threads=threads)
    return store


def results_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder that keeps the results for a tables folder from run to run."""
    return work_path(spark, name, hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def analyze_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run everything and publish it; the rows of each published table and month."""
    run = run_for(spark, tables_dir)
    store = write_result_tables(analyze(spark, tables_dir), results_dir(spark, tables_dir, "analysis"), months=run.months)
    run.release()
    return store.counts()


def write_result_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every result into the folder kept for these tables; the rows of each table and month."""
    run = run_for(spark, tables_dir)
    store = write_result_tables(analyze(spark, tables_dir), results_dir(spark, tables_dir, "results"), months=run.months)
    run.release()
    return store.counts()
