"""Reference SQL (DuckDB) for the queries whose result SQL can state exactly.

Each query's SQL lives beside its Spark code; this module only prefixes the shared
views (clean_leads, engineer_features) so that every statement runs alone over the
landed tables registered under their names.
"""

from __future__ import annotations

from leadfunnel.operators import cleaning, descriptive, features, snapshots

_PRELUDE = (
    "WITH clean_leads AS (" + cleaning.CLEAN_LEADS_SQL + "),\n"
    "engineer_features AS (" + features.ENGINEER_FEATURES_SQL + ")\n"
)

_QUERIES = {
    "clean_leads": cleaning.CLEAN_LEADS_RESULT_SQL,
    "cleaning_audit": cleaning.CLEANING_AUDIT_SQL,
    "quarantine_bad_rows": cleaning.QUARANTINE_BAD_ROWS_SQL,
    "unassigned_modes": cleaning.UNASSIGNED_MODES_SQL,
    "engineer_features": features.ENGINEER_FEATURES_RESULT_SQL,
    "funnel": descriptive.FUNNEL_SQL,
    "branch_funnel": descriptive.BRANCH_FUNNEL_SQL,
    "funnel_transitions": descriptive.FUNNEL_TRANSITIONS_SQL,
    "funnel_summary": descriptive.FUNNEL_SUMMARY_SQL,
    "largest_leak": descriptive.LARGEST_LEAK_SQL,
    "executive_kpis": descriptive.EXECUTIVE_KPIS_SQL,
    "monthly_trend": descriptive.MONTHLY_TREND_SQL,
    "rm_summary": descriptive.RM_SUMMARY_SQL,
    "rm_workload_balance": descriptive.RM_WORKLOAD_BALANCE_SQL,
    "source_summary": descriptive.SOURCE_SUMMARY_SQL,
    "campaign_summary": descriptive.CAMPAIGN_SUMMARY_SQL,
    "allocation_summary": descriptive.ALLOCATION_SUMMARY_SQL,
    "source_quadrants": descriptive.SOURCE_QUADRANTS_SQL,
    "registration_intervals": descriptive.REGISTRATION_INTERVALS_SQL,
    "target_progress": descriptive.TARGET_PROGRESS_SQL,
    "stage_b_rate": descriptive.STAGE_B_RATE_SQL,
    "stage_friction": descriptive.STAGE_FRICTION_SQL,
    "disposition_friction": descriptive.DISPOSITION_FRICTION_SQL,
    "worst_segment": descriptive.WORST_SEGMENT_SQL,
}


def reference_sql() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL."""
    out = {name: _PRELUDE + sql for name, sql in _QUERIES.items()}
    out["late_snapshot_audit"] = snapshots.LATE_SNAPSHOT_AUDIT_SQL
    out["snapshot_stage_moves"] = snapshots.SNAPSHOT_STAGE_MOVES_SQL
    intervals = ",\nregistration_intervals AS (" + descriptive.REGISTRATION_INTERVALS_SQL + ")\n"
    return out
