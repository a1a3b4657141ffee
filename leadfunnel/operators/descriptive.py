"""Descriptive aggregations: headline KPIs, segment summaries and the seven-step funnel.

Every operator takes ``by`` scope columns (default: month) and answers for all scopes in
one job. Aggregates are single ``groupBy`` passes with partial (map-side) aggregation;
windows run only over the small aggregated results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.functions import percent, round_half_even, safe_ratio, wilson_bounds
from leadfunnel.session import broadcast_if_small
from leadfunnel.spec import DEFAULT_SPEC, FUNNEL_STEPS, MONTHS, FunnelSpec

BY_MONTH = ("month",)


def with_targets(df: DataFrame, monthly_targets: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Attach the month's registration target (the default when the month has none)."""
    targets = broadcast_if_small(monthly_targets.select("month", F.col("target_registrations").alias("_target")))
    return df.join(targets, "month", "left").withColumn(
        "target", F.coalesce(F.col("_target"), F.lit(spec.default_target)).cast("bigint")
    ).drop("_target")


def month_totals(leads: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """N, R, K and friends per scope, from one aggregate."""
    return leads.groupBy(*by).agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("registered").cast("bigint").alias("registrations"),
        F.sum("completed_docs").cast("bigint").alias("docs_complete"),
        F.sum("is_connected").cast("bigint").alias("connected"),
        F.avg("talk_time").alias("_avg_talk"),
        F.avg("auto_dials").alias("_avg_auto"),
        F.avg("manual_dials").alias("_avg_manual"),
    )


def executive_kpis(leads: DataFrame, monthly_targets: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Headline KPIs per month: volume, registrations, connection, effort, completion, target gap."""
    t = with_targets(month_totals(leads), monthly_targets, spec)
    return t.select(
        "month",
        "leads",
        "registrations",
        percent("registrations", "leads").alias("registration_pct"),
        percent("connected", "leads").alias("connected_pct"),
        round_half_even("_avg_talk", 1).alias("avg_talk_time"),
        round_half_even("_avg_auto", 2).alias("avg_auto_dials"),
        round_half_even("_avg_manual", 2).alias("avg_manual_dials"),
        "docs_complete",
        percent("docs_complete", "leads").alias("completion_pct"),
        percent("registrations", F.greatest(F.col("docs_complete"), F.lit(1))).alias("reg_per_complete_pct"),
        "target",
        (F.col("target") - F.col("registrations")).alias("gap"),
    )


def segment_metrics(leads: DataFrame, key: str, by: Sequence[str] = BY_MONTH, extra: dict | None = None) -> DataFrame:
    """Per (scope, key): counts, means and percentages of the key's leads.

    ``lead_share_pct`` is the key's share of the scope's leads, from a window sum over the
    aggregated rows (one row per key), not over lead rows.
    """
    aggs = [
        F.count(F.lit(1)).alias("leads"),
        F.sum("registered").cast("bigint").alias("registrations"),
        F.sum("completed_docs").cast("bigint").alias("docs_complete"),
        F.sum("is_connected").cast("bigint").alias("connected"),
        F.avg("talk_time").alias("_avg_talk"),
        F.avg("auto_dials").alias("_avg_auto"),
        F.avg("manual_dials").alias("_avg_manual"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    g = leads.groupBy(*by, key).agg(*aggs)
    scope = Window.partitionBy(*by)
    return g.select(
        *by,
        key,
        "leads",
        "registrations",
        "docs_complete",
        "connected",
        round_half_even("_avg_talk", 1).alias("avg_talk_time"),
        round_half_even("_avg_auto", 2).alias("avg_auto_dials"),
        round_half_even("_avg_manual", 2).alias("avg_manual_dials"),
        percent("leads", F.sum("leads").over(scope)).alias("lead_share_pct"),
        percent("registrations", "leads").alias("registration_pct"),
        percent("connected", "leads").alias("connected_pct"),
        percent("docs_complete", "leads").alias("completion_pct"),
        *(extra or {}).keys(),
    )


def rm_summary(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Per RM: segment metrics, friction shares and a raw rank by registrations."""
    extra = {f"_{b}": F.count_if(F.col("sub_bucket") == b) for b in ("not_interested", "busy", "dnp", "follow_up")}
    extra["_incomplete"] = F.count_if(F.col("lead_stage") == spec.incomplete_stage)
    m = segment_metrics(leads, "rm_name", by, extra)
    rank = Window.partitionBy(*by).orderBy(F.desc("registrations"), F.asc("rm_name"))
    shares = {f"{b}_pct": percent(f"_{b}", "leads") for b in ("not_interested", "busy", "dnp", "follow_up")}
    shares["incomplete_pct"] = percent("_incomplete", "leads")
    return m.withColumns(shares).withColumn("rm_rank_raw", F.row_number().over(rank)).drop(*extra.keys())


def source_summary(leads: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Per source: segment metrics and drop-off (100 minus the rounded registration %)."""
    m = segment_metrics(leads, "source", by)
    return m.withColumn("dropoff_pct", F.lit(100.0) - F.col("registration_pct"))


def campaign_summary(leads: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Per campaign: segment metrics, drop-off and contribution to the scope's registrations."""
    m = segment_metrics(leads, "campaign", by)
    scope = Window.partitionBy(*by)
    return m.withColumns(
        {
            "dropoff_pct": F.lit(100.0) - F.col("registration_pct"),
            "contribution_pct": percent("registrations", F.sum("registrations").over(scope)),
        }
    )


def allocation_summary(leads: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Per allocation type: segment metrics."""
    return segment_metrics(leads, "allocation_type", by)


def funnel_counts(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """The seven independent step counts per scope, as one aggregate in long form."""
    steps = [
        F.count(F.lit(1)),
        F.count_if(F.col("rm_unassigned_flag") == 0),
        F.count_if(F.col("is_connected") == 1),
        F.count_if(F.col("docs_uploaded") > 0),
        F.count_if(F.col("completed_docs") == 1),
        F.count_if(F.col("lead_stage").isin(*spec.requested_stages)),
        F.count_if(F.col("registered") == 1),
    ]
    wide = leads.groupBy(*by).agg(*[s.alias(f"s{i + 1}") for i, s in enumerate(steps)])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("step"), F.lit(label).alias("stage"), F.col(f"s{i + 1}").alias("leads"))
            for i, label in enumerate(FUNNEL_STEPS)
        ]
    )
    return wide.select(*by, F.inline(rows))


def funnel(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Seven-step funnel per scope with share, step conversion and leakage.

    Steps are counted independently, so leakage can be negative.
    """
    return funnel_from_counts(funnel_counts(leads, spec, by), by)


def funnel_from_counts(counts: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Shares, conversion and leakage from (scope, step, stage, leads) counts."""
    order = Window.partitionBy(*by).orderBy("step")
    prev = F.coalesce(F.lag("leads").over(order), F.col("leads"))
    top = F.first("leads").over(order)
    with_prev = counts.withColumns({"_prev": prev, "_top": top})
    conv = percent("leads", "_prev")
    return with_prev.select(
        *by,
        F.col("step").cast("int").alias("step"),
        "stage",
        F.col("leads").cast("bigint").alias("leads"),
        percent("leads", "_top").alias("pct_of_leads"),
        conv.alias("step_conversion_pct"),
        (F.col("_prev") - F.col("leads")).cast("bigint").alias("leakage"),
        (F.lit(100.0) - conv).alias("leakage_pct"),
    )


def funnel_transitions(funnel_rows: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Six step-to-step transitions per scope with leads lost, drop % and a critical flag."""
    order = Window.partitionBy(*by).orderBy("step")
    t = funnel_rows.withColumns(
        {"_prev_leads": F.lag("leads").over(order), "_prev_stage": F.lag("stage").over(order)}
    ).filter(F.col("step") >= 2)
    lost = F.col("_prev_leads") - F.col("leads")
    drop = round_half_even(F.lit(100.0) * safe_ratio(lost, "_prev_leads"), 1)
    return t.select(
        *by,
        "step",
        F.concat_ws(" → ", "_prev_stage", "stage").alias("transition"),
        lost.cast("bigint").alias("leads_lost"),
        drop.alias("drop_pct"),
        (drop > 50).alias("critical"),
    )


def funnel_summary(funnel_rows: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Per scope: first-to-last drop, and the steps losing most leads and most share."""
    later = funnel_rows.filter(F.col("step") >= 2)
    loss_key = F.struct(F.col("leakage"), -F.col("step"))
    pct_key = F.struct(F.col("leakage_pct"), -F.col("step"))
    first_last = funnel_rows.groupBy(*by).agg(
        F.max(F.when(F.col("step") == 1, F.col("leads"))).alias("_first"),
        F.max(F.when(F.col("step") == 7, F.col("leads"))).alias("_last"),
    )
    worst = later.groupBy(*by).agg(
        F.max_by("stage", loss_key).alias("max_loss_stage"),
        F.max_by("leakage", loss_key).alias("max_loss"),
        F.max_by("stage", pct_key).alias("max_leakage_stage"),
        F.max_by("leakage_pct", pct_key).alias("max_leakage_pct"),
    )
    return first_last.join(worst, list(by)).select(
        *by,
        round_half_even(F.lit(100.0) * safe_ratio(F.col("_first") - F.col("_last"), "_first"), 1).alias(
            "overall_drop_pct"
        ),
        "max_loss_stage",
        "max_loss",
        "max_leakage_stage",
        "max_leakage_pct",
    )


def largest_leak(funnel_rows: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """The step after the first that loses the most leads (ties to the lower step)."""
    key = F.struct(F.col("leakage"), -F.col("step"))
    g = funnel_rows.filter(F.col("step") >= 2).groupBy(*by).agg(
        F.max_by(F.struct("step", "stage", "leakage", "leakage_pct"), key).alias("w")
    )
    return g.select(*by, "w.step", "w.stage", "w.leakage", "w.leakage_pct")


def target_progress(clean: DataFrame, monthly_targets: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Registrations against the monthly target: gap, share done, capped progress and zone."""
    r = clean.groupBy("month").agg(F.count_if(F.col("lead_stage") == spec.registered_stage).alias("registrations"))
    t = with_targets(r, monthly_targets, spec)
    gap = F.greatest(F.col("target") - F.col("registrations"), F.lit(0)).cast("bigint")
    ratio = safe_ratio("registrations", "target")
    return t.select(
        "month",
        "target",
        "registrations",
        gap.alias("gap"),
        round_half_even(F.lit(100.0) * ratio, 1).alias("done_pct"),
        round_half_even(F.lit(100.0) * safe_ratio(gap, "target"), 1).alias("remaining_pct"),
        F.least(F.lit(1.0), ratio).alias("progress"),
        F.when(F.col("registrations") < F.lit(0.5) * F.col("target"), F.lit("red"))
        .when(F.col("registrations") < F.lit(0.8) * F.col("target"), F.lit("amber"))
        .otherwise(F.lit("green"))
        .alias("zone"),
    )


def source_quadrants(summary: DataFrame, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Place each source in a volume-by-conversion quadrant split at the medians across sources."""
    scope = Window.partitionBy(*by)
    m = summary.withColumns(
        {
            "median_leads": F.median("leads").over(scope).cast("double"),
            "median_registration_pct": F.median("registration_pct").over(scope).cast("double"),
        }
    )
    big = F.col("leads") >= F.col("median_leads")
    good = F.col("registration_pct") >= F.col("median_registration_pct")
    return m.select(
        *by,
        "source",
        "leads",
        "registration_pct",
        "median_leads",
        "median_registration_pct",
        F.when(big & good, F.lit("scale"))
        .when(big, F.lit("fix"))
        .when(good, F.lit("grow"))
        .otherwise(F.lit("deprioritise"))
        .alias("quadrant"),
    )


def registration_intervals(leads: DataFrame, z: float = 1.645, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Registration rate and Wilson interval for every source, campaign and RM, in one pass.

    The three dimensions are grouping sets of one aggregate, so the lead rows are read once.
    """
    dims = ("source", "campaign", "rm_name")
    g = (
        leads.select(*by, *dims, "registered")
        .withColumn("_dims", F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims]))
        .select(*by, "registered", F.inline("_dims"))
        .groupBy(*by, "dimension", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("registered").cast("bigint").alias("registrations"))
    )
    low, rate, high = wilson_bounds("registrations", "n", z)
    return g.select(*by, "dimension", "value", "n", "registrations", low.alias("low"), rate.alias("rate"), high.alias("high"))


def monthly_trend(kpis: DataFrame) -> DataFrame:
    """Month-over-month change across the loaded months, in calendar order."""
    cal = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.col("month"))
    order = Window.orderBy("_cal")
    k = kpis.withColumn("_cal", cal)

    def prev(c):
        return F.lag(c).over(order)

    return k.select(
        "month",
        prev("month").alias("prev_month"),
        "leads",
        "registrations",
        "registration_pct",
        "completion_pct",
        "connected_pct",
        (F.col("leads") - prev("leads")).alias("leads_change"),
        (F.col("registrations") - prev("registrations")).alias("registrations_change"),
        (F.col("registration_pct") - prev("registration_pct")).alias("registration_pct_change"),
    )


def stage_b_rate(leads: DataFrame, z: float = 1.645, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Registration rate among leads with all documents, with its Wilson interval."""
    g = leads.groupBy(*by).agg(
        F.count_if(F.col("completed_docs") == 1).alias("complete_leads"),
        F.count_if((F.col("completed_docs") == 1) & (F.col("registered") == 1)).alias("registered_complete"),
    )
    low, rate, high = wilson_bounds("registered_complete", "complete_leads", z)
    return g.select(*by, "complete_leads", "registered_complete", rate.alias("rate"), low.alias("low"), high.alias("high"))


def disposition_friction(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Leads in each friction bucket per scope, zeros included."""
    g = leads.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("sub_bucket") == b).alias(b) for b in spec.friction_buckets]
    )
    long = g.unpivot([*by, "_n"], list(spec.friction_buckets), "bucket", "leads")
    return long.select(*by, "bucket", F.col("leads").cast("bigint"), (F.lit(100.0) * F.col("leads") / F.col("_n")).alias("pct"))


def stage_friction(clean: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Leads in the two document-failure stages per scope, zeros included."""
    stages = (spec.invalid_stage, spec.rejected_stage)
    g = clean.groupBy(*by).agg(*[F.count_if(F.col("lead_stage") == s).alias(s) for s in stages])
    return g.unpivot(list(by), list(stages), "stage", "leads").select(*by, "stage", F.col("leads").cast("bigint"))


def worst_segment(leads: DataFrame, min_leads: int = 100, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Lowest-converting source and campaign with at least ``min_leads`` leads (ties by value)."""
    parts = []
    for dim in ("source", "campaign"):
        g = leads.groupBy(*by, F.col(dim).alias("value")).agg(
            F.count(F.lit(1)).alias("leads"), F.sum("registered").cast("bigint").alias("registrations")
        )
        parts.append(g.filter(F.col("leads") >= min_leads).withColumn("dimension", F.lit(dim)))
    g = parts[0].unionByName(parts[1])
    rate = F.col("registrations") / F.col("leads")
    order = Window.partitionBy(*by, "dimension").orderBy(rate, F.col("value"))
    ranked = g.withColumn("_rn", F.row_number().over(order)).filter(F.col("_rn") == 1)
    return ranked.select(*by, "dimension", "value", "leads", "registrations", percent("registrations", "leads").alias("rate_pct"))



def rm_workload_balance(leads: DataFrame, tolerance: float = 0.20, by: Sequence[str] = BY_MONTH) -> DataFrame:
    """Each RM's lead load against an even split of the scope's leads.

    load_ratio = RM leads / (scope leads / number of RMs) @3; 'balanced' within
    ±tolerance of 1, otherwise 'overloaded' or 'underloaded'. The window runs over the
    per-RM aggregate only.
    """
    g = leads.groupBy(*by, "rm_name").agg(F.count(F.lit(1)).alias("leads"))
    scope = Window.partitionBy(*by)
    even = F.sum("leads").over(scope) / F.count(F.lit(1)).over(scope)
    w = g.withColumns({"_even": even, "_rms": F.count(F.lit(1)).over(scope), "_n": F.sum("leads").over(scope)})
    ratio = F.col("leads") / F.col("_even")
    return w.select(
        *by,
        "rm_name",
        "leads",
        percent("leads", "_n").alias("lead_share_pct"),
        percent(F.lit(1.0), "_rms").alias("even_share_pct"),
        round_half_even(ratio, 3).alias("load_ratio"),
        F.when(ratio > 1 + tolerance, F.lit("overloaded"))
        .when(ratio < 1 - tolerance, F.lit("underloaded"))
        .otherwise(F.lit("balanced"))
        .alias("balance"),
    )

# Reference SQL (DuckDB) over engineer_features (and monthly_targets), one per query.
FUNNEL_SQL = r"""
SELECT month, CAST(step AS INT) AS step, stage, CAST(leads AS BIGINT) AS leads,
  round_even(100.0 * leads / top * 100, 0) / 100 AS pct_of_leads,
  CASE WHEN p = 0 THEN 0.0 ELSE round_even(100.0 * leads / p * 100, 0) / 100 END AS step_conversion_pct,
  CAST(p - leads AS BIGINT) AS leakage,
  100 - CASE WHEN p = 0 THEN 0.0 ELSE round_even(100.0 * leads / p * 100, 0) / 100 END AS leakage_pct
FROM (
  SELECT *, coalesce(lag(leads) OVER (PARTITION BY month ORDER BY step), leads) AS p,
         first_value(leads) OVER (PARTITION BY month ORDER BY step) AS top
  FROM (
    SELECT month, step, stage, leads FROM (
      SELECT month,
        count(*) AS s1, count(*) FILTER (WHERE rm_unassigned_flag = 0) AS s2,
        count(*) FILTER (WHERE is_connected = 1) AS s3, count(*) FILTER (WHERE docs_uploaded > 0) AS s4,
        count(*) FILTER (WHERE docs_uploaded = 6) AS s5,
        count(*) FILTER (WHERE lead_stage IN ('Registration Requested', 'Registered')) AS s6,
        count(*) FILTER (WHERE registered = 1) AS s7
      FROM engineer_features GROUP BY month)
    UNPIVOT (leads FOR k IN (s1, s2, s3, s4, s5, s6, s7))
    JOIN (VALUES ('s1', 1, 'Total Leads'), ('s2', 2, 'RM Assigned'), ('s3', 3, 'Connected'), ('s4', 4, 'Any Document'),
                 ('s5', 5, 'All Documents'), ('s6', 6, 'Registration Requested+'), ('s7', 7, 'Registered')) v(k, step, stage)
      USING (k)))
"""

EXECUTIVE_KPIS_SQL = r"""
SELECT month, count(*) AS leads, CAST(sum(registered) AS BIGINT) AS registrations,
  round_even(100.0 * sum(registered) / count(*) * 100, 0) / 100 AS registration_pct,
  round_even(100.0 * avg(is_connected) * 100, 0) / 100 AS connected_pct,
  round_even(avg(greatest(talk_time, 0)) * 10, 0) / 10 AS avg_talk_time,
  round_even(avg(auto_dials) * 100, 0) / 100 AS avg_auto_dials,
  round_even(avg(manual_dials) * 100, 0) / 100 AS avg_manual_dials,
  CAST(count(*) FILTER (WHERE docs_uploaded = 6) AS BIGINT) AS docs_complete,
  round_even(100.0 * count(*) FILTER (WHERE docs_uploaded = 6) / count(*) * 100, 0) / 100 AS completion_pct,
  round_even(100.0 * sum(registered) / greatest(count(*) FILTER (WHERE docs_uploaded = 6), 1) * 100, 0) / 100 AS reg_per_complete_pct,
  CAST(coalesce(any_value(t.target_registrations), 4000) AS BIGINT) AS target,
  CAST(coalesce(any_value(t.target_registrations), 4000) - sum(registered) AS BIGINT) AS gap
FROM engineer_features e LEFT JOIN monthly_targets t USING (month)
GROUP BY month
"""

SOURCE_SUMMARY_SQL = r"""
SELECT month, source, count(*) AS leads, CAST(sum(registered) AS BIGINT) AS registrations,
  CAST(count(*) FILTER (WHERE docs_uploaded = 6) AS BIGINT) AS docs_complete,
  CAST(sum(is_connected) AS BIGINT) AS connected,
  round_even(avg(greatest(talk_time, 0)) * 10, 0) / 10 AS avg_talk_time,
  round_even(avg(auto_dials) * 100, 0) / 100 AS avg_auto_dials,
  round_even(avg(manual_dials) * 100, 0) / 100 AS avg_manual_dials,
  round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month) * 100, 0) / 100 AS lead_share_pct,
  round_even(100.0 * sum(registered) / count(*) * 100, 0) / 100 AS registration_pct,
  round_even(100.0 * sum(is_connected) / count(*) * 100, 0) / 100 AS connected_pct,
  round_even(100.0 * count(*) FILTER (WHERE docs_uploaded = 6) / count(*) * 100, 0) / 100 AS completion_pct,
  100 - round_even(100.0 * sum(registered) / count(*) * 100, 0) / 100 AS dropoff_pct
FROM engineer_features GROUP BY month, source
"""

TARGET_PROGRESS_SQL = r"""
SELECT month, target, registrations, gap,
  round_even(100.0 * registrations / target * 10, 0) / 10 AS done_pct,
  round_even(100.0 * gap / target * 10, 0) / 10 AS remaining_pct,
  least(1.0, registrations / target) AS progress,
  CASE WHEN registrations < 0.5 * target THEN 'red' WHEN registrations < 0.8 * target THEN 'amber' ELSE 'green' END AS zone
FROM (
  SELECT month, CAST(coalesce(any_value(t.target_registrations), 4000) AS BIGINT) AS target,
    count(*) FILTER (WHERE lead_stage = 'Registered') AS registrations,
    CAST(greatest(coalesce(any_value(t.target_registrations), 4000) - count(*) FILTER (WHERE lead_stage = 'Registered'), 0) AS BIGINT) AS gap
  FROM clean_leads c LEFT JOIN monthly_targets t USING (month) GROUP BY month)
"""

STAGE_FRICTION_SQL = r"""
SELECT month, stage, CAST(count(*) FILTER (WHERE lead_stage = stage) AS BIGINT) AS leads
FROM clean_leads, (VALUES ('Document Invalid'), ('Rejected')) s(stage)
GROUP BY month, stage
"""

DISPOSITION_FRICTION_SQL = r"""
SELECT month, bucket, CAST(count(*) FILTER (WHERE sub_bucket = bucket) AS BIGINT) AS leads,
  100.0 * count(*) FILTER (WHERE sub_bucket = bucket) / count(*) AS pct
FROM engineer_features, (VALUES ('not_interested'), ('busy'), ('dnp'), ('follow_up')) b(bucket)
GROUP BY month, bucket
"""

STAGE_B_RATE_SQL = r"""
SELECT month, K AS complete_leads, S AS registered_complete,
  CASE WHEN K = 0 THEN 0.0 ELSE S / K END AS rate,
  CASE WHEN K = 0 THEN 0.0 ELSE greatest(0.0, ((S / K) + 1.645 ^ 2 / (2 * K)) / (1 + 1.645 ^ 2 / K)
       - 1.645 * sqrt(((S / K) * (1 - S / K) + 1.645 ^ 2 / (4 * K)) / K) / (1 + 1.645 ^ 2 / K)) END AS low,
  CASE WHEN K = 0 THEN 0.0 ELSE least(1.0, ((S / K) + 1.645 ^ 2 / (2 * K)) / (1 + 1.645 ^ 2 / K)
       + 1.645 * sqrt(((S / K) * (1 - S / K) + 1.645 ^ 2 / (4 * K)) / K) / (1 + 1.645 ^ 2 / K)) END AS high
FROM (SELECT month, CAST(count(*) FILTER (WHERE docs_uploaded = 6) AS BIGINT) AS K,
        CAST(count(*) FILTER (WHERE docs_uploaded = 6 AND registered = 1) AS BIGINT) AS S
      FROM engineer_features GROUP BY month)
"""

WORST_SEGMENT_SQL = r"""
SELECT month, dimension, value, leads, registrations, round_even(100.0 * registrations / leads * 100, 0) / 100 AS rate_pct
FROM (
  SELECT month, dimension, value, count(*) AS leads, CAST(sum(registered) AS BIGINT) AS registrations
  FROM (SELECT month, registered, 'source' AS dimension, source AS value FROM engineer_features
        UNION ALL SELECT month, registered, 'campaign', campaign FROM engineer_features)
  GROUP BY ALL HAVING count(*) >= 100)
QUALIFY row_number() OVER (PARTITION BY month, dimension ORDER BY registrations / leads, value) = 1
"""

RM_WORKLOAD_BALANCE_SQL = r"""
SELECT month, rm_name, leads,
  round_even(100.0 * leads / n * 100, 0) / 100 AS lead_share_pct,
  round_even(100.0 / rms * 100, 0) / 100 AS even_share_pct,
  round_even(leads / (n / rms) * 1000, 0) / 1000 AS load_ratio,
  CASE WHEN leads / (n / rms) > 1.2 THEN 'overloaded' WHEN leads / (n / rms) < 0.8 THEN 'underloaded' ELSE 'balanced' END AS balance
FROM (SELECT month, rm_name, count(*) AS leads,
        sum(count(*)) OVER (PARTITION BY month) AS n, count(*) OVER (PARTITION BY month) AS rms
      FROM engineer_features GROUP BY month, rm_name)
"""

_SEGMENT_COLUMNS_SQL = r"""
  count(*) AS leads, CAST(sum(registered) AS BIGINT) AS registrations,
  CAST(count(*) FILTER (WHERE docs_uploaded = 6) AS BIGINT) AS docs_complete,
  CAST(sum(is_connected) AS BIGINT) AS connected,
  round_even(avg(greatest(talk_time, 0)) * 10, 0) / 10 AS avg_talk_time,
  round_even(avg(auto_dials) * 100, 0) / 100 AS avg_auto_dials,
  round_even(avg(manual_dials) * 100, 0) / 100 AS avg_manual_dials,
  round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY month) * 100, 0) / 100 AS lead_share_pct,
  round_even(100.0 * sum(registered) / count(*) * 100, 0) / 100 AS registration_pct,
  round_even(100.0 * sum(is_connected) / count(*) * 100, 0) / 100 AS connected_pct,
  round_even(100.0 * count(*) FILTER (WHERE docs_uploaded = 6) / count(*) * 100, 0) / 100 AS completion_pct"""

CAMPAIGN_SUMMARY_SQL = (
    "SELECT month, campaign," + _SEGMENT_COLUMNS_SQL + r""",
  100 - round_even(100.0 * sum(registered) / count(*) * 100, 0) / 100 AS dropoff_pct,
  CASE WHEN sum(sum(registered)) OVER (PARTITION BY month) = 0 THEN 0.0
       ELSE round_even(100.0 * sum(registered) / sum(sum(registered)) OVER (PARTITION BY month) * 100, 0) / 100 END AS contribution_pct
FROM engineer_features GROUP BY month, campaign
"""
)

ALLOCATION_SUMMARY_SQL = "SELECT month, allocation_type," + _SEGMENT_COLUMNS_SQL + "\nFROM engineer_features GROUP BY month, allocation_type\n"

RM_SUMMARY_SQL = (
    "SELECT month, rm_name," + _SEGMENT_COLUMNS_SQL + r""",
  round_even(100.0 * count(*) FILTER (WHERE sub_bucket = 'not_interested') / count(*) * 100, 0) / 100 AS not_interested_pct,
  round_even(100.0 * count(*) FILTER (WHERE sub_bucket = 'busy') / count(*) * 100, 0) / 100 AS busy_pct,
  round_even(100.0 * count(*) FILTER (WHERE sub_bucket = 'dnp') / count(*) * 100, 0) / 100 AS dnp_pct,
  round_even(100.0 * count(*) FILTER (WHERE sub_bucket = 'follow_up') / count(*) * 100, 0) / 100 AS follow_up_pct,
  round_even(100.0 * count(*) FILTER (WHERE lead_stage = 'Incomplete Lead') / count(*) * 100, 0) / 100 AS incomplete_pct,
  CAST(row_number() OVER (PARTITION BY month ORDER BY sum(registered) DESC, rm_name) AS INT) AS rm_rank_raw
FROM engineer_features GROUP BY month, rm_name
"""
)

REGISTRATION_INTERVALS_SQL = r"""
SELECT month, dimension, value, n, registrations,
  greatest(0.0, (p + 1.645 ^ 2 / (2 * n)) / (1 + 1.645 ^ 2 / n) - 1.645 * sqrt((p * (1 - p) + 1.645 ^ 2 / (4 * n)) / n) / (1 + 1.645 ^ 2 / n)) AS low,
  p AS rate,
  least(1.0, (p + 1.645 ^ 2 / (2 * n)) / (1 + 1.645 ^ 2 / n) + 1.645 * sqrt((p * (1 - p) + 1.645 ^ 2 / (4 * n)) / n) / (1 + 1.645 ^ 2 / n)) AS high
FROM (
  SELECT month, dimension, value, count(*) AS n, CAST(sum(registered) AS BIGINT) AS registrations, sum(registered) / count(*) AS p
  FROM (SELECT month, registered, 'source' AS dimension, source AS value FROM engineer_features
        UNION ALL SELECT month, registered, 'campaign', campaign FROM engineer_features
        UNION ALL SELECT month, registered, 'rm_name', rm_name FROM engineer_features)
  GROUP BY month, dimension, value)
"""

SOURCE_QUADRANTS_SQL = (
    r"""
SELECT month, source, leads, registration_pct, median_leads, median_registration_pct,
  CASE WHEN leads >= median_leads AND registration_pct >= median_registration_pct THEN 'scale'
       WHEN leads >= median_leads THEN 'fix'
       WHEN registration_pct >= median_registration_pct THEN 'grow' ELSE 'deprioritise' END AS quadrant
FROM (SELECT month, source, leads, registration_pct,
        CAST(median(leads) OVER (PARTITION BY month) AS DOUBLE) AS median_leads,
        CAST(median(registration_pct) OVER (PARTITION BY month) AS DOUBLE) AS median_registration_pct
      FROM ("""
    + SOURCE_SUMMARY_SQL
    + "))\n"
)

BRANCH_FUNNEL_SQL = (
    FUNNEL_SQL.replace("SELECT month, CAST(step AS INT)", "SELECT branch, month, CAST(step AS INT)")
    .replace("PARTITION BY month", "PARTITION BY branch, month")
    .replace("SELECT month, step, stage, leads FROM (\n      SELECT month,", "SELECT branch, month, step, stage, leads FROM (\n      SELECT branch, month,")
    .replace("FROM engineer_features GROUP BY month)", "FROM engineer_features GROUP BY branch, month)")
)

FUNNEL_TRANSITIONS_SQL = (
    r"""
SELECT month, step, transition, leads_lost,
  CASE WHEN prev_leads = 0 THEN 0.0 ELSE round_even(100.0 * leads_lost / prev_leads * 10, 0) / 10 END AS drop_pct,
  CASE WHEN prev_leads = 0 THEN 0.0 ELSE round_even(100.0 * leads_lost / prev_leads * 10, 0) / 10 END > 50 AS critical
FROM (SELECT month, step, prev_stage || ' → ' || stage AS transition, CAST(prev_leads - leads AS BIGINT) AS leads_lost, prev_leads
      FROM (SELECT *, lag(leads) OVER (PARTITION BY month ORDER BY step) AS prev_leads,
                   lag(stage) OVER (PARTITION BY month ORDER BY step) AS prev_stage
            FROM ("""
    + FUNNEL_SQL
    + """))
      WHERE step >= 2)
"""
)

LARGEST_LEAK_SQL = (
    "SELECT month, step, stage, leakage, leakage_pct FROM ("
    + FUNNEL_SQL
    + ") WHERE step >= 2 QUALIFY row_number() OVER (PARTITION BY month ORDER BY leakage DESC, step) = 1\n"
)

FUNNEL_SUMMARY_SQL = (
    r"""
SELECT month,
  CASE WHEN max(leads) FILTER (WHERE step = 1) = 0 THEN 0.0
       ELSE round_even(100.0 * (max(leads) FILTER (WHERE step = 1) - max(leads) FILTER (WHERE step = 7))
                       / max(leads) FILTER (WHERE step = 1) * 10, 0) / 10 END AS overall_drop_pct,
  arg_max(stage, leakage * 10 - step) FILTER (WHERE step >= 2) AS max_loss_stage,
  max(leakage) FILTER (WHERE step >= 2) AS max_loss,
  arg_max(stage, leakage_pct * 100 - step / 100.0) FILTER (WHERE step >= 2) AS max_leakage_stage,
  max(leakage_pct) FILTER (WHERE step >= 2) AS max_leakage_pct
FROM ("""
    + FUNNEL_SQL
    + ") GROUP BY month\n"
)

MONTHLY_TREND_SQL = (
    r"""
SELECT month, lag(month) OVER w AS prev_month, leads, registrations, registration_pct, completion_pct, connected_pct,
  leads - lag(leads) OVER w AS leads_change, registrations - lag(registrations) OVER w AS registrations_change,
  registration_pct - lag(registration_pct) OVER w AS registration_pct_change
FROM ("""
    + EXECUTIVE_KPIS_SQL
    + """)
WINDOW w AS (ORDER BY list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], month))
"""
)
