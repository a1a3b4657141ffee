"""Cross-validation building blocks: stratified folds and ranking metrics of pooled scores.

Both avoid one window over all rows of a month: folds rank rows inside hash buckets and
add bucket offsets taken from a small aggregate; the metrics take running sums inside
score buckets and add offsets the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.functions import round_half_even

FOLD_BUCKETS = 1 << 12
SCORE_BUCKETS = 1 << 14


def stratified_folds(
    rows: DataFrame,
    label: str = "label",
    k: int = 5,
    seed: int = 42,
    by: Sequence[str] = ("month",),
    id_cols: Sequence[str] = ("file_id", "sheet_row"),
    buckets: int = FOLD_BUCKETS,
) -> DataFrame:
    """Add ``fold`` in 0..k-1 so that per (scope, label) fold sizes differ by at most one.

    Rows are ordered by a seeded hash of their key (so neither file order nor id order
    shows through), ranked within (scope, label, hash bucket), offset by the sizes of the
    earlier buckets, and dealt round-robin. A bucket is a range of hashes, so the folds
    depend neither on partitioning nor on ``buckets`` (rounded up to a power of two).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    keyed = rows.withColumns({"_h": h, "_b": F.shiftright(h, 64 - (buckets - 1).bit_length())})
    group = [*by, label]
    sizes = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_b").orderBy("_h", *id_cols)
    ranked = keyed.join(offsets, [*group, "_b"]).withColumn("_rank", F.col("_offset") + F.row_number().over(within))
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_h", "_b", "_offset", "_rank")


def ranking_metrics(scores: DataFrame, score: str = "p", label: str = "label", by: Sequence[str] = ("month", "model"), buckets: int = SCORE_BUCKETS) -> DataFrame:
    """ROC-AUC (ties count half), average precision and Brier score per scope, unrounded.

    Distinct scores are aggregated first. Each falls into one of ``buckets`` equal slices of
    [0, 1], a fixed function of the score, so that every part of the plan agrees on it;
    running sums are taken inside a bucket and offset by the totals of the higher buckets.
    """
    per_score = scores.groupBy(*by, score).agg(
        F.sum(F.col(label)).cast("double").alias("_pos"),
        F.sum(F.lit(1) - F.col(label)).cast("double").alias("_neg"),
        F.sum(F.pow(F.col(score) - F.col(label), 2)).alias("_sq"),
    )
    per_score = per_score.withColumn("_sb", -F.floor(F.col(score) * F.lit(float(buckets))))
    bucket_tot = per_score.groupBy(*by, "_sb").agg(F.sum("_pos").alias("_bpos"), F.sum("_neg").alias("_bneg"))
    higher = Window.partitionBy(*by).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_tot.select(
        *by,
        "_sb",
        F.coalesce(F.sum("_bpos").over(higher), F.lit(0.0)).alias("_opos"),
        F.coalesce(F.sum("_bneg").over(higher), F.lit(0.0)).alias("_oneg"),
    )
    inside = Window.partitionBy(*by, "_sb").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_score.join(offsets, [*by, "_sb"]).withColumns(
        {
            "_cpos": F.col("_opos") + F.sum("_pos").over(inside),
            "_cneg": F.col("_oneg") + F.sum("_neg").over(inside),
        }
    )
    parts = cum.groupBy(*by).agg(
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
        F.sum(F.col("_neg") * (F.col("_cpos") - F.col("_pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("_pos") * F.col("_cpos") / (F.col("_cpos") + F.col("_cneg"))).alias("_ap_num"),
        F.sum("_sq").alias("_sq"),
    )
    return parts.select(
        *by,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc_num") / (F.col("_P") * F.col("_N"))).alias("roc_auc"),
        F.when(F.col("_P") > 0, F.col("_ap_num") / F.col("_P")).alias("avg_precision"),
        (F.col("_sq") / (F.col("_P") + F.col("_N"))).alias("brier"),
    )


def compare_models(scores: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    """One row per (scope, model): ROC-AUC, average precision and Brier score @4."""
    m = ranking_metrics(scores, by=(*by, "model"))
    return m.select(
        *by,
        "model",
        round_half_even("roc_auc", 4).alias("roc_auc"),
        round_half_even("avg_precision", 4).alias("avg_precision"),
        round_half_even("brier", 4).alias("brier"),
    )


def next_month_metrics(scores: DataFrame, stage_b: DataFrame) -> DataFrame:
    """How models fitted on one month (train_month) did on another one, per month and model.

    ``scores`` has a row per lead and model with label, registered and p, the chance to complete
    all documents. ``predicted`` takes the train month's Stage B rate for those who do. The
    ranking metrics are null where all labels of a month are equal.
    """
    metrics = ranking_metrics(scores).withColumn("avg_precision", F.when(F.col("roc_auc").isNotNull(), F.col("avg_precision")))
    sums = scores.groupBy("month", "model", "train_month").agg(
        F.count("*").alias("leads"), F.sum("p").alias("completing"), F.sum("registered").cast("bigint").alias("actual")
    )
    rates = stage_b.select(F.col("month").alias("train_month"), F.col("rate").alias("stage_b"))
    found = sums.join(metrics, ["month", "model"]).join(rates, "train_month").withColumn("predicted", F.col("completing") * F.col("stage_b"))
    error = F.abs(F.col("predicted") - F.col("actual")) / F.greatest(F.col("actual"), F.lit(1))
    return found.select("month", "model", "train_month", "leads", "roc_auc", "avg_precision", "brier", "predicted", "actual", error.alias("rel_error"))


def select_model(comparison: DataFrame, candidates: Sequence[str], margin: float = 0.02, by: Sequence[str] = ("month",)) -> DataFrame:
    """Keep the first candidate unless the best rounded AUC beats it by at least ``margin``.

    Ties for best go to the earlier candidate.
    """
    order = F.array_position(F.array(*[F.lit(c) for c in candidates]), F.col("model"))
    ranked = comparison.withColumn("_order", order)
    best_key = F.struct(F.coalesce(F.col("roc_auc"), F.lit(-1.0)), -F.col("_order"))
    g = ranked.groupBy(*by).agg(
        F.max_by("model", best_key).alias("best"),
        F.max_by("roc_auc", best_key).alias("_best_auc"),
        F.max(F.when(F.col("model") == candidates[0], F.col("roc_auc"))).alias("_base_auc"),
    )
    gain = round_half_even(F.col("_best_auc") - F.col("_base_auc"), 4)
    chosen = F.when(gain >= F.lit(margin), F.col("best")).otherwise(F.lit(candidates[0]))
    return g.select(
        *by,
        chosen.alias("chosen"),
        "best",
        gain.alias("auc_gain"),
        F.format_string(
            "%s kept: best is %s with an AUC gain of %.4f against a margin of %.2f",
            chosen,
            F.col("best"),
            gain,
            F.lit(margin),
        ).alias("reason"),
    )
