"""Lead-quality and Stage A models, and the tables derived from scored leads.

Models are fitted per month with ``pyspark.ml`` (each fit is a distributed job). A
logistic regression with inverse strength C on n weighted rows is Spark's objective with
``regParam = 1 / (C * sum of weights)``; with balanced class weights the weights sum to n.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.functions import round_half_even
from leadfunnel.spec import DEFAULT_SPEC, FunnelSpec

CANDIDATES = ("logistic", "tree", "boosting")


class OneClassLabelError(ValueError):
    """The label has a single class in a month, so no classifier can be fitted."""


def candidate_estimator(name: str, n_rows: int, spec: FunnelSpec = DEFAULT_SPEC):
    """The Stage A candidates fitted one by one: penalised logistic and a shallow tree.

    The third one, gradient boosting, is fitted for all months together (see ``boosting``).
    """
    if name == "logistic":
        return LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=1.0 / max(n_rows, 1),
            elasticNetParam=0.0,
            standardization=False,
            maxIter=300,
            tol=1e-6,
        )
    if name == "tree":
        # A classification tree in Spark merges sibling leaves that predict the same class,
        # which flattens a rare-positive tree to one node. On a 0/1 label, variance
        # impurity is half the Gini impurity, so a regression tree makes the same splits
        # and its leaf means are the leaf positive rates, without that merging.
        return DecisionTreeRegressor(
            featuresCol="features", labelCol="label", maxDepth=4, minInstancesPerNode=50, impurity="variance", maxBins=64, seed=spec.seed
        )
    raise ValueError(f"unknown candidate model {name!r}")


def positive_probability(df: DataFrame) -> DataFrame:
    """Add ``p``, the predicted probability of the positive class.

    Classifiers give it in ``probability``; the regression tree predicts the leaf's
    positive rate directly.
    """
    if "probability" in df.columns:
        return df.withColumn("p", vector_to_array("probability")[1])
    return df.withColumn("p", F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)))


def population_scaler(matrix: DataFrame) -> ElementwiseProduct:
    """Multiply each feature by 1 / population standard deviation (0 for a constant feature).

    Centring is left out on purpose: it would densify the one-hot vectors, and the
    unpenalised intercept absorbs it, so coefficients and log-odds are unchanged.
    """
    stats = matrix.select(
        Summarizer.metrics("variance", "count").summary(F.col("features")).alias("s")
    ).first()["s"]
    n = float(stats["count"])
    factor = (n - 1.0) / n if n > 1 else 0.0
    scale = [1.0 / math.sqrt(v * factor) if v * factor > 1e-24 else 0.0 for v in stats["variance"].toArray()]
    return ElementwiseProduct(scalingVec=Vectors.dense(scale), inputCol="features", outputCol="scaled")


def fit_quality_model(matrix: DataFrame):
    """Class-balanced penalised logistic model on standardised features (C = 1).

    Returns (scaler, model). Weights are n / (2 * class count).
    """
    counts = {r["label"]: r["n"] for r in matrix.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise OneClassLabelError("document-completion label has one class; cannot fit the quality model")
    n = float(sum(counts.values()))
    w1, w0 = n / (2.0 * counts.get(1, 0)), n / (2.0 * counts.get(0, 0))
    scaler = population_scaler(matrix)
    weighted = scaler.transform(matrix).withColumn("w", F.when(F.col("label") == 1, F.lit(w1)).otherwise(F.lit(w0)))
    lr = LogisticRegression(
        featuresCol="scaled",
        labelCol="label",
        weightCol="w",
        regParam=1.0 / n,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=2000,
        tol=1e-8,
    )
    return scaler, lr.fit(weighted)


def quality_scores(matrix: DataFrame, scaler, model, low: float = 0.0, high: float = 100.0) -> DataFrame:
    """Log-odds rescaled to [low, high] with the month's min and max, @1.

    The bounds are a partial aggregate (one row per month) joined back by broadcast.
    """
    scored = model.transform(scaler.transform(matrix)).withColumn("_m", vector_to_array("rawPrediction")[1])
    bounds = scored.groupBy("month").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    s = scored.join(F.broadcast(bounds), "month")
    value = (F.col("_m") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-9)) * F.lit(high - low) + F.lit(low)
    return s.withColumn("lead_quality_score", round_half_even(value, 1))


def quality_weights(rows: DataFrame) -> DataFrame:
    """Per (month, feature) standardised coefficient, its size, direction, share and rank."""
    scope = Window.partitionBy("month")
    rank = Window.partitionBy("month").orderBy(F.desc("abs_weight"), F.asc("feature"))
    w = rows.withColumn("abs_weight", F.abs("coefficient"))
    return w.select(
        "month",
        "feature",
        "coefficient",
        "abs_weight",
        F.when(F.col("coefficient") >= 0, F.lit("raises quality")).otherwise(F.lit("lowers quality")).alias("direction"),
        round_half_even(F.lit(100.0) * F.col("abs_weight") / F.sum("abs_weight").over(scope), 2).alias("weight_pct"),
        F.row_number().over(rank).alias("rank"),
    )


def risk_band(p: str = "p_register", spec: FunnelSpec = DEFAULT_SPEC):
    """Risk band of a (rounded) registration probability."""
    x = F.col(p)
    return (
        F.when(x >= spec.risk_high, F.lit("High Probability"))
        .when(x >= spec.risk_medium, F.lit("Medium Probability"))
        .otherwise(F.lit("Low Probability"))
    )


def attach_stage_b(stage_a: DataFrame, stage_b: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """p_complete_docs = p @4, p_register = (p * Stage B rate) @4, and the risk band.

    ``stage_b`` has one row per month, so the join is a broadcast of a tiny table.
    """
    rate = F.broadcast(stage_b.select("month", F.col("rate").alias("_stage_b")))
    j = stage_a.join(rate, "month", "left")
    return j.withColumns(
        {
            "p_complete_docs": round_half_even("p", 4),
            "p_register": round_half_even(F.col("p") * F.coalesce(F.col("_stage_b"), F.lit(0.0)), 4),
        }
    ).withColumn("risk_category", risk_band("p_register", spec))


def risk_summary(scores: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    """Leads per risk band, with a rank by size (ties by band name)."""
    g = scores.groupBy(*by, "risk_category").agg(F.count(F.lit(1)).alias("leads"))
    rank = Window.partitionBy(*by).orderBy(F.desc("leads"), F.asc("risk_category"))
    return g.withColumn("rank", F.row_number().over(rank))


def score_distribution(scores: DataFrame, bins: int = 50, by: Sequence[str] = ("month",)) -> DataFrame:
    """Histogram of p_register in equal bins on [0, 1] (empty bins included) and the median.

    The median is exact: rounded scores have at most 10,001 distinct values, so it is read
    from cumulative counts of a per-value aggregate rather than by gathering all scores.
    """
    # Scores have four decimals; whole numbers put 0.58 into its own bin, not the one below.
    b = F.least(F.floor(F.rint(F.col("p_register") * 10_000) * bins / 10_000), F.lit(bins - 1)).cast("int")
    per_value = scores.groupBy(*by, "p_register").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*by).orderBy("p_register")
    scope = Window.partitionBy(*by)
    cum = per_value.withColumns({"_cum": F.sum("_n").over(order), "_tot": F.sum("_n").over(scope)})
    # Positions (1-based) of the two middle values: equal for an odd count.
    lo_pos = F.floor((F.col("_tot") + 1) / 2)
    hi_pos = F.floor(F.col("_tot") / 2) + 1
    first = cum.withColumn("_start", F.col("_cum") - F.col("_n") + 1)
    med = first.groupBy(*by).agg(
        F.max(F.when((F.col("_start") <= lo_pos) & (lo_pos <= F.col("_cum")), F.col("p_register"))).alias("_lo"),
        F.max(F.when((F.col("_start") <= hi_pos) & (hi_pos <= F.col("_cum")), F.col("p_register"))).alias("_hi"),
    ).select(*by, ((F.col("_lo") + F.col("_hi")) / 2.0).alias("median_p"))
    counts = per_value.groupBy(*by, b.alias("bin")).agg(F.sum("_n").alias("leads"))
    grid = med.select(*by, "median_p", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
        F.coalesce(F.col("leads"), F.lit(0)).cast("bigint").alias("leads"),
        "median_p",
    )


def top_leads(scored: DataFrame, k: int = 100, by: Sequence[str] = ("month",)) -> DataFrame:
    """The k highest p_register per scope (ties by lead id, nulls last, then file and row).

    The filter on ``row_number`` lets Spark insert a per-partition group limit before the
    shuffle, so only k rows per scope and partition move.
    """
    order = Window.partitionBy(*by).orderBy(
        F.desc("p_register"), F.asc_nulls_last("lead_id"), F.asc("file_id"), F.asc("sheet_row")
    )
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(
        *by,
        "rank",
        "lead_id",
        "p_register",
        round_half_even("p_register", 3).alias("p_shown"),
        "risk_category",
        "source",
        "rm_name",
    )


def scores_by_segment(scored: DataFrame, key: str = "branch", by: Sequence[str] = ("month",)) -> DataFrame:
    """Per scope and segment: leads, expected against actual registrations, mean score and band counts.

    Expected registrations are the sum of p_register, so a segment's gap shows where the
    model over- or under-predicts; one partial aggregate over the scored rows.
    """
    band = F.col("risk_category")
    g = scored.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("leads"),
        F.sum("p_register").alias("expected_registrations"),
        F.sum("registered").cast("bigint").alias("registrations"),
        F.avg("p_register").alias("mean_p_register"),
        F.count_if(band == "High Probability").alias("high_probability"),
        F.count_if(band == "Medium Probability").alias("medium_probability"),
        F.count_if(band == "Low Probability").alias("low_probability"),
    )
    return g.select(
        *by,
        key,
        "leads",
        round_half_even("expected_registrations", 2).alias("expected_registrations"),
        "registrations",
        round_half_even(F.col("registrations") - F.col("expected_registrations"), 2).alias("gap"),
        round_half_even("mean_p_register", 4).alias("mean_p_register"),
        "high_probability",
        "medium_probability",
        "low_probability",
    )


def calibration_check(scored: DataFrame, tolerance: float = 0.15, by: Sequence[str] = ("month",)) -> DataFrame:
    """Σ p_register against actual registrations, plus range and flag sanity counts."""
    g = scored.groupBy(*by).agg(
        F.sum("p_register").alias("predicted"),
        F.sum("registered").cast("bigint").alias("actual"),
        F.count_if((F.col("p_register") < 0) | (F.col("p_register") > 1) | F.col("p_register").isNull()).alias("out_of_range"),
        F.count_if(~F.col("registered").isin(0, 1) | ~F.col("completed_docs").isin(0, 1)).alias("bad_flags"),
    )
    rel = F.abs(F.col("predicted") - F.col("actual")) / F.greatest(F.col("actual"), F.lit(1))
    return g.select(*by, "predicted", "actual", rel.alias("rel_error"), (rel <= tolerance).alias("passed"), "out_of_range", "bad_flags")
