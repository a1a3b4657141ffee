"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate, its target share over its present share. A document
is repeated as often as a Poisson draw with that mean says; the draw inverts the Poisson
distribution at a hash of the document, so a rerun gives the same mixture. All copies are
then put in one global random order. Only built-in Spark expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadfunnel.llm.common import read_documents, staged

NO_SOURCE = ""


def log_poisson(k: Column, rate: Column) -> Column:
    """Logarithm of P(X = k); beyond 20! the factorial follows Stirling's series."""
    small = k * F.log(rate) - rate - F.log(F.factorial(F.least(k, F.lit(20)).cast("int")).cast("double"))
    series = 1 / (12 * k) - 1 / (360 * F.pow(k, F.lit(3)))
    return F.when(k <= 20, small).otherwise(k * F.log(rate / k) + (k - rate) - F.log(2 * math.pi * k) / 2 - series)


def with_poisson_steps(rates: DataFrame) -> DataFrame:
    """Add ``mix_low`` and ``mix_steps``: P(X <= k) for k = mix_low, mix_low + 1, ...

    The steps reach twelve standard deviations to either side of the mean, beyond which the
    probability is negligible, so their number grows with the root of the rate only. Sources
    with rate 0 are left out: none of their documents is drawn.
    """
    spread = 12 * F.sqrt("mix_rate") + 20
    low = F.greatest(F.floor(F.col("mix_rate") - spread), F.lit(0)).cast("long")
    terms = rates.filter("mix_rate > 0").withColumn("mix_low", low)
    terms = terms.withColumn("k", F.explode(F.sequence("mix_low", F.ceil(F.col("mix_rate") + spread).cast("long"))))
    so_far = Window.partitionBy("mix_source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    terms = terms.withColumn("step", F.sum(F.exp(log_poisson(F.col("k").cast("double"), F.col("mix_rate")))).over(so_far))
    steps = F.sort_array(F.collect_list("step")).alias("mix_steps")  # they never fall
    return terms.groupBy("mix_source", "mix_rate", "mix_low").agg(steps)


def repetition_rates(docs: DataFrame, targets: DataFrame | None = None, flatten: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Per source: its characters, target share and mean repetition rate.

    ``targets`` has columns source and weight; sources it leaves out get weight 0. Without it,
    a source weighs its size to the power ``flatten``. The mixture holds about ``epochs`` times
    the characters of the corpus. Documents without a source form one source of their own.
    """
    size = F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("double")
    sizes = docs.groupBy(F.coalesce("source", F.lit(NO_SOURCE)).alias("mix_source")).agg(F.sum(size).alias("size"))
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        own = targets.groupBy(F.coalesce("source", F.lit(NO_SOURCE)).alias("mix_source")).agg(F.sum(F.greatest(F.col("weight").cast("double"), F.lit(0.0))).alias("weight"))
        weighted = sizes.join(own, "mix_source", "left").fillna(0.0, ["weight"])
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    all_size, all_weight = totals["all_size"] or 0.0, totals["all_weight"] or 0.0
    share = F.col("weight") / F.lit(all_weight) if all_weight else F.lit(0.0)
    return weighted.withColumn("target_share", share).withColumn("rate", F.col("target_share") * all_size * epochs / F.col("size"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, flatten: float = 0.5, epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """The mixture: the columns of ``docs`` with ``mix_copy`` (from 1) and ``mix_rate`` added.

    A document whose draw is 0 is left out of this mixture; that is how a rate under 1 thins a
    source. The draw hashes the id and the text, so repeated identical rows share one draw and
    null ids or texts are allowed. Existing columns named like the added ones are replaced.
    An empty table gives an empty mixture.
    """
    # Written first, so that its size is known and Spark broadcasts it only while it is small.
    rates = repetition_rates(docs, targets, flatten, epochs).select("mix_source", F.col("rate").alias("mix_rate"))
    rates = staged(with_poisson_steps(rates), "mix-rates")
    kept = docs.drop("mix_copy", "mix_rate", "mix_low", "mix_steps", "mix_source", "mix_chance", "mix_copies", "mix_order")
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    drawn = kept.withColumn("mix_source", F.coalesce("source", F.lit(NO_SOURCE))).join(rates, "mix_source", "left")
    copies = drawn.withColumn("mix_chance", chance)
    passed = F.size(F.filter("mix_steps", lambda step: step <= F.col("mix_chance")))
    # Sources with rate 0 have no steps and get no copies.
    copies = copies.withColumn("mix_copies", F.coalesce(F.col("mix_low") + passed, F.lit(0)).cast("int")).filter("mix_copies > 0")
    copies = copies.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "mix_copy", "text")
    columns = [*kept.columns, "mix_copy", "mix_rate"]
    return copies.withColumn("mix_order", order).repartition("mix_order").sortWithinPartitions("mix_order").select(*columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus mixed so that each source weighs the square root of its size."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang", "source", "n_chars")
    return mix_sources(docs)
