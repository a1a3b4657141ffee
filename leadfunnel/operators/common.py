"""Small helpers over aggregated (never lead-level) tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_scope(df: DataFrame, by: Sequence[str], *order: Column) -> DataFrame:
    """The first row of each scope under ``order`` (used on small aggregates only)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def decimal_sum(c: str, scale: int = 4) -> Column:
    """Exact sum of values already rounded to ``scale`` decimals, as a double.

    Summing as decimals makes the total independent of partition order, so a later
    half-to-even rounding cannot flip on floating-point noise.
    """
    return F.sum(F.col(c).cast(f"decimal(20,{scale})")).cast("double")
