"""Design matrix of early-lifecycle features for the Stage A and lead-quality models.

Numeric features are talk time (clipped), auto and manual dials and the connected flag.
Each categorical feature gets one indicator per level present in the month, except the
column's smallest level by code-point order (a one-level column gives none). Document
columns are never features, so the completion label cannot leak through them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.spec import DEFAULT_SPEC, FunnelSpec


def level_floor(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, by: Sequence[str] = ("month",)) -> DataFrame:
    """The smallest level (code-point order) of every categorical feature per scope.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    return leads.groupBy(*by).agg(*[F.min(c).alias(f"_min_{c}") for c in spec.categorical_features])


def model_matrix_long(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (lead row, feature) with a non-zero value; all-zero rows appear once.

    The per-month smallest levels are a tiny aggregate (one row per month) joined back by
    broadcast; everything else is a projection and an explode.
    """
    floors = F.broadcast(level_floor(leads, spec))
    entries = [
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in spec.numeric_features
    ]
    for c in spec.categorical_features:
        entries.append(
            F.struct(
                F.concat(F.lit(f"{c}_"), F.col(c)).alias("feature"),
                F.when(F.col(c) != F.col(f"_min_{c}"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
            )
        )
    nonzero = F.filter(F.array(*entries), lambda e: e["value"] != 0)
    rows = leads.join(floors, "month").select(
        "month",
        "file_id",
        "sheet_row",
        F.col("completed_docs").alias("label"),
        F.when(F.size(nonzero) > 0, nonzero)
        .otherwise(F.array(F.struct(F.lit(None).cast("string").alias("feature"), F.lit(0.0).alias("value"))))
        .alias("_entries"),
    )
    return rows.select("month", "file_id", "sheet_row", F.inline("_entries"), F.col("label").cast("int"))


def vocabularies(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> dict[str, dict[str, list[str]]]:
    """Levels of every categorical feature per month, sorted by code point.

    The result is as large as the models' dimension (distinct levels), not the data.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in spec.categorical_features])
    rows = leads.select("month", F.inline(pairs)).distinct().collect()
    vocab: dict[str, dict[str, list[str]]] = {}
    for r in rows:
        vocab.setdefault(r["month"], {}).setdefault(r["column"], []).append(r["level"])
    for per_col in vocab.values():
        for levels in per_col.values():
            levels.sort()
    return vocab


@dataclass
class DesignMatrix:
    """A fitted featurizer for one month and the names of its vector slots."""

    model: PipelineModel
    feature_names: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def build_design(month_leads: DataFrame, levels: dict[str, list[str]], spec: FunnelSpec = DEFAULT_SPEC) -> DesignMatrix:
    """Indexers with the smallest level placed last, one-hot encoding that drops it, assembler.

    Columns with a single level are skipped: they carry no indicator.
    """
    names = list(spec.numeric_features)
    stages = []
    encoded_in, encoded_out = [], []
    for c in spec.categorical_features:
        lv = levels.get(c, [])
        if len(lv) < 2:
            continue
        ordered = lv[1:] + lv[:1]
        stages.append(StringIndexerModel.from_labels(ordered, inputCol=c, outputCol=f"_{c}_idx", handleInvalid="error"))
        encoded_in.append(f"_{c}_idx")
        encoded_out.append(f"_{c}_vec")
        names.extend(f"{c}_{v}" for v in lv[1:])
    casts = list(spec.numeric_features)
    if encoded_in:
        stages.append(OneHotEncoder(inputCols=encoded_in, outputCols=encoded_out, dropLast=True))
    stages.append(VectorAssembler(inputCols=casts + encoded_out, outputCol="features"))
    # The encoder reads its sizes from the indexers' metadata, so fitting scans no data.
    model = Pipeline(stages=stages).fit(month_leads)
    return DesignMatrix(model, names)


def with_known_levels(leads: DataFrame, levels: dict[str, list[str]], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Leads of another month for a design of these levels: a level it lacks sets no indicator.

    It is replaced by the smallest level, which has none.
    """
    known = {c: own for c in spec.categorical_features if (own := levels.get(c))}
    return leads.withColumns({c: F.when(F.col(c).isin(own), F.col(c)).otherwise(own[0]) for c, own in known.items()})


def numeric_inputs(leads: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cast the numeric features to double for the assembler."""
    return leads.withColumns({c: F.col(c).cast("double") for c in spec.numeric_features})
