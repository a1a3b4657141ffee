"""Feature engineering: funnel flags, document progress, buckets, talk bands, stage order.

All features are column expressions over the cleaned table; the only join is a broadcast
lookup of the sub-disposition buckets, a reference table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions import flag
from leadfunnel.session import broadcast_if_small
from leadfunnel.spec import DEFAULT_SPEC, FunnelSpec

FEATURE_COLUMNS = (
    "month",
    "file_id",
    "sheet_row",
    "lead_id",
    "registered",
    "docs_uploaded",
    "completed_docs",
    "doc_progress_ratio",
    "is_connected",
    "sub_bucket",
    "total_dials",
    "talk_time",
    "talk_band",
    "stage_index",
)


def talk_band(c, spec: FunnelSpec = DEFAULT_SPEC):
    """Right-closed talk-time band: 0 none, (0,60], (60,180], (180,600], above."""
    x = F.col(c) if isinstance(c, str) else c
    labels, edges = spec.talk_band_labels, spec.talk_band_edges
    expr = F.when(x <= 0, F.lit(labels[0]))
    for edge, label in zip(edges, labels[1:]):
        expr = expr.when(x <= edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def stage_index(c, spec: FunnelSpec = DEFAULT_SPEC):
    """Zero-based position of the stage among the known stages; null when unknown."""
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, stage in enumerate(spec.stages):
        expr = (F.when if expr is None else expr.when)(x == stage, F.lit(i))
    return expr.cast("int")


def engineer(clean: DataFrame, disposition_codes: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the engineered columns to every cleaned lead (all cleaned columns are kept)."""
    codes = broadcast_if_small(
        disposition_codes.select(F.col("sub_disposition").alias("_code"), F.col("bucket").alias("_bucket"))
    )
    docs = [F.when(F.col(c) == spec.uploaded_value, 1).otherwise(0) for c in spec.document_columns if c in clean.columns]
    uploaded = sum(docs[1:], docs[0]) if docs else F.lit(0)
    n_docs = float(len(spec.document_columns))
    talk = F.greatest(F.col("talk_time"), F.lit(0.0))
    joined = clean.join(codes, F.col("sub_disposition") == F.col("_code"), "left")
    return (
        joined.withColumns(
            {
                "registered": flag(F.col("lead_stage") == spec.registered_stage),
                "docs_uploaded": uploaded.cast("int"),
                "is_connected": flag(F.col("disposition").isin(*spec.connected_values)),
                "sub_bucket": F.coalesce(F.col("_bucket"), F.lit(spec.other_bucket)),
                "total_dials": F.col("auto_dials") + F.col("manual_dials"),
                "talk_time": talk,
            }
        )
        .withColumns(
            {
                "completed_docs": flag(F.col("docs_uploaded") == len(spec.document_columns)),
                "doc_progress_ratio": F.col("docs_uploaded") / F.lit(n_docs),
                "talk_band": talk_band("talk_time", spec),
                "stage_index": stage_index("lead_stage", spec),
            }
        )
        .drop("_code", "_bucket")
    )


# Reference SQL (DuckDB) for the engineered leads, over clean_leads and disposition_codes.
ENGINEER_FEATURES_SQL = r"""
SELECT c.*,
  CAST(lead_stage = 'Registered' AS INT) AS registered,
  CAST((coalesce(doc_id_front = 'Uploaded', false))::INT + (coalesce(doc_id_back = 'Uploaded', false))::INT
     + (coalesce(doc_tax_card = 'Uploaded', false))::INT + (coalesce(doc_education = 'Uploaded', false))::INT
     + (coalesce(doc_bank = 'Uploaded', false))::INT + (coalesce(doc_photo = 'Uploaded', false))::INT AS INT) AS docs_uploaded,
  CAST(disposition IN ('Connected', 'Converted') AS INT) AS is_connected,
  coalesce(d.bucket, 'other') AS sub_bucket,
  CAST(rm_assign_date IS NULL AS INT) AS rm_unassigned_flag
FROM clean_leads c LEFT JOIN disposition_codes d USING (sub_disposition)
"""

ENGINEER_FEATURES_RESULT_SQL = r"""
SELECT month, file_id, sheet_row, lead_id, registered, docs_uploaded, CAST(docs_uploaded = 6 AS INT) AS completed_docs,
  docs_uploaded / 6.0 AS doc_progress_ratio, is_connected, sub_bucket, auto_dials + manual_dials AS total_dials,
  greatest(talk_time, 0.0) AS talk_time,
  CASE WHEN talk_time <= 0 THEN 'none' WHEN talk_time <= 60 THEN '0-1min' WHEN talk_time <= 180 THEN '1-3min'
       WHEN talk_time <= 600 THEN '3-10min' ELSE '10min+' END AS talk_band,
  CAST(list_position(['Fresh', 'Follow Up', 'Incomplete Lead', 'Document Invalid', 'Rejected', 'Closed',
                      'Registration Requested', 'Registered'], lead_stage) - 1 AS INT) AS stage_index
FROM engineer_features
"""
