"""Open leads scored at mid-month, the outlook to its end, and what a call adds."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from leadfunnel.plans import jobs
from leadfunnel.plans.run import run_for
from leadfunnel.sources.tables import LEAD_ROWS_SCHEMA, SHEET_FILES_SCHEMA


def sheets(spark, *rows):
    """Made-up sheets: file_id, branch, month, day of the state, day of landing."""
    full = [(i, f"{i}.xlsx", branch, "Base", month, datetime(2026, 6, as_of), datetime(2026, 6, landed), []) for i, branch, month, as_of, landed in rows]
    return spark.createDataFrame(full, SHEET_FILES_SCHEMA)


def leads(spark, *rows):
    """Made-up leads: file_id, sheet_row, lead_id, stage."""
    full = [dict(zip(("file_id", "sheet_row", "lead_id", "lead_stage"), row, strict=True)) for row in rows]
    return spark.createDataFrame([tuple(row.get(field.name) for field in LEAD_ROWS_SCHEMA.fields) for row in full], LEAD_ROWS_SCHEMA)


def exact_logistic(x, y, other):
    """Newton's method for the L2-penalised optimum (C = 1, free intercept)."""
    x, other = (np.column_stack([np.ones(len(m)), m]) for m in (x, other))
    w, penalty = np.zeros(x.shape[1]), np.r_[0.0, np.ones(x.shape[1] - 1)]
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ (p - y) + penalty * w)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return 1 / (1 + np.exp(-np.clip(other @ w, -35, 35)))


def indicators(frame, columns, levels_of):
    return np.column_stack([(frame[c] == level).to_numpy(float) for c in columns for level in sorted(levels_of[c].unique())[1:]])


def test_outlook_adds_up(spark, small_dir):
    actual = {row["month"]: row["registrations"] for row in jobs.executive_kpis(spark, small_dir).collect()}
    scores = jobs.early_lead_scores(spark, small_dir).groupBy("month").agg(F.sum("p").alias("p")).toPandas().set_index("month")["p"]
    found = jobs.month_end_outlook(spark, small_dir).collect()
    assert {row["month"] for row in found} == {"Jul", "Aug"}
    for row in found:
        assert row["actual"] == actual[row["month"]] and row["expected_open"] == pytest.approx(scores[row["month"]])
        assert row["outlook"] == pytest.approx(row["registered_early"] + row["expected_open"] + row["expected_new"])
        assert 0 <= row["low"] <= row["outlook"] <= row["high"] and row["gap"] == pytest.approx(row["target"] - row["outlook"])


def test_uplift_equals_two_exact_fits(spark, small_dir):
    found = jobs.connection_uplift(spark, small_dir).toPandas()
    columns = ["source", "campaign", "allocation_type", "rm_name"]
    everyone = run_for(spark, small_dir).leads.select("month", "file_id", "sheet_row", "is_connected", "completed_docs", *columns).toPandas()
    assert len(found) == (everyone["is_connected"] == 0).sum()
    for month, own in found.groupby("month"):
        leads_of = everyone[everyone["month"] == month]
        x = pd.DataFrame(indicators(leads_of, columns, leads_of), index=leads_of.index)
        out = leads_of["is_connected"] == 0
        want = leads_of[out][["file_id", "sheet_row"]]
        for name, group in (("p_if_connected", ~out), ("p_if_not", out)):
            want[f"want_{name}"] = exact_logistic(x[group], leads_of[group]["completed_docs"].to_numpy(float), x[out])
        both = own.merge(want, on=["file_id", "sheet_row"])
        for name in ("p_if_connected", "p_if_not"):
            assert (both[name] - both[f"want_{name}"]).abs().mean() < 0.01
        assert own["p_if_not"].sum() == pytest.approx(own["completed_docs"].sum(), rel=0.01)
