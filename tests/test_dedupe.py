import io
import os
import tempfile
from contextlib import redirect_stdout

import pandas as pd

from leadfunnel import paths
from leadfunnel.operators.snapshots import first_rows


def _rows():
    # Lead rows made up for the test.
    rows = []
    # A hot key: many id-less rows in one sheet, listed out of order.
    for r in range(400, 0, -1):
        rows.append((1, r, None, f"blank-{r}"))
    # One lead id repeated many times within a sheet, and again in another sheet.
    for r in range(500, 800):
        rows.append((1, r, 77, f"rep-{r}"))
        rows.append((2, r, 77, f"other-{r}"))
    # Plain leads, an exact copy of a row, and a null text value.
    rows += [(2, 5, 10, "a"), (2, 5, 10, "a"), (2, 6, 11, None), (3, 1, None, "x"), (3, 9, 12, "y")]
    return rows


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["file_id", "sheet_row", "lead_id", "text"])
    df["_key"] = df["lead_id"].astype("Int64").astype(str)
    first = df.sort_values("sheet_row").groupby(["file_id", "_key"], dropna=False).head(1)
    copies = df.groupby(["file_id", "_key"]).size().rename("copies").reset_index()
    out = first.merge(copies, on=["file_id", "_key"])
    return sorted(
        (int(r.file_id), int(r.sheet_row), None if pd.isna(r.lead_id) else int(r.lead_id), r.text, int(r.copies))
        for r in out.itertuples()
    )


def test_first_rows_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "file_id long, sheet_row long, lead_id long, text string")
    got = first_rows(df, copies_column="copies").collect()
    assert sorted(tuple(r) for r in got) == _brute_force(rows)


def test_first_rows_aggregates_before_the_shuffle(spark):
    df = spark.createDataFrame(_rows(), "file_id long, sheet_row long, lead_id long, text string")
    buf = io.StringIO()
    with redirect_stdout(buf):
        first_rows(df).explain()
    plan = buf.getvalue()
    assert "Window" not in plan
    # Partial aggregate below the exchange, final aggregate above it.
    assert plan.index("Exchange") < plan.rindex("Aggregate")


def test_paths_exist_mark_and_list(spark):
    root = tempfile.mkdtemp(prefix="paths-")
    marker = os.path.join(root, "sub", "_DONE")
    assert not paths.exists(spark, marker)
    paths.write_text(spark, marker, "1")
    assert paths.exists(spark, marker)
    with open(marker) as fh:
        assert fh.read() == "1"
    paths.write_text(spark, marker, "3\nabc")
    assert paths.read_text(spark, marker) == "3\nabc"
    listed = paths.file_listing(spark, root)
    assert [os.path.basename(p) for p, _, _ in listed] == ["_DONE"] and listed[0][1] == 5
    assert paths.file_listing(spark, os.path.join(root, "missing")) == []
