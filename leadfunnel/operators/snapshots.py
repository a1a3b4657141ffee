"""Snapshot selection over the landed sheets.

Each branch lands, per month, a mid-month and a month-end sheet; a sheet may also be
re-landed late with an older state time. The sheet used for a (branch, month) is the
one with the greatest ``as_of``, then ``landed_at``, then ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadfunnel.functions import strip_unicode
from leadfunnel.session import broadcast_if_small


def current_sheets(sheet_files: DataFrame) -> DataFrame:
    """One row per (branch, month): the sheet whose state is newest."""
    newest = F.max_by(F.col("file_id"), F.struct("as_of", "landed_at", "file_id"))
    return sheet_files.groupBy("branch", "month").agg(
        newest.alias("file_id"),
        F.max("as_of").alias("as_of"),
    )


def earliest_sheets(sheet_files: DataFrame) -> DataFrame:
    """One row per (branch, month): the sheet with the oldest state (ties: earliest landed, smallest id)."""
    oldest = F.min_by(F.col("file_id"), F.struct("as_of", "landed_at", "file_id"))
    return sheet_files.groupBy("branch", "month").agg(oldest.alias("file_id"))


def late_snapshot_audit(sheet_files: DataFrame) -> DataFrame:
    """Sheets that landed after a newer snapshot of the same branch and month.

    A sheet is late when some other sheet of its (branch, month) has a greater ``as_of``
    and an earlier ``landed_at``. Computed with a running maximum of ``as_of`` in landing
    order, so it is one window over the sheet list rather than a self-join.
    """
    # A range that ends a microsecond earlier leaves out sheets landed at the same time.
    landing = Window.partitionBy("branch", "month").orderBy(F.unix_micros("landed_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    flagged = sheet_files.withColumn("_newest_before", F.max("as_of").over(landing))
    late = flagged.filter(F.col("_newest_before") > F.col("as_of"))
    used = current_sheets(sheet_files).select("branch", "month", F.col("file_id").alias("superseded_by"))
    return late.join(used, ["branch", "month"], "left").select(
        "file_id", "branch", "month", "as_of", "landed_at", "superseded_by"
    )


def first_rows(rows: DataFrame, copies_column: str | None = None) -> DataFrame:
    """Keep the first row (smallest sheet_row) per (file_id, lead_id); null ids are one key per file.

    A keyed aggregate of ``min(struct(sheet_row, ...))`` rather than a ranking window: the
    partial aggregate keeps one row per key and task before the shuffle, so a hot key (all
    id-less rows of a big sheet, or one lead id repeated many times) moves as one row per
    task instead of landing whole in one sorted window partition. Exact copies of a row
    compare equal, so which copy survives does not matter. With ``copies_column`` the
    number of rows folded into each kept row is returned too.
    """
    rest = [c for c in rows.columns if c not in ("file_id", "lead_id", "sheet_row")]
    aggs = [F.min(F.struct("sheet_row", *rest)).alias("_first")]
    if copies_column:
        aggs.append(F.count(F.lit(1)).alias(copies_column))
    grouped = rows.groupBy("file_id", "lead_id").agg(*aggs)
    picked = {c: F.col(f"_first.{c}") for c in ("sheet_row", *rest)}
    cols = [picked.get(c, F.col(c)).alias(c) for c in rows.columns]
    return grouped.select(*cols, *([copies_column] if copies_column else []))


def dedupe_sheet_rows(rows: DataFrame) -> DataFrame:
    """Keep the first row (smallest sheet_row) per (file_id, lead_id); null ids are one key per file."""
    return first_rows(rows)


def snapshot_stage_moves(lead_rows: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Stage moves per lead between the earliest and the current sheet of each (branch, month).

    Leads absent from the earlier sheet come from ``new``; leads absent from the current
    sheet go to ``dropped``. Rows without a lead id are ignored.
    """
    cur = current_sheets(sheet_files).select("branch", "month", F.col("file_id").alias("cur_file"))
    old = earliest_sheets(sheet_files).select("branch", "month", F.col("file_id").alias("old_file"))
    pairs = cur.join(old, ["branch", "month"]).filter(F.col("cur_file") != F.col("old_file"))
    wanted = pairs.select("branch", "month", F.col("cur_file").alias("file_id"), F.lit("cur").alias("side")).unionByName(
        pairs.select("branch", "month", F.col("old_file").alias("file_id"), F.lit("old").alias("side"))
    )
    rows = lead_rows.filter(F.col("lead_id").isNotNull()).select("file_id", "sheet_row", "lead_id", "lead_stage")
    tagged = rows.join(broadcast_if_small(wanted), "file_id")
    # Each file belongs to one (branch, month) and one side, so one keyed aggregate takes
    # each side's first row (smallest sheet_row) per lead: one shuffle, partial aggregation
    # absorbing a lead id repeated many times.
    first = {
        side: F.min(F.when(F.col("side") == side, F.struct("sheet_row", strip_unicode("lead_stage").alias("stage"))))
        for side in ("old", "cur")
    }
    by_lead = tagged.groupBy("branch", "month", "lead_id").agg(
        first["old"]["stage"].alias("old_stage"),
        first["cur"]["stage"].alias("cur_stage"),
        F.max(F.when(F.col("side") == "old", F.lit(1))).alias("in_old"),
        F.max(F.when(F.col("side") == "cur", F.lit(1))).alias("in_cur"),
    )
    moves = by_lead.select(
        "branch",
        "month",
        F.when(F.col("in_old").isNull(), F.lit("new")).otherwise(F.coalesce("old_stage", F.lit("(unknown)"))).alias("from_stage"),
        F.when(F.col("in_cur").isNull(), F.lit("dropped")).otherwise(F.coalesce("cur_stage", F.lit("(unknown)"))).alias("to_stage"),
    )
    return moves.groupBy("branch", "month", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("leads"))


# Reference SQL (DuckDB) over the sheet_files view.
LATE_SNAPSHOT_AUDIT_SQL = r"""
SELECT s.file_id, s.branch, s.month, s.as_of, s.landed_at, c.file_id AS superseded_by
FROM sheet_files s
JOIN (SELECT branch, month, file_id FROM sheet_files
      QUALIFY row_number() OVER (PARTITION BY branch, month ORDER BY as_of DESC, landed_at DESC, file_id DESC) = 1) c
  USING (branch, month)
WHERE EXISTS (SELECT 1 FROM sheet_files o WHERE o.branch = s.branch AND o.month = s.month
              AND o.as_of > s.as_of AND o.landed_at < s.landed_at)
"""

SNAPSHOT_STAGE_MOVES_SQL = r"""
WITH cur AS (SELECT branch, month, file_id FROM sheet_files
             QUALIFY row_number() OVER (PARTITION BY branch, month ORDER BY as_of DESC, landed_at DESC, file_id DESC) = 1),
old AS (SELECT branch, month, file_id FROM sheet_files
        QUALIFY row_number() OVER (PARTITION BY branch, month ORDER BY as_of, landed_at, file_id) = 1),
pairs AS (SELECT cur.branch, cur.month, cur.file_id AS cur_file, old.file_id AS old_file
          FROM cur JOIN old USING (branch, month) WHERE cur.file_id <> old.file_id),
kept AS (SELECT file_id, lead_id, regexp_replace(lead_stage, '^\s+|\s+$', '', 'g') AS stage FROM lead_rows
         WHERE lead_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY file_id, lead_id ORDER BY sheet_row) = 1),
a AS (SELECT p.branch, p.month, k.lead_id, k.stage FROM pairs p JOIN kept k ON k.file_id = p.old_file),
b AS (SELECT p.branch, p.month, k.lead_id, k.stage FROM pairs p JOIN kept k ON k.file_id = p.cur_file)
SELECT coalesce(a.branch, b.branch) AS branch, coalesce(a.month, b.month) AS month,
  CASE WHEN a.lead_id IS NULL THEN 'new' ELSE coalesce(a.stage, '(unknown)') END AS from_stage,
  CASE WHEN b.lead_id IS NULL THEN 'dropped' ELSE coalesce(b.stage, '(unknown)') END AS to_stage,
  count(*) AS leads
FROM a FULL OUTER JOIN b ON a.branch = b.branch AND a.month = b.month AND a.lead_id = b.lead_id
GROUP BY ALL
"""
