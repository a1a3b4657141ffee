"""Cleaning of landed lead rows into one typed, de-duplicated, labelled lead table.

Steps, all column expressions over one scan plus one keyed shuffle for de-duplication:

1. keep the rows of the current sheet of every (branch, month);
2. keep the first row (smallest ``sheet_row``) per (file, lead id);
3. strip Unicode whitespace from source, RM name, stage and allocation type, labelling
   nulls ``(unknown)``; label a null campaign ``(untagged)`` and a null disposition or
   sub-disposition ``Never Dialed``;
4. parse talk time and dial counts as numerals (anything else is 0) and the two dates
   in the accepted forms (anything else is null);
5. flag leads whose parsed assign date is null as unassigned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions import flag, is_numeral, numeral_to_double, parse_landed_timestamp, strip_or_label, strip_unicode
from leadfunnel.operators.snapshots import current_sheets, first_rows
from leadfunnel.session import broadcast_if_small
from leadfunnel.spec import DEFAULT_SPEC, FunnelSpec

STRIPPED_COLUMNS = ("source", "rm_name", "lead_stage", "allocation_type")
NUMERIC_COLUMNS = ("talk_time", "auto_dials", "manual_dials")
# Rows folded into a kept row by de-duplication (1 when it had no copies).
COPIES_COLUMN = "_copies"
DATE_COLUMNS = ("created_date", "rm_assign_date")

CLEAN_COLUMNS = (
    "month",
    "branch",
    "file_id",
    "sheet_row",
    "lead_id",
    "source",
    "campaign",
    "created_date",
    "rm_assign_date",
    "lead_stage",
    "disposition",
    "sub_disposition",
    "talk_time",
    "auto_dials",
    "manual_dials",
    "rm_name",
    "rm_code",
    "allocation_type",
    "doc_id_front",
    "doc_id_back",
    "doc_tax_card",
    "doc_education",
    "doc_bank",
    "doc_photo",
    "rm_unassigned_flag",
)


# Landed text columns the cleaned table is derived from (free-text remarks are not kept).
RAW_TEXT_COLUMNS = tuple(
    c for c in CLEAN_COLUMNS if c not in ("month", "branch", "file_id", "sheet_row", "lead_id", "rm_unassigned_flag")
)
# Columns of the kept raw rows as the run stores them.
KEPT_COLUMNS = ("month", "branch", "file_id", "sheet_row", "lead_id", *RAW_TEXT_COLUMNS, COPIES_COLUMN)


def current_rows(lead_rows: DataFrame, sheet_files: DataFrame) -> DataFrame:
    """Raw rows of the current sheets, tagged with their branch."""
    sheets = broadcast_if_small(current_sheets(sheet_files).select("file_id", "branch"))
    return lead_rows.join(sheets, "file_id")


def kept_rows(lead_rows: DataFrame, sheet_files: DataFrame, copies_column: str | None = None) -> DataFrame:
    """Raw text rows that survive sheet selection and de-duplication.

    With ``copies_column`` each kept row also carries the number of rows folded into it.
    """
    needed = ("month", "branch", "file_id", "sheet_row", "lead_id", *RAW_TEXT_COLUMNS)
    return first_rows(current_rows(lead_rows, sheet_files).select(*needed), copies_column=copies_column)


def clean_values(raw: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed, labelled values of raw text rows (no row is added or removed)."""
    cols = {c: strip_or_label(c, spec.unknown_label) for c in STRIPPED_COLUMNS}
    cols["campaign"] = F.coalesce(F.col("campaign"), F.lit(spec.untagged_label))
    cols["disposition"] = F.coalesce(F.col("disposition"), F.lit(spec.never_dialed_label))
    cols["sub_disposition"] = F.coalesce(F.col("sub_disposition"), F.lit(spec.never_dialed_label))
    for c in NUMERIC_COLUMNS:
        cols[c] = numeral_to_double(c)
    for c in DATE_COLUMNS:
        cols[c] = parse_landed_timestamp(c)
    typed = raw.withColumns(cols)
    return typed.withColumn("rm_unassigned_flag", flag(F.col("rm_assign_date").isNull()))


def clean_leads(lead_rows: DataFrame, sheet_files: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The cleaned lead table: one row per kept (file_id, sheet_row)."""
    return clean_values(kept_rows(lead_rows, sheet_files), spec).select(*CLEAN_COLUMNS)


def cleaning_audit(lead_rows: DataFrame, sheet_files: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per month, one (rule, affected) row for each cleaning rule, zeros included."""
    kept = first_rows(current_rows(lead_rows, sheet_files), copies_column=COPIES_COLUMN)
    return audit_kept_rows(kept, len(data_columns(lead_rows)), spec)


def data_columns(lead_rows: DataFrame) -> list[str]:
    """The landed sheet's data columns (everything but the file and row position)."""
    return [c for c in lead_rows.columns if c not in ("file_id", "sheet_row")]


def audit_kept_rows(kept: DataFrame, columns_loaded: int, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The cleaning audit from kept raw rows carrying ``_copies`` (rows folded into each).

    The de-duplication aggregate already counted the rows folded into each kept row, so
    the monthly aggregate sums those for the rows loaded and counts kept rows for the rest.
    """
    stage = strip_unicode("lead_stage")
    agg = kept.groupBy("month").agg(
        F.sum(COPIES_COLUMN).alias("rows_loaded"),
        F.count(F.lit(1)).alias("_kept_rows"),
        F.count_if(F.col("campaign").isNull()).alias("untagged_campaign"),
        F.count_if(F.col("disposition").isNull()).alias("never_dialed"),
        F.count_if(parse_landed_timestamp("rm_assign_date").isNull()).alias("unassigned"),
        F.count_if(F.col("talk_time").isNotNull() & ~is_numeral("talk_time")).alias("unparsable_talk_time"),
        F.count_if(F.col("created_date").isNotNull() & parse_landed_timestamp("created_date").isNull()).alias(
            "unparsable_created_date"
        ),
        F.count_if(~F.coalesce(stage.isin(*spec.stages), F.lit(False))).alias("unknown_stage"),
    )
    wide = agg.select(
        "month",
        "rows_loaded",
        F.lit(columns_loaded).cast("bigint").alias("columns_loaded"),
        (F.col("rows_loaded") - F.col("_kept_rows")).alias("duplicates_removed"),
        "untagged_campaign",
        "never_dialed",
        "unassigned",
        "unparsable_talk_time",
        "unparsable_created_date",
        "unknown_stage",
    )
    rules = [c for c in wide.columns if c != "month"]
    return wide.unpivot("month", rules, "rule", "affected").select(
        "month", "rule", F.col("affected").cast("bigint").alias("affected")
    )


def quarantine_rows(
    kept: DataFrame,
    rm_roster: DataFrame,
    campaigns: DataFrame,
    spec: FunnelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """One row per (kept row, failed validation rule); rows failing none are absent.

    ``kept`` is the raw text of the kept rows (see :func:`kept_rows`); the rows stay in
    the cleaned table, this only lists them for review. The roster and campaign master
    are reference tables of fixed size, joined by broadcast behind a size check.
    """
    roster = broadcast_if_small(rm_roster.select(F.col("rm_code").alias("_roster_code")).distinct())
    master = broadcast_if_small(
        campaigns.select(F.col("campaign").alias("_master_campaign"), F.col("source").alias("_master_source"))
    )
    checked = (
        kept.join(roster, F.col("rm_code") == F.col("_roster_code"), "left")
        .join(master, F.col("campaign") == F.col("_master_campaign"), "left")
    )
    source = strip_or_label("source", spec.unknown_label)
    stage = strip_or_label("lead_stage", spec.unknown_label)
    bad_number = F.lit(False)
    for c in NUMERIC_COLUMNS:
        bad_number = bad_number | (F.col(c).isNotNull() & ~is_numeral(c))
    rules = [
        ("null_lead_id", F.col("lead_id").isNull()),
        ("bad_created_date", parse_landed_timestamp("created_date").isNull()),
        ("unknown_stage", ~stage.isin(*spec.stages)),
        ("unknown_rm", F.col("rm_code").isNotNull() & F.col("_roster_code").isNull()),
        ("unknown_campaign", F.col("campaign").isNotNull() & F.col("_master_campaign").isNull()),
        ("source_mismatch", F.col("_master_campaign").isNotNull() & (source != F.col("_master_source"))),
        ("bad_number", bad_number),
    ]
    failed = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return checked.select(
        "month",
        "file_id",
        "sheet_row",
        "lead_id",
        F.explode(F.filter(failed, lambda r: r.isNotNull())).alias("rule"),
    )


def unassigned_modes(kept: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Unassigned counts per month under the parsed-date rule and the raw-text rule."""
    text = strip_unicode("rm_assign_date")
    raw_rule = text.isNull() | (text == "") | text.isin(*spec.blank_assign_tokens)
    parsed_rule = parse_landed_timestamp("rm_assign_date").isNull()
    return kept.groupBy("month").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(parsed_rule).alias("parsed_unassigned"),
        F.count_if(raw_rule).alias("raw_unassigned"),
        F.count_if(parsed_rule & ~raw_rule).alias("only_parsed"),
        F.count_if(raw_rule & ~parsed_rule).alias("only_raw"),
    )


# Reference SQL (DuckDB) for the cleaned lead table, over views lead_rows and sheet_files.
CLEAN_LEADS_SQL = r"""
SELECT month, branch, file_id, sheet_row, lead_id,
  coalesce(regexp_replace(source, '^\s+|\s+$', '', 'g'), '(unknown)') AS source,
  coalesce(campaign, '(untagged)') AS campaign,
  CASE WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(created_date, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_date, '%Y-%m-%d')
       WHEN regexp_full_match(created_date, '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT[+-][0-9]{4}( \(.*\))?')
         THEN try_strptime(substr(created_date, 5, 20), '%b %d %Y %H:%M:%S')
              - to_minutes(CAST((CASE WHEN substr(created_date, 29, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(created_date, 30, 2) AS INT) * 60 + CAST(substr(created_date, 32, 2) AS INT)) AS BIGINT))
  END AS created_date,
  CASE WHEN regexp_full_match(rm_assign_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(rm_assign_date, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(rm_assign_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rm_assign_date, '%Y-%m-%d')
       WHEN regexp_full_match(rm_assign_date, '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT[+-][0-9]{4}( \(.*\))?')
         THEN try_strptime(substr(rm_assign_date, 5, 20), '%b %d %Y %H:%M:%S')
              - to_minutes(CAST((CASE WHEN substr(rm_assign_date, 29, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(rm_assign_date, 30, 2) AS INT) * 60 + CAST(substr(rm_assign_date, 32, 2) AS INT)) AS BIGINT))
  END AS rm_assign_date,
  coalesce(regexp_replace(lead_stage, '^\s+|\s+$', '', 'g'), '(unknown)') AS lead_stage,
  coalesce(disposition, 'Never Dialed') AS disposition,
  coalesce(sub_disposition, 'Never Dialed') AS sub_disposition,
  coalesce(TRY_CAST(regexp_extract(talk_time, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE), 0.0) AS talk_time,
  coalesce(TRY_CAST(regexp_extract(auto_dials, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE), 0.0) AS auto_dials,
  coalesce(TRY_CAST(regexp_extract(manual_dials, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE), 0.0) AS manual_dials,
  coalesce(regexp_replace(rm_name, '^\s+|\s+$', '', 'g'), '(unknown)') AS rm_name,
  rm_code,
  coalesce(regexp_replace(allocation_type, '^\s+|\s+$', '', 'g'), '(unknown)') AS allocation_type,
  doc_id_front, doc_id_back, doc_tax_card, doc_education, doc_bank, doc_photo,
  rm_assign_raw
FROM (
  SELECT l.*, l.rm_assign_date AS rm_assign_raw, c.branch
  FROM lead_rows l
  JOIN (SELECT branch, month, file_id FROM sheet_files
        QUALIFY row_number() OVER (PARTITION BY branch, month ORDER BY as_of DESC, landed_at DESC, file_id DESC) = 1) c
    USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY l.file_id, l.lead_id ORDER BY l.sheet_row) = 1
)
"""

UNASSIGNED_MODES_SQL = r"""
SELECT month, count(*) AS leads,
  count(*) FILTER (WHERE rm_assign_date IS NULL) AS parsed_unassigned,
  count(*) FILTER (WHERE raw_blank) AS raw_unassigned,
  count(*) FILTER (WHERE rm_assign_date IS NULL AND NOT raw_blank) AS only_parsed,
  count(*) FILTER (WHERE raw_blank AND rm_assign_date IS NOT NULL) AS only_raw
FROM (SELECT *, coalesce(regexp_replace(rm_assign_raw, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'NaT', 'None', 'null', 'na', '0'), true) AS raw_blank
      FROM clean_leads)
GROUP BY month
"""

_NUMERAL_SQL = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"
_STAGES_SQL = "('Fresh', 'Follow Up', 'Incomplete Lead', 'Document Invalid', 'Rejected', 'Closed', 'Registration Requested', 'Registered')"

CLEAN_LEADS_RESULT_SQL = r"""
SELECT month, branch, file_id, sheet_row, lead_id, source, campaign, created_date, rm_assign_date, lead_stage,
  disposition, sub_disposition, talk_time, auto_dials, manual_dials, rm_name, rm_code, allocation_type,
  doc_id_front, doc_id_back, doc_tax_card, doc_education, doc_bank, doc_photo,
  CAST(rm_assign_date IS NULL AS INT) AS rm_unassigned_flag
FROM clean_leads
"""

CLEANING_AUDIT_SQL = (
    r"""
SELECT month, rule, CAST(affected AS BIGINT) AS affected FROM (
  SELECT r.month, count(*) AS rows_loaded, 22 AS columns_loaded, count(*) - count(c.file_id) AS duplicates_removed,
    count(*) FILTER (WHERE c.file_id IS NOT NULL AND r.campaign IS NULL) AS untagged_campaign,
    count(*) FILTER (WHERE c.file_id IS NOT NULL AND r.disposition IS NULL) AS never_dialed,
    count(*) FILTER (WHERE c.file_id IS NOT NULL AND c.rm_assign_date IS NULL) AS unassigned,
    count(*) FILTER (WHERE c.file_id IS NOT NULL AND r.talk_time IS NOT NULL AND NOT regexp_full_match(r.talk_time, """
    + _NUMERAL_SQL
    + r""")) AS unparsable_talk_time,
    count(*) FILTER (WHERE c.file_id IS NOT NULL AND r.created_date IS NOT NULL AND c.created_date IS NULL) AS unparsable_created_date,
    count(*) FILTER (WHERE c.file_id IS NOT NULL AND c.lead_stage NOT IN """
    + _STAGES_SQL
    + r""") AS unknown_stage
  FROM lead_rows r
  JOIN (SELECT file_id FROM sheet_files
        QUALIFY row_number() OVER (PARTITION BY branch, month ORDER BY as_of DESC, landed_at DESC, file_id DESC) = 1) s USING (file_id)
  LEFT JOIN clean_leads c ON c.file_id = r.file_id AND c.sheet_row = r.sheet_row
  GROUP BY r.month)
UNPIVOT (affected FOR rule IN (rows_loaded, columns_loaded, duplicates_removed, untagged_campaign, never_dialed, unassigned,
                                unparsable_talk_time, unparsable_created_date, unknown_stage))
"""
)

QUARANTINE_BAD_ROWS_SQL = (
    r"""
SELECT month, file_id, sheet_row, lead_id, rule FROM (
  SELECT c.month, c.file_id, c.sheet_row, c.lead_id, c.source, c.created_date, c.lead_stage,
    r.rm_code, r.campaign, r.talk_time, r.auto_dials, r.manual_dials,
    ro.rm_code AS roster_code, ca.campaign AS master_campaign, ca.source AS master_source
  FROM clean_leads c JOIN lead_rows r ON r.file_id = c.file_id AND r.sheet_row = c.sheet_row
  LEFT JOIN (SELECT DISTINCT rm_code FROM rm_roster) ro ON ro.rm_code = r.rm_code
  LEFT JOIN campaigns ca ON ca.campaign = r.campaign) k,
LATERAL (SELECT unnest(list_filter([
    CASE WHEN lead_id IS NULL THEN 'null_lead_id' END,
    CASE WHEN created_date IS NULL THEN 'bad_created_date' END,
    CASE WHEN lead_stage NOT IN """
    + _STAGES_SQL
    + r""" THEN 'unknown_stage' END,
    CASE WHEN rm_code IS NOT NULL AND roster_code IS NULL THEN 'unknown_rm' END,
    CASE WHEN campaign IS NOT NULL AND master_campaign IS NULL THEN 'unknown_campaign' END,
    CASE WHEN master_campaign IS NOT NULL AND source <> master_source THEN 'source_mismatch' END,
    CASE WHEN (talk_time IS NOT NULL AND NOT regexp_full_match(talk_time, """
    + _NUMERAL_SQL
    + r"""))
           OR (auto_dials IS NOT NULL AND NOT regexp_full_match(auto_dials, """
    + _NUMERAL_SQL
    + r"""))
           OR (manual_dials IS NOT NULL AND NOT regexp_full_match(manual_dials, """
    + _NUMERAL_SQL
    + r""")) THEN 'bad_number' END], lambda x: x IS NOT NULL)) AS rule)
"""
)
