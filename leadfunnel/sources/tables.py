"""Readers for the landed lead tables, with declared schemas and an up-front column check.

``lead_rows`` is read with a declared all-text schema (ids as bigint): nothing is inferred,
so junk values arrive as text and are cleaned explicitly. Required columns are checked
against the Parquet footers before any job is planned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadfunnel.spec import DOCUMENT_COLUMNS

_TEXT_COLUMNS = (
    "source",
    "campaign",
    "month",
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
    *DOCUMENT_COLUMNS,
    "remarks",
)

LEAD_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("sheet_row", T.LongType()),
        T.StructField("lead_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in _TEXT_COLUMNS],
    ]
)

SHEET_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("as_of", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

RM_ROSTER_SCHEMA = T.StructType(
    [
        T.StructField("rm_code", T.StringType()),
        T.StructField("rm_name", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("joined_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
    ]
)

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("campaign", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("owner_team", T.StringType()),
        T.StructField("launched_on", T.DateType()),
        T.StructField("is_paid", T.BooleanType()),
    ]
)

DISPOSITION_CODES_SCHEMA = T.StructType(
    [T.StructField("sub_disposition", T.StringType()), T.StructField("bucket", T.StringType())]
)

VOLUME_PLANS_SCHEMA = T.StructType(
    [
        T.StructField("plan_month", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("planned_leads", T.LongType()),
    ]
)

MONTHLY_TARGETS_SCHEMA = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("target_registrations", T.LongType())]
)

SCHEMAS = {
    "lead_rows": LEAD_ROWS_SCHEMA,
    "sheet_files": SHEET_FILES_SCHEMA,
    "rm_roster": RM_ROSTER_SCHEMA,
    "campaigns": CAMPAIGNS_SCHEMA,
    "disposition_codes": DISPOSITION_CODES_SCHEMA,
    "volume_plans": VOLUME_PLANS_SCHEMA,
    "monthly_targets": MONTHLY_TARGETS_SCHEMA,
}


class MissingColumnsError(ValueError):
    """A landed table lacks columns the jobs need."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_columns(spark: SparkSession, path: str, schema: T.StructType, name: str) -> None:
    """Fail before any job starts when a required column is absent from the files."""
    present = set(spark.read.parquet(path).schema.fieldNames())
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name} at {path} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name)
    if check:
        check_columns(spark, path, schema, name)
    return spark.read.schema(schema).parquet(path)


class LeadTables:
    """The landed tables of one dataset folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
