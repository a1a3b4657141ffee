"""A monthly run over one dataset folder: shared, lazily built stages.

The cleaned table is written once (partitioned by month) to the shared work folder and
read back, which cuts the lineage and lets every later aggregate prune columns and
months at the Parquet scan. Engineered features are cheap projections over it and are
never materialised. Model outputs are written the same way when first needed.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadfunnel import paths
from leadfunnel.operators import cleaning, features
from leadfunnel.session import work_path
from leadfunnel.sources.tables import SCHEMAS, LeadTables, table_path
from leadfunnel.spec import DEFAULT_SPEC, FunnelSpec

# Bumped whenever a stage's output definition changes, so stored outputs are not reused.
STAGE_VERSION = "7"
COMPLETE_MARKER = "_COMPLETE"
ATTEMPT_PREFIX = "attempt-"

_RUNS: dict[tuple[str, str, int], "LeadRun"] = {}
_LOCK = threading.Lock()


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("month",)) -> None:
    """Write a table, replacing only the partitions present in ``df`` (dynamic overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class LeadRun:
    """Stages of the monthly analysis over the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, spec: FunnelSpec = DEFAULT_SPEC, work_dir: str | None = None):
        self.spark = spark
        self.spec = spec
        self.tables_dir = tables_dir
        self.tables = LeadTables(spark, tables_dir)
        self.inputs = dataset_fingerprint(spark, tables_dir, spec)
        self.work_dir = work_dir or work_path(spark, "runs", self.inputs)

    def path(self, name: str) -> str:
        return os.path.join(self.work_dir, name)

    def stored(self, name: str) -> DataFrame | None:
        """A table written completely by an earlier run over the same inputs, if any.

        The completion marker names the attempt folder holding the table.
        """
        marker = os.path.join(self.path(name), COMPLETE_MARKER)
        if not paths.exists(self.spark, marker):
            return None
        version, _, attempt = paths.read_text(self.spark, marker).partition("\n")
        if version != STAGE_VERSION or not attempt.strip():
            return None
        return self.spark.read.parquet(os.path.join(self.path(name), ATTEMPT_PREFIX + attempt.strip()))

    def materialize(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ("month",)) -> DataFrame:
        """Write ``df`` under the work folder and return the table read back.

        Each write goes to its own attempt folder and the marker is written last, so two
        sessions building the same stage never write into each other's files, and a
        reader only ever sees a complete attempt.
        """
        attempt = uuid.uuid4().hex[:16]
        path = os.path.join(self.path(name), ATTEMPT_PREFIX + attempt)
        write_table(df, path, partition_by)
        # Marks the table complete for reuse by later runs over the same inputs.
        paths.write_text(self.spark, os.path.join(self.path(name), COMPLETE_MARKER), f"{STAGE_VERSION}\n{attempt}")
        return self.spark.read.parquet(path).select(*df.columns)

    @cached_property
    def kept_raw(self) -> DataFrame:
        """Raw text of the kept rows with their copy counts, written once (partitioned by month).

        The only shuffle of whole landed rows: the cleaned table is a projection of it and
        the audits scan just the columns they check.
        """
        stored = self.stored("kept_rows")
        if stored is not None:
            return stored.select(*cleaning.KEPT_COLUMNS)
        t = self.tables
        kept = cleaning.kept_rows(t.lead_rows, t.sheet_files, cleaning.COPIES_COLUMN).select(*cleaning.KEPT_COLUMNS)
        return self.materialize(kept, "kept_rows")

    @cached_property
    def clean(self) -> DataFrame:
        """The cleaned lead table (written partitioned by month)."""
        stored = self.stored("clean_leads")
        if stored is not None:
            return stored.select(*cleaning.CLEAN_COLUMNS)
        df = cleaning.clean_values(self.kept_raw, self.spec).select(*cleaning.CLEAN_COLUMNS)
        return self.materialize(df, "clean_leads").select(*cleaning.CLEAN_COLUMNS)

    @cached_property
    def months(self) -> list[str]:
        """Months of the landed sheets."""
        return sorted(r["month"] for r in self.tables.sheet_files.select("month").distinct().collect() if r["month"])

    @property
    def leads(self) -> DataFrame:
        """Cleaned leads with every engineered column."""
        return features.engineer(self.clean, self.tables.disposition_codes, self.spec)

    @cached_property
    def models(self):
        from leadfunnel.plans.modelling import ModelStage

        return ModelStage(self)


    def release(self) -> None:
        """Free executor storage held for model fitting, if any fit ran in this session."""
        models = self.__dict__.get("models")
        if models is not None:
            models.release()


def dataset_fingerprint(spark: SparkSession, tables_dir: str, spec: FunnelSpec) -> str:
    """Digest of the landed tables' files (paths, sizes, modification times), the spec and the stage version.

    Stored stage outputs are keyed by it, so they are reused only for unchanged inputs.
    """
    h = hashlib.sha1()
    h.update(tables_dir.rstrip("/").encode())
    h.update(repr(spec).encode())
    h.update(STAGE_VERSION.encode())
    # Only the tables the run reads are listed: the folder may hold other, much larger data.
    for name in sorted(SCHEMAS):
        for path, size, mtime in paths.file_listing(spark, table_path(tables_dir, name)):
            h.update(f"{path}:{size}:{mtime}".encode())
    return h.hexdigest()[:16]


def run_for(spark: SparkSession, tables_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> LeadRun:
    """The shared run for a dataset folder within this session, built anew when its files have changed."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), id(spec))
    inputs = dataset_fingerprint(spark, tables_dir, spec)
    with _LOCK:
        run = _RUNS.get(key)
        if run is None or run.inputs != inputs:
            run = _RUNS[key] = LeadRun(spark, tables_dir, spec)
        return run


def forget_runs() -> None:
    """Drop every cached run (for example after the landed tables changed)."""
    with _LOCK:
        _RUNS.clear()
