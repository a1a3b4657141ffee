"""From a folder of landed workbooks and CSV files to every monthly result, published as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel import paths
from leadfunnel.operators.headers import missing_column_report, warn_of_missing_columns
from leadfunnel.plans.pipeline import analyze, write_result_tables
from leadfunnel.plans.run import run_for
from leadfunnel.plans.store import PublishedTables
from leadfunnel.session import work_path
from leadfunnel.sources.landed import read_landed_files
from leadfunnel.sources.tables import SCHEMAS, read_table, table_path

# Results in the headline figures, with their key besides the month.
HEADLINES = {"executive_kpis": None, "funnel": "step", "rm_summary": "rm_name", "source_summary": "source", "campaign_summary": "campaign"}


def land_tables(spark: SparkSession, files_dir: str, tables_dir: str) -> str:
    """A tables folder whose lead rows come from the landed files; the others are those of ``tables_dir``.

    The files are decoded once. Sheets that lack expected columns are logged as warnings.
    """
    folder = work_path(spark, "landed", paths.unique())
    warn_of_missing_columns(missing_column_report(read_table(spark, tables_dir, "sheet_files")))
    read_landed_files(spark, files_dir).write.parquet(table_path(folder, "lead_rows"))
    for name in SCHEMAS:
        if name != "lead_rows":
            read_table(spark, tables_dir, name).write.parquet(table_path(folder, name))
    return folder


def analyze_landed_files(spark: SparkSession, files_dir: str, tables_dir: str, out_dir: str) -> PublishedTables:
    """Run the whole monthly analysis on the files in ``files_dir`` and publish every result as headed CSV.

    ``tables_dir`` holds the sheet list and the reference tables.
    """
    folder = land_tables(spark, files_dir, tables_dir)
    run = run_for(spark, folder)
    store = write_result_tables(analyze(spark, folder), out_dir, months=run.months, file_format="csv")
    run.release()
    return store


def headline_figures(store: PublishedTables) -> DataFrame:
    """The published headline results in long form: month, result, item, metric and value.

    ``item`` is the row's key besides the month, '' where there is none.
    """
    parts = []
    for name, key in HEADLINES.items():
        table = store.read(name)
        numbers = [field for field, kind in table.dtypes if field not in ("month", key) and kind in ("int", "bigint", "double")]
        item = F.lit("") if key is None else F.col(key).cast("string")
        values = F.array(*[F.struct(F.lit(field).alias("metric"), F.col(field).cast("double").alias("value")) for field in numbers])
        parts.append(table.select("month", F.lit(name).alias("result"), item.alias("item"), F.inline(values)))
    return reduce(DataFrame.unionByName, parts)
