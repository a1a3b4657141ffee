"""Shared helpers of the corpus operators."""

from __future__ import annotations

import ctypes
import functools
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.session import shared_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the folder all executors share and read it back.

    This cuts the lineage: later steps survive lost executors without repeating earlier ones,
    and two reads of the table see the same rows.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/leadfunnel-llm/{name}-{uuid.uuid4().hex}"
    # The table replaces the shuffles that made it, so their files go as soon as it is written.
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def gives_memory_back(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let a task's function return what it has freed to the system when it is done.

    Python workers wait for further tasks, and would otherwise hold on to the memory of the
    largest one, next to the workers and shuffles of later steps.
    """

    @functools.wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim:
            trim(0)

    return run


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo divisor; a null id counts as an empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def hashed_share(column: str, seed: int) -> Column:
    """A repeatable number in [0, 1) for each row, from a seeded hash of one column."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 53)) / F.lit(float(1 << 53))
