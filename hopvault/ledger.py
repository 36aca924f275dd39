"""Append-only records of what jobs have finished.

A ledger is a small table of entries; for every key the entry written last
counts. Each entry is one file that appears whole or not at all. A job writes
its tables into a new folder first and then the entry that names the folder, so
readers change over to all of them at once, and a job that stops halfway leaves
the earlier entry, and the tables it names, as they were.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All entries of a ledger, numbered by ``entry``; none if it was never written."""
    schema = f"{schema}, entry long"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def append(spark: SparkSession, path: str, schema: str, *rows: tuple) -> None:
    """Add ``rows``, as one file, after all earlier entries."""
    last = entries(spark, path, schema).agg(F.max("entry")).first()[0] or 0
    numbered = [(*row, last + i) for i, row in enumerate(rows, 1)]
    spark.createDataFrame(numbered, f"{schema}, entry long").coalesce(1).write.mode("append").parquet(path)


def latest(spark: SparkSession, path: str, schema: str, *keys: str) -> DataFrame:
    """For every value of ``keys`` the entry written last."""
    found = entries(spark, path, schema)
    names = [name for name in found.columns if name not in (*keys, "entry")]
    last = found.groupBy(*keys).agg(F.max_by(F.struct(*names), "entry").alias("last"))
    return last.select(*keys, *(F.col(f"last.{name}").alias(name) for name in names))


def new_folder(root: str) -> str:
    """A folder below ``root`` that no other run writes to."""
    return f"{root}/{uuid.uuid4().hex}"
