"""Run days landed from the paged source, kept as snapshots for later runs.

Every landing of a day goes into a folder of its own below the day's folder: the
records as JSON lines, the announced totals beside them. A ledger names the
folder that counts for each day, so a day appears, or is replaced, as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault import ledger
from hopvault.functions.dates import canonical_file_name
from hopvault.lake import job_root, source_id

DAYS = "run_date date, folder string"
LANDED_SCHEMA = "feed_id bigint, page int, pos int, raw string, attempt int"
TOTALS_SCHEMA = "feed_id bigint, announced bigint"


def landing_root(spark: SparkSession, source_dir: str, lake_root: str | None) -> str:
    return job_root(spark, "landing", lake_root, source=source_id(source_dir))


def new_day_folder(root: str, run_date: dt.date) -> str:
    return ledger.new_folder(f"{root}/snapshot_date={run_date.isoformat()}")


def publish_day(spark: SparkSession, root: str, run_date: dt.date, folder: str | None) -> None:
    """Let a fully written folder be the day's landing from now on; with None the day has none any more."""
    ledger.append(spark, f"{root}/days", DAYS, (run_date, folder))


def published_days(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """The folder of every landed run day."""
    return {row.run_date: row.folder for row in ledger.latest(spark, f"{root}/days", DAYS, "run_date").collect() if row.folder}


def read_day(spark: SparkSession, folder: str, run_date: dt.date) -> DataFrame:
    """The records landed in ``folder``, with the run day."""
    return spark.read.schema(LANDED_SCHEMA).json(f"{folder}/records").select(F.lit(run_date).alias("run_date"), "*")


def read_totals(spark: SparkSession, folder: str, run_date: dt.date) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{folder}/announced").select(F.lit(run_date).alias("run_date"), "*")


def as_landing(spark: SparkSession, days: dict[dt.date, str]) -> DataFrame:
    """Landed run days in the layout of the landed snapshot files."""
    rows = spark.createDataFrame([], "file_name string, feed_id bigint, page int, pos int, raw string")
    for day, folder in sorted(days.items()):
        landed = read_day(spark, folder, day).withColumn("file_name", canonical_file_name(F.col("run_date")))
        rows = rows.unionByName(landed.select(*rows.columns))
    return rows
