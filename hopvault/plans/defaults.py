"""The days that jobs use when the caller names none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.plans import sql
from hopvault.schema import BASELINE_DAY
from hopvault.sources.api import read_meta
from hopvault.sources.landing import read_landing, snapshot_days


def default_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: ``current_day``, the latest landed snapshot day (null if none);
    ``baseline_day``, the fixed baseline; ``run_day``, the earliest run day of the
    source after the current day (null if none is pending)."""
    days = snapshot_days(read_landing(spark, source_dir)).where(F.col("snapshot_date") != F.lit(BASELINE_DAY))
    current = days.agg(F.max("snapshot_date").alias("current_day"))
    runs = read_meta(spark, source_dir).select("run_date").distinct()
    pending = F.col("current_day").isNull() | (F.col("run_date") > F.col("current_day"))
    # One row on the left, so the join makes one row per run day.
    return current.join(F.broadcast(runs), pending, "left").agg(
        F.max("current_day").alias("current_day"), F.lit(BASELINE_DAY).alias("baseline_day"), F.min("run_date").alias("run_day")
    )


def default_run_date(spark: SparkSession, source_dir: str) -> dt.date:
    """The next run day that is not landed yet."""
    day = default_parameters(spark, source_dir).first()["run_day"]
    if day is None:
        raise ValueError("no run day is pending: name the day to run")
    return day


DEFAULT_PARAMETERS_SQL = (
    f"WITH c AS (SELECT max({sql.SNAPSHOT_DATE}) AS d FROM landing_records WHERE {sql.IS_SNAPSHOT_NAME} "
    f"AND file_name <> {sql.BASELINE_FILE}) SELECT d AS current_day, DATE '1900-01-01' AS baseline_day, "
    "(SELECT min(run_date) FROM api_meta WHERE d IS NULL OR run_date > d) AS run_day FROM c"
)
