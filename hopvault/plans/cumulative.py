"""Tables that grow with every good day: one bronze over all of them, and the
record of each run's change counts.

Both take the landed snapshot days together with the run days that only the
paged source knows; those are landed first and kept as snapshots. Which days are
good is decided once per day, so a later run reads only the days that are new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault import ledger
from hopvault.functions.text import left_trim
from hopvault.functions.dates import as_date
from hopvault.lake import job_root, materialize, source_id, write_table
from hopvault.operators import diff as D
from hopvault.operators import quality as Q
from hopvault.plans.fetch import MissingPageError, MissingTotalError, land_day
from hopvault.plans.runs import pair_counts
from hopvault.schema import BASELINE_DAY, KEY, RECORD_FIELDS, STATUS_DELETED, STATUS_OK, STATUS_UPDATED, VALUE_FIELDS
from hopvault.sources import landed
from hopvault.sources.api import announced_totals, read_meta
from hopvault.sources.landing import read_landing, snapshot_days, snapshot_files


def run_days(spark: SparkSession, source_dir: str) -> tuple[list[dt.date], list[dt.date]]:
    """The landed snapshot days without the baseline, and the source's other run days."""
    files = {row[0] for row in snapshot_days(read_landing(spark, source_dir)).collect()} - {BASELINE_DAY}
    runs = {row[0] for row in read_meta(spark, source_dir).select("run_date").distinct().collect()}
    return sorted(files), sorted(runs - files)


def land_missing(spark: SparkSession, source_dir: str, days: list[dt.date], lake_root: str | None) -> dict[dt.date, str]:
    """Land those of ``days`` that are not landed yet; the folder of every day that could be."""
    folders = landed.published_days(spark, landed.landing_root(spark, source_dir, lake_root))
    for day in days:
        if day not in folders:
            try:
                folders[day] = land_day(spark, source_dir, day, lake_root)
            except (MissingPageError, MissingTotalError):
                continue
    return {day: folders[day] for day in days if day in folders}


def with_landed_runs(spark: SparkSession, source_dir: str, folders: dict[dt.date, str]) -> DataFrame:
    """The landed snapshot files, and landed run days as if they were such files."""
    runs = landed.as_landing(spark, folders)
    return read_landing(spark, source_dir).select(*runs.columns).unionByName(runs)


def failures(landing: DataFrame, totals: DataFrame, days: list[dt.date], domain: str) -> dict[dt.date, str | None]:
    """Why each of ``days`` is not good: nothing landed, its first failing check, or null ids; None if it is."""
    if not days:
        return {}
    files = snapshot_files(landing, days)
    report = Q.gate_report(files, totals, domain)
    found = dict.fromkeys(days, "not landed")
    found |= {row.snapshot_date: row.first_failure for row in report.select("snapshot_date", "first_failure").distinct().collect()}
    nameless = files.select("snapshot_date", F.get_json_object("raw", "$.id").alias(KEY)).where(F.col(KEY).isNull()).select("snapshot_date").distinct()
    return found | {row[0]: found[row[0]] or "null id" for row in nameless.collect()}


COUNTS = "run_date date, deleted bigint, updated bigint, inserted bigint"


def bronze_change_counts_history(
    spark: SparkSession, source_dir: str, run_dates=None, lake_root: str | None = None, domain: str = "equal"
) -> DataFrame:
    """Record how many breweries each run marked deleted, updated and inserted
    against the fixed baseline; return the record of all runs.

    Without ``run_dates``, every day that has no counts yet is run. Days named are
    run again, and their records alone are replaced. A run that fails to land, to
    pass the checks or to be compared has null counts and stops no other.
    """
    path = job_root(spark, "change_counts", lake_root, source=source_id(source_dir)) + "/change_counts"
    files, runs = run_days(spark, source_dir)
    if run_dates is None:
        known = {row.run_date for row in ledger.latest(spark, path, COUNTS, "run_date").where("deleted IS NOT NULL").collect()}
        asked = [day for day in (*files, *runs) if day not in known]
    else:
        asked = [as_date(day) for day in run_dates]
    if asked:
        landing = with_landed_runs(spark, source_dir, land_missing(spark, source_dir, [day for day in runs if day in asked], lake_root))
        failed = failures(landing, announced_totals(read_meta(spark, source_dir)), asked, domain)
        good = [(day, BASELINE_DAY) for day in asked if failed[day] is None]
        counts = {row.snapshot_date: tuple(row)[1:] for row in pair_counts(landing, good).collect()} if good else {}
        ledger.append(spark, path, COUNTS, *((day, *counts.get(day, (None, None, None))) for day in asked))
    return ledger.latest(spark, path, COUNTS, "run_date")


VERSIONS = "name string, folder string, days array<struct<day date, failure string>>"
BRONZE = ("last_seen", *RECORD_FIELDS)


def merge_days(records: DataFrame, latest: dt.date | None, previous: dt.date) -> DataFrame:
    """One row per id of ``records`` (at most one row per id and ``last_seen``)
    with its latest values, and its status: deleted if the ``latest`` day lacks it,
    updated if the ``previous`` day holds it with other values, else ok. One
    aggregation by id; nothing is joined day by day."""
    fields = F.struct("last_seen", *VALUE_FIELDS)
    merged = records.groupBy(KEY).agg(F.max(fields).alias("new"), F.max(F.when(F.col("last_seen") == F.lit(previous), fields)).alias("old"))
    differs = F.lit(False)
    for name in VALUE_FIELDS:
        differs = differs | D.field_differs(F.col(f"old.{name}"), F.col(f"new.{name}"))
    status = F.lit(STATUS_OK)
    if latest is not None:
        status = F.when(F.col("new.last_seen") != F.lit(latest), STATUS_DELETED).when(F.col("old").isNotNull() & differs, STATUS_UPDATED).otherwise(STATUS_OK)
    return merged.select(KEY, "new.*", status.alias("status"))


def cumulative_bronze(spark: SparkSession, source_dir: str, lake_root: str | None = None, domain: str = "equal") -> DataFrame:
    """Bring the bronze table of all good days up to date and return it.

    Every brewery of the baseline or of any good day stays in it, with the values
    of the day that held it last. Only days not merged before are checked and read;
    failed ones are among them, as their files or totals may have been mended. If a
    new day precedes a merged one, the table is built anew from all good days, so
    the result never depends on the order of the runs. The new table and the list
    of merged days replace the old ones at once.
    """
    root = job_root(spark, "cumulative_bronze", lake_root, source=source_id(source_dir))
    stored = ledger.latest(spark, f"{root}/versions", VERSIONS, "name").where("name = 'bronze'").first()
    seen = {row.day: row.failure for row in stored.days} if stored else {}
    folder = stored.folder if stored else None
    files, runs = run_days(spark, source_dir)
    fresh = [day for day in (*files, *runs) if seen.get(day, "new")]
    if fresh or folder is None:
        landing = with_landed_runs(spark, source_dir, land_missing(spark, source_dir, runs, lake_root))
        found = failures(landing, announced_totals(read_meta(spark, source_dir)), fresh, domain)
        merged = [day for day, failure in seen.items() if failure is None]
        new = [day for day in fresh if found[day] is None]
        good = sorted({*merged, *new})
        latest, previous = (good[-1] if good else None), (good[-2] if len(good) > 1 else BASELINE_DAY)
        if folder is None or new:
            extends = folder is not None and min(new) > max(merged, default=BASELINE_DAY)
            days = new if extends else [BASELINE_DAY, *good]
            keyed = D.keyed_rows(snapshot_files(landing, days), by_day=True)
            if extends:
                kept = spark.read.parquet(folder).withColumn("country", F.col("served_country")).select(*BRONZE)
            else:
                D.require_diffable(materialize(D.keyed_snapshot(landing, BASELINE_DAY)), BASELINE_DAY)
                kept = spark.createDataFrame([], keyed.withColumnRenamed("snapshot_date", "last_seen").select(*BRONZE).schema)
            records = kept.unionByName(keyed.where(F.col(KEY).isNotNull()).withColumnRenamed("snapshot_date", "last_seen").select(*BRONZE))
            folder = ledger.new_folder(f"{root}/bronze")
            bronze = merge_days(records, latest, previous)
            write_table(bronze.withColumn("served_country", F.col("country")).withColumn("country", left_trim(F.col("country"))), folder)
        if stored is None or seen | found != seen:
            ledger.append(spark, f"{root}/versions", VERSIONS, ("bronze", folder, sorted((seen | found).items())))
    return spark.read.parquet(folder).select(*RECORD_FIELDS, "status", "last_seen")
