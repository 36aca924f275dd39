"""Landing the paged source continuously, one complete run day at a time.

Replies arrive as two streams, of pages and of announced totals. Each batch is
kept under its own number, so a batch that is repeated after a stop replaces
itself. After a batch, the run days it touched are looked at again: a day whose
announced pages are all there is published as a snapshot, or published anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.lake import job_root, source_id, table_exists
from hopvault.plans.fetch import MissingPageError, MissingTotalError, landed_records
from hopvault.sources import landed
from hopvault.sources.api import META_TABLE, PAGES_TABLE, announced_totals, is_good_page
from hopvault.streaming.fetch_monitor import PAGES_STREAM_SCHEMA

META_STREAM_SCHEMA = "run_date date, feed_id bigint, requested_at timestamp, http_status int, body string"
SCHEMAS = {PAGES_TABLE: PAGES_STREAM_SCHEMA, META_TABLE: META_STREAM_SCHEMA}


def kept_replies(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All replies of one stream kept so far."""
    return spark.read.schema(f"{SCHEMAS[table]}, batch long").option("basePath", f"{root}/{table}").parquet(f"{root}/{table}")


def keep_batch(batch: DataFrame, number: int, root: str, table: str) -> None:
    """Keep a batch of replies, then publish or withdraw the days it touched.
    Of page replies only good ones matter, so no others are kept."""
    spark = batch.sparkSession
    rows = batch.where(is_good_page(F.col("http_status"), F.col("body"))) if table == PAGES_TABLE else batch
    path = f"{root}/{table}/batch={number}"
    rows.write.mode("overwrite").parquet(path)
    days = [row[0] for row in spark.read.schema(SCHEMAS[table]).parquet(path).select("run_date").distinct().collect()]
    refresh_days(spark, root, days)


def refresh_days(spark: SparkSession, root: str, days: list) -> None:
    """Publish those of ``days`` that are complete; withdraw published ones that no longer are."""
    if not days or not all(table_exists(spark, f"{root}/{table}") for table in SCHEMAS):
        return
    pages, meta = (kept_replies(spark, root, table) for table in (PAGES_TABLE, META_TABLE))
    known = {row[0] for row in meta.select("run_date").distinct().collect()}
    published = landed.published_days(spark, root)
    for day in days:
        try:
            records = landed_records(pages, meta, day) if day in known else None
        except (MissingPageError, MissingTotalError):
            records = None
        if records is None:
            if day in published:
                landed.publish_day(spark, root, day, None)
            continue
        folder = landed.new_day_folder(f"{root}/days_landed", day)
        records.drop("run_date").write.json(f"{folder}/records")
        announced_totals(meta.where(F.col("run_date") == F.lit(day))).select("feed_id", "announced").write.parquet(f"{folder}/announced")
        landed.publish_day(spark, root, day, folder)


def follow(spark: SparkSession, source: str, root: str, table: str, files_per_batch: int | None) -> None:
    """Take in whatever a stream holds beyond the last stop."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda batch, number: keep_batch(batch, number, root, table))
        .option("checkpointLocation", f"{root}/_progress/{table}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_source_landing(spark: SparkSession, source_dir: str, lake_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Follow the replies of the paged source and return the records of all run days that are complete."""
    root = job_root(spark, "stream_source_landing", lake_root, source=source_id(source_dir))
    for table in (PAGES_TABLE, META_TABLE):
        follow(spark, f"{source_dir.rstrip('/')}/{table}*.parquet", root, table, files_per_batch)
    rows = spark.createDataFrame([], f"run_date date, {landed.LANDED_SCHEMA}")
    for day, folder in sorted(landed.published_days(spark, root).items()):
        rows = rows.unionByName(landed.read_day(spark, folder, day))
    return rows.drop("attempt")
