"""Streaming ingest of landed records, and running counts per day and country.

Landed files are read as a file stream. Each micro-batch is handled with
``foreachBatch``: repeats within the batch are dropped, rows already stored
are dropped by an anti-join against the target partitions of their snapshot
days, and the rest are appended. The stored table itself is the
de-duplication state, so state does not live in executor memory, a replayed
batch writes nothing twice, and late rows of any day are taken whenever they
arrive. Progress lives in the stream checkpoint, so a restart resumes where
the last committed batch ended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.text import left_trim
from hopvault.lake import job_root, source_id, materialize
from hopvault.plans import sql
from hopvault.plans.scans import HISTORY_SCHEMA, SNAPSHOT_HISTORY_SQL, read_history
from hopvault.schema import RECORD_FIELDS
from hopvault.sources.landing import LANDING_TABLE, POSITION, snapshot_rows, typed_rows

LANDING_STREAM_SCHEMA = "file_name string, feed_id bigint, page int, pos int, raw string, landed_at timestamp"
ROW_KEY = ("snapshot_date", *POSITION)


def landing_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream from a folder or glob of Parquet files."""
    reader = spark.readStream.schema(LANDING_STREAM_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _stored(spark: SparkSession, path: str, schema: str, days: list) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("snapshot_date").isin(days))
    except AnalysisException:
        return spark.createDataFrame([], schema)


def new_history_rows(batch: DataFrame, history_path: str) -> DataFrame:
    """Typed parseable rows of a batch not yet in the history table."""
    spark = batch.sparkSession
    rows = typed_rows(snapshot_rows(batch)).select("snapshot_date", *POSITION, *RECORD_FIELDS)
    rows = materialize(rows)
    days = [r[0] for r in rows.select("snapshot_date").distinct().collect()]
    if not days:
        return rows
    stored = _stored(spark, history_path, HISTORY_SCHEMA, days).select(*ROW_KEY)
    return rows.join(stored, list(ROW_KEY), "left_anti")


def append_history(batch: DataFrame, history_path: str) -> None:
    new = new_history_rows(batch, history_path)
    new.write.mode("append").partitionBy("snapshot_date").parquet(history_path)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest(spark: SparkSession, stream_path: str, root: str, files_per_trigger: int | None = None) -> str:
    """Stream landed files into a history table partitioned by snapshot date."""
    history_path = f"{root}/history"
    run_to_end(
        landing_stream(spark, stream_path, files_per_trigger),
        lambda batch, _id: append_history(batch, history_path),
        f"{root}/_checkpoint",
    )
    return history_path


def stream_landing_ingest(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Ingest the landed records as a stream into the snapshot history and
    return the history table after the stream has caught up."""
    root = job_root(spark, "stream_ingest", lake_root, source=source_id(source_dir))
    path = ingest(spark, f"{source_dir.rstrip('/')}/{LANDING_TABLE}*.parquet", root)
    return read_history(spark, path)


COUNT_ROWS_SCHEMA = "feed_id bigint, page int, pos int, id string, country string, snapshot_date date"
COUNTS_SCHEMA = "country string, records bigint, breweries bigint, snapshot_date date"


def update_counts(batch: DataFrame, root: str) -> None:
    """Store the batch's new keyed rows, then recompute and replace the counts
    of the snapshot days the batch touched."""
    spark = batch.sparkSession
    rows_path, counts_path = f"{root}/rows", f"{root}/counts"
    typed = typed_rows(snapshot_rows(batch), ("id", "country"))
    keyed = materialize(
        typed.where(F.col("id").isNotNull()).select(
            *POSITION, "id", left_trim(F.col("country")).alias("country"), "snapshot_date"
        )
    )
    days = [r[0] for r in keyed.select("snapshot_date").distinct().collect()]
    if not days:
        return
    stored = _stored(spark, rows_path, COUNT_ROWS_SCHEMA, days).select(*ROW_KEY)
    keyed.join(stored, list(ROW_KEY), "left_anti").write.mode("append").partitionBy("snapshot_date").parquet(rows_path)
    day_rows = spark.read.schema(COUNT_ROWS_SCHEMA).parquet(rows_path).where(F.col("snapshot_date").isin(days))
    counts = day_rows.groupBy("snapshot_date", "country").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("breweries")
    )
    (
        counts.select("country", "records", "breweries", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(counts_path)
    )


def stream_snapshot_counts(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Running record and brewery counts per snapshot day and trimmed country,
    updated after every batch of landed records."""
    root = job_root(spark, "stream_counts", lake_root, source=source_id(source_dir))
    run_to_end(
        landing_stream(spark, f"{source_dir.rstrip('/')}/{LANDING_TABLE}*.parquet"),
        lambda batch, _id: update_counts(batch, root),
        f"{root}/_checkpoint",
    )
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/counts").select(
        "snapshot_date", "country", "records", "breweries"
    )


# Reference SQL (DuckDB): the streamed results equal these batch statements.
STREAM_LANDING_INGEST_SQL = SNAPSHOT_HISTORY_SQL
STREAM_SNAPSHOT_COUNTS_SQL = (
    "WITH " + sql.all_snapshots_cte("t") + f" SELECT snapshot_date, {sql.left_trim('country')} AS country, "
    "count(*) AS records, count(DISTINCT id) AS breweries FROM t WHERE id IS NOT NULL GROUP BY 1, 2"
)
