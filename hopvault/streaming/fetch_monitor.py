"""Streaming monitor of page requests.

Page requests are read as a stream and aggregated per (run_date, feed_id,
page) with Spark's stateful streaming aggregation: attempts, the status of
the latest request, whether any request was good, and the latest request
time. In update mode each batch emits the pages it changed; they replace
their rows in the monitor table (partitioned by run day, so only the days
touched are rewritten). After every batch, pages still unrecovered once their
run has ended are written to an alert table; when the job stops they are judged
by the clock as well, so the newest run needs no later request to raise alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.lake import job_root, source_id, materialize
from hopvault.sources.api import PAGES_TABLE, is_good_page

PAGES_STREAM_SCHEMA = (
    "fetch_id bigint, run_date date, feed_id bigint, page int, requested_at timestamp, http_status int, body string"
)
MONITOR_SCHEMA = (
    "feed_id bigint, page int, attempts bigint, last_status int, recovered boolean, "
    "last_requested_at timestamp, run_date date"
)
PAGE_KEY = ("run_date", "feed_id", "page")
# A run may resume after midnight; it counts as ended once requests reach
# this long after the start of its run day.
RUN_END_AFTER = dt.timedelta(days=2)


def page_states(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per page of a run."""
    good = is_good_page(F.col("http_status"), F.col("body"))
    return stream.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("http_status", F.struct("requested_at", "fetch_id")).alias("last_status"),
        F.max(good).alias("recovered"),
        F.max("requested_at").alias("last_requested_at"),
    )


def _read_monitor(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(MONITOR_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], MONITOR_SCHEMA)


def merge_states(updated: DataFrame, root: str) -> None:
    """Replace the updated pages in the monitor table and refresh alerts."""
    spark = updated.sparkSession
    path, alerts = f"{root}/pages", f"{root}/alerts"
    updated = materialize(updated)
    days = [r[0] for r in updated.select("run_date").distinct().collect()]
    if not days:
        return
    current = _read_monitor(spark, path).where(F.col("run_date").isin(days))
    merged = materialize(
        current.join(updated.select(*PAGE_KEY), list(PAGE_KEY), "left_anti").unionByName(
            updated.select(*current.columns)
        )
    )
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    monitor = _read_monitor(spark, path)
    now = monitor.agg(F.max("last_requested_at")).first()[0]
    unrecovered_alerts(monitor, now).write.mode("overwrite").parquet(alerts)


def unrecovered_alerts(monitor: DataFrame, now: dt.datetime | Column | None) -> DataFrame:
    """Pages with no good reply whose run has ended by ``now`` (the latest
    request seen, or the clock): ``RUN_END_AFTER`` has passed since the start
    of the run day."""
    if now is None:
        return monitor.limit(0).select(*PAGE_KEY, "attempts", "last_status", "last_requested_at")
    ended = F.lit(now) >= F.to_timestamp(F.col("run_date")) + F.expr(
        f"INTERVAL {int(RUN_END_AFTER.total_seconds())} SECONDS"
    )
    return monitor.where(~F.col("recovered") & ended).select(*PAGE_KEY, "attempts", "last_status", "last_requested_at")


def stream_fetch_monitor(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, clock: Column | None = None
) -> DataFrame:
    """Track page requests as a stream; return per page of each run the
    attempts, last status, recovery and latest request time. ``clock`` is the
    time by which runs are judged to have ended, now if it is not given."""
    root = job_root(spark, "fetch_monitor", lake_root, source=source_id(source_dir))
    stream = spark.readStream.schema(PAGES_STREAM_SCHEMA).parquet(f"{source_dir.rstrip('/')}/{PAGES_TABLE}*.parquet")
    query = (
        page_states(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, _id: merge_states(batch, root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    monitor = _read_monitor(spark, f"{root}/pages")
    clock = F.current_timestamp() if clock is None else clock
    unrecovered_alerts(monitor, clock).write.mode("overwrite").parquet(f"{root}/alerts")
    return monitor.select(
        *PAGE_KEY, "attempts", "last_status", "recovered", "last_requested_at"
    )


# Reference SQL (DuckDB) for the final state of the monitor.
STREAM_FETCH_MONITOR_SQL = (
    "SELECT run_date, feed_id, page, count(*) AS attempts, arg_max(http_status, (requested_at, fetch_id)) "
    "AS last_status, bool_or(http_status = 200 AND coalesce(try(json_type(body)), 'x') = 'ARRAY') AS recovered, "
    "max(requested_at) AS last_requested_at FROM api_pages GROUP BY 1, 2, 3"
)
