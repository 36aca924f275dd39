"""Streaming jobs over files that arrive in several batches, with restarts."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from hopvault.streaming import fetch_monitor

from helpers import LANDING_SCHEMA, write_tables

FILE = "20260301_data.json"


def drop_file(spark, folder, name, rows, schema=LANDING_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_fetch_monitor_tracks_retries_and_alerts(spark, tmp_path):
    day = dt.date(2026, 3, 11)
    t0 = dt.datetime(2026, 3, 11, 23, 0)
    pages = [
        (1, day, 1, 1, t0, 503, "<html>busy</html>"),
        (2, day, 1, 1, t0 + dt.timedelta(seconds=5), 200, "[]"),
        (3, day, 1, 2, t0 + dt.timedelta(seconds=6), 200, '[{"id": "x"'),
        (4, day, 1, 3, t0 + dt.timedelta(days=2), 200, "[]"),
    ]
    folder = write_tables(spark, str(tmp_path / "src"), pages=pages)
    root = str(tmp_path / "lake")
    got = {r.page: r for r in fetch_monitor.stream_fetch_monitor(spark, folder, lake_root=root).collect()}
    assert (got[1].attempts, got[1].last_status, got[1].recovered) == (2, 200, True)
    assert got[2].recovered is False
    alerts = spark.read.parquet(f"{root}/alerts").collect()
    assert [(a.feed_id, a.page) for a in alerts] == [(1, 2)]


def test_the_newest_run_raises_alerts_once_its_time_is_over(spark, tmp_path):
    day = dt.date(2026, 3, 11)
    pages = [(1, day, 1, 1, dt.datetime(2026, 3, 11, 23, 0), 503, ""), (2, day, 1, 2, dt.datetime(2026, 3, 11, 23, 1), 200, "[]")]
    folder, root = write_tables(spark, str(tmp_path / "src"), pages=pages), str(tmp_path / "lake")
    for clock, expected in (("2026-03-12 12:00:00", []), ("2026-03-13 00:00:00", [(1, 1)])):
        fetch_monitor.stream_fetch_monitor(spark, folder, root, F.lit(clock).cast("timestamp"))
        assert [(a.feed_id, a.page) for a in spark.read.parquet(f"{root}/alerts").collect()] == expected
