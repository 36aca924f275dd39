"""Landing from streams of replies: complete days only, in any batches, across restarts.

All replies here are made up for the tests.
"""

import datetime as dt
import json

from hopvault.plans import fetch
from hopvault.streaming.source_landing import stream_source_landing

from helpers import META_SCHEMA, PAGES_SCHEMA

DAY, NEXT = dt.date(2026, 3, 11), dt.date(2026, 3, 12)
START = dt.datetime(2026, 3, 11, 23, 0)


def add(spark, folder, name, schema, *rows):
    spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def page(number, day, page, body, status=200):
    return number, day, 1, page, START + dt.timedelta(seconds=number), status, body if isinstance(body, str) else json.dumps(body)


def total(day, number, second=0):
    return day, 1, START + dt.timedelta(seconds=second), 200, json.dumps({"total": number})


def test_days_appear_when_complete_and_follow_later_replies(spark, tmp_path):
    folder, lake = str(tmp_path / "in"), str(tmp_path / "lake")

    def landed():
        return sorted((r.run_date, r.page, r.pos, r.raw) for r in stream_source_landing(spark, folder, lake, files_per_batch=1).collect())

    add(spark, folder, "api_pages-1", PAGES_SCHEMA, page(1, DAY, 1, [1, 2]), page(2, DAY, 2, "<html>", 503), page(3, NEXT, 1, [9]), page(4, DAY, 3, [0]))
    add(spark, folder, "api_meta-1", META_SCHEMA, total(DAY, 60))
    assert landed() == []
    add(spark, folder, "api_pages-2", PAGES_SCHEMA, page(5, DAY, 2, [3]))
    whole = [(DAY, 1, 0, "1"), (DAY, 1, 1, "2"), (DAY, 2, 0, "3")]
    assert landed() == landed() == whole
    add(spark, folder, "api_pages-3", PAGES_SCHEMA, page(6, DAY, 1, [7]), page(7, DAY, 1, "[8", 200))
    add(spark, folder, "api_meta-2", META_SCHEMA, total(NEXT, 1))
    assert landed() == [(DAY, 1, 0, "7"), (DAY, 2, 0, "3"), (NEXT, 1, 0, "9")]
    add(spark, folder, "api_meta-3", META_SCHEMA, total(DAY, 151, 9))
    assert landed() == [(NEXT, 1, 0, "9")]


def test_all_recorded_days_equal_their_landings(spark, sf001, tmp_path):
    def keyed(rows):
        return sorted((r.run_date, r.feed_id, r.page, r.pos, json.dumps(json.loads(r.raw), sort_keys=True)) for r in rows)

    expected = [r for day in (DAY, NEXT) for r in fetch.api_to_landing(spark, sf001, day, str(tmp_path / "batch")).collect()]
    assert keyed(stream_source_landing(spark, sf001, str(tmp_path / "stream")).collect()) == keyed(expected)
