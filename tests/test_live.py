"""Landing from the source: retries, all-or-nothing days, and an exchangeable source.

All replies here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from hopvault.plans import fetch, live
from hopvault.sources import landed
from hopvault.sources.paged import PageFetchError

from helpers import record, write_tables

DAY = dt.date(2026, 3, 11)
START = dt.datetime(2026, 3, 11, 23, 0)


def recorded(spark, folder, bad_replies, total=120):
    """Tables with one feed of ``total`` records whose page 2 first fails ``bad_replies`` times."""
    meta = [(DAY, 4, START, 503, "<html>"), (DAY, 4, START + dt.timedelta(seconds=5), 200, json.dumps({"total": str(total)}))]
    pages, number = [], 0
    for page in range(1, -(-total // 50) + 2):
        records = json.dumps([record(f"r{i}") for i in range(50 * page - 50, min(50 * page, total))])
        for reply in [(429, ""), (200, records[:-9]), (503, "x")][: bad_replies if page == 2 else 0] + [(200, records)]:
            pages.append((number, DAY, 4, page, START + dt.timedelta(seconds=number), *reply))
            number += 1
    return write_tables(spark, str(folder), meta=meta, pages=pages)


def test_failed_pages_are_retried(spark, tmp_path):
    folder = recorded(spark, tmp_path / "source", bad_replies=2)
    rows = live.land_from_live_source(spark, folder, DAY, str(tmp_path / "lake"), wait=0).collect()
    assert sorted((r.page, r.pos, json.loads(r.raw)["id"], r.attempt) for r in rows) == [(i // 50 + 1, i % 50, f"r{i}", 3 if i // 50 == 1 else 1) for i in range(120)]


def test_nothing_is_landed_when_a_page_never_comes(spark, tmp_path):
    good, bad, lake = recorded(spark, tmp_path / "good", 0), recorded(spark, tmp_path / "bad", 3), str(tmp_path / "lake")
    with pytest.raises(PageFetchError, match=r"2026-03-11.* 3 attempts for feed 4 page 2 \(status 503\)"):
        live.land_from_live_source(spark, bad, DAY, lake, wait=0)
    assert landed.published_days(spark, lake) == {}
    live.land_from_live_source(spark, good, DAY, lake, wait=0)
    before = landed.published_days(spark, lake)
    with pytest.raises(PageFetchError):
        live.land_from_live_source(spark, bad, DAY, lake, wait=0)
    assert landed.published_days(spark, lake) == before and landed.read_day(spark, before[DAY], DAY).count() == 120


def test_a_rerun_replaces_that_day_only(spark, tmp_path):
    folder, lake = recorded(spark, tmp_path / "source", 0), str(tmp_path / "lake")
    live.land_from_live_source(spark, folder, DAY, lake)
    landed.publish_day(spark, lake, dt.date(2026, 3, 10), "other")
    before = landed.published_days(spark, lake)
    live.land_from_live_source(spark, folder, DAY, lake)
    after = landed.published_days(spark, lake)
    assert after.pop(DAY) != before.pop(DAY) and after == before


def test_any_source_can_be_asked(spark, tmp_path, monkeypatch):
    class Sums(live.WebSource):
        @property
        def ask(self):
            return lambda request, attempt: (200, '{"total": 60}' if request["page"] is None else json.dumps([request["url"], request["page"]]))

    source = Sums(spark, {1: "a", 2: "b/"}, tasks=3)
    rows = live.land_from_live_source(spark, "unused", DAY, str(tmp_path), source=source).collect()
    assert sorted((r.feed_id, r.page, r.pos, r.raw) for r in rows) == [(f, p, i, raw) for f, url in ((1, '"a"'), (2, '"b"')) for p in (1, 2) for i, raw in enumerate((url, str(p)))]


def test_lands_what_the_recorded_replies_hold(spark, sf001, tmp_path):
    def keyed(rows):
        return sorted((r.run_date, r.feed_id, r.page, r.pos, json.dumps(json.loads(r.raw), sort_keys=True)) for r in rows)

    live_rows = live.land_from_live_source(spark, sf001, lake_root=str(tmp_path / "a"), wait=0).collect()
    assert keyed(live_rows) == keyed(fetch.api_to_landing(spark, sf001, lake_root=str(tmp_path / "b")).collect())
    assert {r.attempt for r in live_rows} <= {1, 2, 3}
