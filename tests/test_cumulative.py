"""The bronze table over all good days and the record of change counts, against
plain dictionaries merged day by day."""

import datetime as dt

import pytest

from hopvault.operators.diff import SnapshotError
from hopvault.plans import changes, cumulative
from hopvault.schema import BASELINE_DAY, LEFT_TRIM_CHARS, RECORD_FIELDS
from hopvault.sources.landing import read_landing, snapshot_rows, typed_rows

from helpers import landing_rows, meta_reply, record, write_tables

RUN = dt.date(2026, 3, 11)


def good_day_records(spark, folder, lake):
    """{day: {id: values}} of the baseline and every good day."""
    files, runs = cumulative.run_days(spark, folder)
    landing = cumulative.with_landed_runs(spark, folder, cumulative.land_missing(spark, folder, runs, lake))
    totals = cumulative.announced_totals(cumulative.read_meta(spark, folder))
    bad = {day for day, failure in cumulative.failures(landing, totals, [*files, *runs], "subset").items() if failure}
    days = {}
    for row in typed_rows(snapshot_rows(landing)).collect():
        if row.snapshot_date not in bad:
            days.setdefault(row.snapshot_date, {})[row.id] = tuple(row[name] for name in RECORD_FIELDS)
    return days


def plain_bronze(days):
    order = sorted(days)
    held, last = {}, {}
    for day in order:
        held |= days[day]
        last |= dict.fromkeys(days[day], day)
    rows = []
    for key, values in held.items():
        before = days[order[-2]].get(key) if len(order) > 1 else None
        status = "ok" if len(order) == 1 else "deleted" if last[key] != order[-1] else "updated" if before not in (None, values) else "ok"
        country = RECORD_FIELDS.index("country")
        trimmed = values[country] and values[country].lstrip(LEFT_TRIM_CHARS)
        rows.append((*values[:country], trimmed, *values[country + 1 :], status, last[key]))
    return sorted(rows)


def test_bronze_of_all_days_equals_a_merge_day_by_day(spark, sf001, tmp_path):
    expected = plain_bronze(good_day_records(spark, sf001, str(tmp_path / "check")))
    assert {row[-2] for row in expected} >= {"ok", "deleted"}
    land, early = read_landing(spark, sf001), str(tmp_path / "early")
    land.where("file_name < '20260304' OR file_name > '20260308'").write.parquet(f"{early}/landing_records.parquet")
    spark.read.parquet(f"{sf001}/api_meta.parquet").where("run_date < '2026-03-04'").write.parquet(f"{early}/api_meta.parquet")
    spark.read.parquet(f"{sf001}/api_pages.parquet").limit(0).write.parquet(f"{early}/api_pages.parquet")
    lake = str(tmp_path / "lake")
    cumulative.cumulative_bronze(spark, early, lake, "subset")
    for _ in range(2):
        got = cumulative.cumulative_bronze(spark, sf001, lake, "subset")
        assert sorted(map(tuple, got.collect())) == expected
    assert sorted(map(tuple, cumulative.cumulative_bronze(spark, sf001, str(tmp_path / "new"), "subset").collect())) == expected


def test_only_new_days_are_read_again(spark, tmp_path, monkeypatch):
    def tables(name, last):
        days = [BASELINE_DAY, *(dt.date(2026, 3, day) for day in range(1, last + 1))]
        rows = [row for i, day in enumerate(days) for row in landing_rows(f"{day:%Y%m%d}_data.json", [record("a", phone=str(i)), record(f"b{i}")])]
        return write_tables(spark, str(tmp_path / name), landing=rows, meta=[meta_reply(day, 2) for day in days[1:]])

    lake, read = str(tmp_path / "lake"), []
    cumulative.cumulative_bronze(spark, tables("two", 2), lake, "subset")
    files = cumulative.snapshot_files
    monkeypatch.setattr(cumulative, "snapshot_files", lambda landing, days: (read.append(list(days)), files(landing, days))[1])
    got = cumulative.cumulative_bronze(spark, tables("four", 4), lake, "subset")
    new = [dt.date(2026, 3, 3), dt.date(2026, 3, 4)]
    assert read == [new, new]
    assert {(r.id, r.phone if r.id == "a" else None, r.status, r.last_seen.day) for r in got.collect()} == {
        ("a", "4", "updated", 4), ("b0", None, "deleted", 1), ("b1", None, "deleted", 1), ("b2", None, "deleted", 2), ("b3", None, "deleted", 3), ("b4", None, "ok", 4),
    }


def test_a_broken_baseline_stops_the_job(spark, tmp_path):
    rows = landing_rows("19000101_data.json", [record("a"), record("a")])
    with pytest.raises(SnapshotError, match="1 repeated ids"):
        cumulative.cumulative_bronze(spark, write_tables(spark, str(tmp_path / "t"), landing=rows), str(tmp_path / "lake"))


def test_every_run_has_a_record_and_a_rerun_replaces_its_own(spark, sf001, tmp_path):
    lake = str(tmp_path)
    counts = {r.run_date: tuple(r)[1:] for r in cumulative.bronze_change_counts_history(spark, sf001, lake_root=lake, domain="subset").collect()}
    assert sorted(counts) == [dt.date(2026, 3, day) for day in range(1, 13)]
    assert counts[dt.date(2026, 3, 5)] == counts[dt.date(2026, 3, 12)] == (None, None, None)
    for day in (dt.date(2026, 3, 1), dt.date(2026, 3, 10)):
        assert counts[day] == tuple(changes.change_summary(spark, sf001, day).first())
    assert None not in counts[RUN]
    cumulative.ledger.append(spark, f"{lake}/change_counts", cumulative.COUNTS, (RUN, 0, 0, 0), (dt.date(2026, 3, 1), 7, 7, 7))
    again = cumulative.bronze_change_counts_history(spark, sf001, [RUN], lake, "subset")
    assert {r.run_date: tuple(r)[1:] for r in again.collect()} == counts | {dt.date(2026, 3, 1): (7, 7, 7)}
