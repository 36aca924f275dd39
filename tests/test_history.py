"""History jobs: invariants on the shared tables and the incremental merge."""

import os

from pyspark.sql import functions as F

from hopvault.operators import history as H
from hopvault.plans import history
from hopvault.sources.landing import daily_view, read_landing

from helpers import landing_rows, record, write_tables
from oracle import normalized, spark_rows


def test_incremental_merge_equals_batch_versions(spark, sf001):
    views = daily_view(read_landing(spark, sf001), include_baseline=False)
    batch = H.versions(H.with_neighbours(views))
    days = [r[0] for r in views.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    first = views.where(F.col("snapshot_date") == days[0]).drop("snapshot_date", "feed_id", "page", "pos")
    merged = H.merge_day(batch.limit(0), first, days[0])
    for d in days[1:]:
        day_view = views.where(F.col("snapshot_date") == d).drop("snapshot_date", "feed_id", "page", "pos")
        merged = H.merge_day(merged, day_view, d).checkpoint()
    cols = batch.columns
    assert normalized(spark_rows(batch)) == normalized(spark_rows(merged.select(*cols)))


def test_change_log_accounts_for_every_day(spark, sf001):
    log = history.change_log_history(spark, sf001)
    lifetimes = history.record_lifetimes(spark, sf001)
    inserted = log.where(F.col("change_type") == "inserted").count()
    deleted = log.where(F.col("change_type") == "deleted").count()
    views = daily_view(read_landing(spark, sf001), include_baseline=False)
    by_day = {r[0]: r[1] for r in views.groupBy("snapshot_date").count().collect()}
    days = sorted(by_day)
    assert by_day[days[-1]] - by_day[days[0]] == inserted - deleted
    assert lifetimes.agg(F.sum("days_present")).first()[0] == sum(by_day.values())


def test_column_change_frequency_lists_all_fields(spark, sf001):
    rows = history.column_change_frequency(spark, sf001).collect()
    assert len(rows) == 15 and all(r.ids <= r.changes for r in rows)


def test_data_dir_is_from_environment(sf001):
    assert sf001.startswith(os.environ["TEST_DATA_DIR"])


def test_merging_a_new_day_into_the_stored_history(spark, sf001, tmp_path):
    import datetime as dt
    import os

    land = spark.read.parquet(os.path.join(sf001, "landing_records.parquet"))
    early = str(tmp_path / "early")
    land.where(F.col("file_name") < "20260310_data.json").write.parquet(os.path.join(early, "landing_records.parquet"))
    root = str(tmp_path / "lake")
    history.brewery_history_scd2(spark, early, lake_root=root)
    merged = history.merge_history_day(spark, sf001, dt.date(2026, 3, 10), lake_root=root)
    full = history.brewery_history_scd2(spark, sf001, lake_root=str(tmp_path / "full"))
    assert normalized(spark_rows(merged.select(*full.columns))) == normalized(spark_rows(full))


def test_data_dir_for_merge_is_from_environment(sf001):
    assert sf001.endswith("sf0.001")


def test_a_landed_day_without_valid_records_deletes_and_reinserts(spark, tmp_path):
    # made-up landing: the middle day holds only text that is no record
    rows = [row for day, records in ((1, [record("a")]), (2, ["{}{}"]), (3, [record("a")])) for row in landing_rows(f"2026030{day}_data.json", records)]
    folder = write_tables(spark, str(tmp_path), rows)
    log = history.change_log_history(spark, folder).orderBy("snapshot_date").collect()
    assert [(r.snapshot_date.day, r.change_type) for r in log if r.id == "a" and r.snapshot_date.day > 1] == [(2, "deleted"), (3, "inserted")]


def test_history_reads_new_days_only_and_starts_anew_after_late_landings(spark, tmp_path, monkeypatch):
    def tables(name, days, late=()):
        # made-up landing: "a" changes every day, "b" stays, "c" misses the third day
        rows = [
            row for day in days
            for row in landing_rows(f"2026030{day}_data.json", [record("a", phone=str(day)), record("b"), *([record("c")] if day != 3 or "c" in late else [])])
        ]
        return write_tables(spark, str(tmp_path / name), rows)

    read, view = [], history.daily_view
    monkeypatch.setattr(history, "daily_view", lambda landing, days=None, **more: (read.append([day.day for day in days]), view(landing, days, **more))[1])
    lake = str(tmp_path / "lake")
    runs = [((1, 2), (), [[1, 2]]), ((1, 2), (), []), ((1, 2, 3, 4), (), [[3, 4]]), ((1, 2, 3, 4), "c", [[1, 2, 3, 4]]), ((1, 2, 3, 4, 5), "c", [[5]])]
    for number, (days, late, expected) in enumerate(runs):
        folder = tables(f"t{number}", days, late)
        read.clear()
        got = history.brewery_history_scd2(spark, folder, lake)
        assert read == expected
        spans = {(r.id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got.collect()}
        ends = {day: day + 1 if day < days[-1] else None for day in days}
        c = {("c", 1, 3), ("c", 4, None)} if 3 in days and not late else {("c", 1, None)}
        assert got.count() == len(spans) and spans == {("a", day, end) for day, end in ends.items()} | {("b", 1, None)} | c
