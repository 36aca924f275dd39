"""Published versions: all or nothing, replaced one by one, and carried on by new days."""

import datetime as dt

import pytest

from hopvault.plans import explore, layers, versions
from hopvault.schema import BREWERY_TYPES

from helpers import landing_rows, record, write_tables

DAYS = [dt.date(1900, 1, 1), *(dt.date(2026, 3, day) for day in (1, 2, 3, 4))]


def tables(spark, folder, days):
    """One moving brewery, one new one per day, and an unknown label on the second day."""
    rows = []
    for i, day in enumerate(days):
        recs = [record("a", brewery_type=BREWERY_TYPES[i % 2], country=" \tLand"), record(f"n{day.day}", country=None)]
        recs += [record("odd", brewery_type="cidery")] if day == DAYS[2] else []
        rows += landing_rows(f"{day:%Y%m%d}_data.json", recs)
    return write_tables(spark, str(folder), landing=rows)


def test_each_good_day_has_one_version(spark, tmp_path, monkeypatch):
    folder, lake = tables(spark, tmp_path / "t", DAYS), str(tmp_path / "lake")
    listed = versions.star_versions(spark, folder, lake_root=lake).collect()
    size = {"breweries_fact": 3, "type_dim": 13, "address_dim": 3, "additional_dim": 3}
    expected = {(day, name, size[name] - (day == DAYS[1] and name != "type_dim"), day == DAYS[4]) for day in (DAYS[1], DAYS[3], DAYS[4]) for name in size}
    assert {tuple(r) for r in listed} == expected and len(listed) == 12

    def files():
        return {day: versions.read_star(spark, folder, day, lake)["address_dim"].inputFiles() for day in (DAYS[1], DAYS[3], DAYS[4])}

    before, silver = files(), layers.write_table
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):

        def stop(df, path, *args, **kwargs):
            if path.endswith("address_dim"):
                raise InterruptedError(path)
            silver(df, path, *args, **kwargs)

        patch.setattr(layers, "write_table", stop)
        versions.star_versions(spark, folder, [DAYS[4]], lake)
    assert files() == before and versions.read_star(spark, folder, lake_root=lake)["breweries_fact"].count() == 3
    again = versions.star_versions(spark, folder, [DAYS[3]], lake)
    after = files()
    assert {tuple(r) for r in again.collect()} == expected
    assert after.pop(DAYS[3]) != before.pop(DAYS[3]) and after == before


def test_gold_carried_on_equals_gold_made_at_once(spark, tmp_path):
    lake = str(tmp_path / "lake")
    for i, days in enumerate(([DAYS[0], DAYS[1], DAYS[3]], [DAYS[0], DAYS[1], DAYS[3], DAYS[4]], DAYS, DAYS)):
        folder = tables(spark, tmp_path / f"t{i}", days)
        got = versions.gold_from_changes(spark, folder, lake).collect()
        assert set(got) == set(versions.gold_from_changes(spark, folder, str(tmp_path / f"new{i}")).collect()) and len(got) == len(set(got))
    last = versions.ledger.latest(spark, f"{lake}/versions", versions.GOLD, "name").first().folder
    assert {tuple(r) for r in spark.read.parquet(f"{last}/gold").collect()} == {("Land", "beergarden", 1), (None, "micro", 4), ("Land", "cidery", 1)}


def test_a_page_is_read_from_its_part_only(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(explore, "PART_PAGES", 20)
    rows = explore.stored_browse_order(spark, sf01, "latitude", str(tmp_path)).orderBy("view_page", "view_row").collect()
    assert [(r.view_page, r.view_row) for r in rows] == [(i // 50 + 1, i % 50 + 1) for i in range(len(rows))]
    for page in (1, 20, 21, rows[-1].view_page):
        found = explore.open_page(spark, sf01, page, "latitude", str(tmp_path))
        assert found.collect() == [r for r in rows if r.view_page == page]
        assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().executedPlan().toString()
    assert explore.open_page(spark, sf01, 10**6, "latitude", str(tmp_path)).count() == 0
    with pytest.raises(LookupError):
        explore.open_page(spark, sf01, 1, "city", str(tmp_path))
