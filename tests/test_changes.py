"""Snapshot diff, bronze merge, star split and gold counts on a hand-computed pair."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hopvault.operators.diff import SnapshotError
from hopvault.operators.star import UnknownLabelError
from hopvault.plans import changes, layers

from helpers import landing_rows, record, write_tables

CUR = dt.date(2026, 3, 1)
BASE_FILE = "19000101_data.json"
CUR_FILE = "20260301_data.json"


def rec(id_, type_, country, phone):
    return record(id_, name=id_, brewery_type=type_, country=country, phone=phone)


@pytest.fixture(scope="module")
def pair_dir(spark, tmp_path_factory):
    baseline = [
        rec("a1", "micro", "US", "111"),
        rec("a2", "brewpub", "US", "222"),
        rec("a3", "micro", "IE", None),
        rec("a4", "large", " US", "444"),
        rec("a5", "nano", "IE", None),
        rec("a6", "planning", "US", "666"),
        rec("a8", "nano", " IE", "888"),
    ]
    current = [
        rec("a1", "micro", "US", "111"),
        rec("a3", "micro", "IE", "333"),
        rec("a4", "large", " US", "444"),
        rec("a5", "nano", "IE", None),
        rec("a6", "micro", "US", None),
        rec("a7", "brewpub", "IE", "777"),
        rec("a8", "nano", "IE", "888"),
    ]
    rows = landing_rows(BASE_FILE, baseline) + landing_rows(CUR_FILE, current)
    rows += rows[:2]  # writer retries: exact copies of landed rows
    return write_tables(spark, str(tmp_path_factory.mktemp("pair")), landing=rows)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_change_types(spark, pair_dir):
    got = as_dict(changes.snapshot_diff(spark, pair_dir, CUR), "id", "change_type")
    assert got == {
        "a1": "unchanged",
        "a2": "deleted",
        "a3": "updated",
        "a4": "unchanged",
        "a5": "unchanged",
        "a6": "updated",
        "a7": "inserted",
        "a8": "updated",
    }


def test_change_summary(spark, pair_dir):
    row = changes.change_summary(spark, pair_dir, CUR).first()
    assert (row.deleted, row.updated, row.inserted) == (1, 3, 1)


def test_bronze_status_and_trim(spark, pair_dir, tmp_path):
    bronze = layers.landing_to_bronze(spark, pair_dir, CUR, lake_root=str(tmp_path))
    status = as_dict(bronze, "id", "status")
    assert status == {
        "a1": "ok",
        "a2": "deleted",
        "a3": "updated",
        "a4": "ok",
        "a5": "ok",
        "a6": "updated",
        "a7": "ok",
        "a8": "updated",
    }
    country = as_dict(bronze, "id", "country")
    assert country["a4"] == "US" and country["a8"] == "IE"
    assert as_dict(bronze, "id", "phone")["a6"] is None


def test_gold_counts(spark, pair_dir, tmp_path):
    gold = layers.silver_to_gold(spark, pair_dir, CUR, lake_root=str(tmp_path))
    got = {(r.country, r.brewery_type): r.num_of_breweries for r in gold.collect()}
    assert got == {
        ("IE", "brewpub"): 1,
        ("IE", "micro"): 1,
        ("IE", "nano"): 2,
        ("US", "brewpub"): 1,
        ("US", "large"): 1,
        ("US", "micro"): 2,
    }
    active = layers.gold_counts_active(spark, pair_dir, CUR, lake_root=str(tmp_path))
    got_active = {(r.country, r.brewery_type): r.num_of_breweries for r in active.collect()}
    assert ("US", "brewpub") not in got_active
    assert sum(got_active.values()) == 7


def test_star_rejoin_equals_bronze(spark, pair_dir, tmp_path):
    bronze = layers.landing_to_bronze(spark, pair_dir, CUR, lake_root=str(tmp_path / "b"))
    rejoined = layers.star_rejoin(spark, pair_dir, CUR, lake_root=str(tmp_path / "s"))
    assert sorted(map(tuple, bronze.collect())) == sorted(map(tuple, rejoined.select(*bronze.columns).collect()))


def test_fact_partitions_and_codes(spark, pair_dir, tmp_path):
    fact = layers.bronze_to_silver(spark, pair_dir, CUR, lake_root=str(tmp_path))
    codes = as_dict(fact, "id", "brewery_type")
    assert codes["a1"] == 3 and codes["a2"] == 6 and codes["a4"] == 7
    assert fact.count() == 8
    rerun = layers.bronze_to_silver(spark, pair_dir, CUR, lake_root=str(tmp_path))
    assert rerun.count() == 8
    pruned = rerun.where(F.col("country") == "IE")
    assert "PartitionFilters: [isnotnull(country" in pruned._jdf.queryExecution().executedPlan().toString()


def test_diff_with_itself_is_unchanged(spark, pair_dir):
    got = changes.snapshot_diff(spark, pair_dir, CUR, CUR)
    assert {r.change_type for r in got.collect()} == {"unchanged"}


def test_missing_baseline_makes_everything_inserted(spark, pair_dir):
    got = changes.snapshot_diff(spark, pair_dir, CUR, dt.date(1999, 1, 1))
    assert {r.change_type for r in got.collect()} == {"inserted"}


def test_upsert_keeps_nulls_and_baseline_only_rows(spark, pair_dir, tmp_path):
    merged = changes.upsert_snapshot(spark, pair_dir, CUR, lake_root=str(tmp_path))
    phones = as_dict(merged, "id", "phone")
    assert phones["a6"] is None and phones["a2"] == "222" and len(phones) == 8


def test_field_changes(spark, pair_dir):
    got = {(r.id, r.field): (r.old_value, r.new_value) for r in changes.field_changes(spark, pair_dir, CUR).collect()}
    assert got == {
        ("a3", "phone"): (None, "333"),
        ("a6", "brewery_type"): ("planning", "micro"),
        ("a6", "phone"): ("666", None),
        ("a8", "country"): (" IE", "IE"),
    }


def test_repeated_id_stops_the_diff(spark, tmp_path):
    rows = landing_rows(CUR_FILE, [record("x1"), record("x1", name="other")]) + landing_rows(BASE_FILE, [record("x1")])
    folder = write_tables(spark, str(tmp_path / "dup"), landing=rows)
    with pytest.raises(SnapshotError, match="1 repeated ids"):
        changes.snapshot_diff(spark, folder, CUR)


def test_unparseable_row_stops_the_diff(spark, tmp_path):
    # made up for the test: a record cut off mid-text
    rows = landing_rows(CUR_FILE, [record("x1"), '{"id": "x2", "name": "cut'])
    folder = write_tables(spark, str(tmp_path / "bad"), landing=rows)
    with pytest.raises(SnapshotError, match="1 unparseable"):
        changes.change_summary(spark, folder, CUR)


def test_unknown_label_stops_silver(spark, tmp_path):
    rows = landing_rows(CUR_FILE, [record("x1", brewery_type="cidery"), record("x2", brewery_type=None)])
    folder = write_tables(spark, str(tmp_path / "label"), landing=rows)
    with pytest.raises(UnknownLabelError, match="cidery"):
        layers.bronze_to_silver(spark, folder, CUR, lake_root=str(tmp_path / "lake"))
    assert not list((tmp_path / "lake").rglob("*.parquet"))


def test_a_day_that_was_never_landed_deletes_nothing(spark, pair_dir, tmp_path):
    bronze = layers.landing_to_bronze(spark, pair_dir, CUR, lake_root=str(tmp_path)).collect()
    before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SnapshotError, match="1999-01-01: no file was landed"):
        layers.landing_to_bronze(spark, pair_dir, dt.date(1999, 1, 1), lake_root=str(tmp_path))
    assert bronze and sorted(tmp_path.rglob("*")) == before
