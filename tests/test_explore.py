"""Filters, sorting, paging, histograms and text normal forms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hopvault.functions.text import left_trim, phone_digits, postal_pattern, website_host
from hopvault.plans import explore

from helpers import landing_rows, record, write_tables

DAY = dt.date(2026, 3, 1)
FILE = "20260301_data.json"


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    recs = [
        record("r1", name="b", longitude=0.0),
        record("r2", name=None, longitude=5.0),
        record("r3", name="a", longitude=10.0),
        record("r4", name="b", longitude=None),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("small")), landing=landing_rows(FILE, recs))


def test_histogram_bins(spark, small):
    rows = {r.bin: r for r in explore.numeric_histogram(spark, small, DAY, "longitude").collect()}
    assert len(rows) == 100
    assert [b for b, r in rows.items() if r.n] == [0, 50, 99]
    assert rows[0].lo == 0.0 and rows[99].hi == pytest.approx(10.0)


def test_histogram_constant_column(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path / "c"), landing=landing_rows(FILE, [record(f"c{i}", longitude=1.0) for i in range(3)])
    )
    rows = {r.bin: r for r in explore.numeric_histogram(spark, folder, DAY, "longitude").collect()}
    assert rows[0].lo == 0.5 and rows[99].hi == pytest.approx(1.5) and rows[50].n == 3


def test_sort_nulls_last_both_ways(spark, small):
    up = [r.id for r in explore.sorted_rows(spark, small, DAY, column="name").orderBy("position").collect()]
    down = [r.id for r in explore.sorted_rows(spark, small, DAY, column="name", descending=True).orderBy("position").collect()]
    assert up == ["r3", "r1", "r4", "r2"]
    assert down == ["r1", "r4", "r3", "r2"]


def test_adjacent_pages_cover_every_row_once(spark, small):
    first = explore.row_page(spark, small, DAY, offset=0, count=3).collect()
    second = explore.row_page(spark, small, DAY, offset=3, count=3).collect()
    assert [r.position for r in first] + [r.position for r in second] == [1, 2, 3, 4]
    assert explore.row_page(spark, small, DAY, offset=10, count=3).count() == 0


def test_conditions(spark, small):
    assert explore.filtered_row_count(spark, small, DAY, ["longitude > 1", " "]).first().n == 2
    assert explore.filtered_row_count(spark, small, DAY, []).first().n == 4
    with pytest.raises(explore.ConditionError, match="no_such_column"):
        explore.filter_by_conditions(spark, small, DAY, ["no_such_column = 1"])
    with pytest.raises(explore.ConditionError):
        explore.filter_by_conditions(spark, small, DAY, ["longitude >"])


def test_value_counts_order(spark, small):
    rows = explore.column_value_counts(spark, small, DAY, "name").orderBy("ordinal").collect()
    assert [(r.ordinal, r.value, r.n) for r in rows] == [(1, "a", 1), (2, "b", 2)]


def test_text_forms(spark):
    df = spark.createDataFrame(
        [(" \t \u001cUS ", "http://WWW.Example.com:80/x", "(555) 123-4567", "AB1 2cd")],
        "country string, url string, phone string, postal string",
    )
    row = df.select(
        left_trim(F.col("country")).alias("c"),
        website_host(F.col("url")).alias("h"),
        phone_digits(F.col("phone")).alias("p"),
        postal_pattern(F.col("postal")).alias("z"),
    ).first()
    assert row.c == "US " and row.h == "example.com" and row.p == "5551234567" and row.z == "AA9 9AA"


def test_object_detection(spark):
    from hopvault.functions.records import is_object

    # made-up record texts: valid, cut off, trailing junk, array, empty object
    texts = ['{"id": "a"}  ', '{"id": "a', '{"id": "a"} junk', "[1]", "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    assert [r[0] for r in df.select(is_object(F.col("raw"))).collect()] == [True, False, False, False, True]
