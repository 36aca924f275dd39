"""The landing gate on one failing input per check, and the per-day checks."""

import datetime as dt
import json

import pytest

from hopvault.operators.quality import GateFailure, enforce
from hopvault.plans import checks, fetch

from helpers import landing_rows, meta_reply, one_per_type, record, write_tables

DAY = dt.date(2026, 3, 1)
FILE = "20260301_data.json"


def gate(spark, tmp_path, records, total=13):
    folder = write_tables(
        spark, str(tmp_path / "gate"), landing=landing_rows(FILE, records), meta=[meta_reply(DAY, total)]
    )
    report = checks.landing_quality_gate(spark, folder, DAY)
    rows = report.orderBy("check_order").collect()
    assert [r.check_order for r in rows] == list(range(1, 8))
    return rows


def first_failure(spark, tmp_path, records, total=13):
    return gate(spark, tmp_path, records, total)[0].first_failure


def test_valid_snapshot_passes(spark, tmp_path):
    rows = gate(spark, tmp_path, one_per_type())
    assert all(r.passed for r in rows) and rows[0].first_failure is None


def test_payload_not_an_object(spark, tmp_path):
    assert first_failure(spark, tmp_path, ["[]", *one_per_type()[1:]]) == "payload_array"


def test_first_record_lacks_phone(spark, tmp_path):
    recs = one_per_type()
    del recs[0]["phone"]
    assert first_failure(spark, tmp_path, recs) == "required_keys"


def test_first_record_null_phone_passes(spark, tmp_path):
    recs = one_per_type()
    recs[0]["phone"] = None
    assert first_failure(spark, tmp_path, recs) is None


@pytest.mark.parametrize("field,value", [("id", 7), ("city", None)])
def test_first_record_types(spark, tmp_path, field, value):
    recs = one_per_type()
    recs[0][field] = value
    assert first_failure(spark, tmp_path, recs) == "field_types"


def test_second_record_null_city_passes(spark, tmp_path):
    recs = one_per_type()
    recs[1]["city"] = None
    assert first_failure(spark, tmp_path, recs) is None


def test_shared_id(spark, tmp_path):
    recs = one_per_type()
    recs[1]["id"] = recs[0]["id"]
    assert first_failure(spark, tmp_path, recs) == "unique_key"


def test_unknown_type(spark, tmp_path):
    recs = one_per_type()
    recs[2]["brewery_type"] = "cidery"
    rows = gate(spark, tmp_path, recs)
    assert rows[0].first_failure == "type_domain" and rows[4].violations == 2


def test_missing_type(spark, tmp_path):
    rows = gate(spark, tmp_path, one_per_type()[1:], total=12)
    assert rows[0].first_failure == "type_domain" and rows[4].violations == 1


def test_wrong_total(spark, tmp_path):
    assert first_failure(spark, tmp_path, one_per_type(), total=14) == "row_count"


def test_null_name(spark, tmp_path):
    recs = one_per_type()
    recs[1]["name"] = None
    assert first_failure(spark, tmp_path, recs) == "name_not_null"


def test_empty_name_passes(spark, tmp_path):
    recs = one_per_type()
    recs[1]["name"] = ""
    assert first_failure(spark, tmp_path, recs) is None


def test_enforce_raises(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path / "g"), landing=landing_rows(FILE, one_per_type()), meta=[meta_reply(DAY, 14)]
    )
    with pytest.raises(GateFailure, match="row_count"):
        enforce(checks.landing_quality_gate(spark, folder, DAY))


def test_page_plan_counts(spark, tmp_path):
    meta = [meta_reply(DAY, t, feed_id=i) for i, t in enumerate([0, 49, 50, 51])]
    folder = write_tables(spark, str(tmp_path / "p"), meta=meta)
    got = {r.feed_id: r.pages for r in fetch.page_plan(spark, folder).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 2}


def test_quarantine_reasons(spark, tmp_path):
    recs = [
        record("q1"),
        '{"id": "q2", "na',  # made up for the test: cut-off record text
        record(None),
        record("q1", name="copy"),
        record("q4", brewery_type="Micro"),
        record("q5", name=None),
    ]
    folder = write_tables(spark, str(tmp_path / "q"), landing=landing_rows(FILE, recs))
    got = {r.pos: r.reason for r in checks.quarantine_bad_records(spark, folder, DAY, lake_root=str(tmp_path / "l")).collect()}
    assert got == {1: "not_json", 2: "null_id", 3: "duplicate_id", 4: "unknown_type", 5: "null_name"}


def test_gate_history_agrees_with_the_day_gate(spark, sf001):
    history = checks.landing_gate_history(spark, sf001)
    days = [r[0] for r in history.select("snapshot_date").distinct().collect()]
    assert len(days) == 10
    for day in (min(days), max(days)):
        one = {r.check_order: (r.violations, r.first_failure) for r in checks.landing_quality_gate(spark, sf001, day).collect()}
        many = {
            r.check_order: (r.violations, r.first_failure)
            for r in history.where(history.snapshot_date == day).collect()
        }
        assert one == many


def test_subset_domain_lets_missing_labels_pass(spark, tmp_path):
    recs = one_per_type()[1:]
    folder = write_tables(spark, str(tmp_path / "s"), landing=landing_rows(FILE, recs), meta=[meta_reply(DAY, 12)])
    assert checks.landing_quality_gate(spark, folder, DAY).first().first_failure == "type_domain"
    assert checks.landing_quality_gate(spark, folder, DAY, domain="subset").first().first_failure is None
    recs[0]["brewery_type"] = "cidery"
    folder = write_tables(spark, str(tmp_path / "u"), landing=landing_rows(FILE, recs), meta=[meta_reply(DAY, 12)])
    assert checks.landing_quality_gate(spark, folder, DAY, domain="subset").first().first_failure == "type_domain"


def test_strict_page_plan_names_feeds_without_a_total(spark, tmp_path):
    meta = [meta_reply(DAY, 10, feed_id=1), (DAY, 2, dt.datetime(2026, 3, 1, 23, 0), 503, "<html>busy</html>")]
    folder = write_tables(spark, str(tmp_path / "m"), meta=meta)
    rows = {r.feed_id: r.pages for r in fetch.page_plan(spark, folder).collect()}
    assert rows == {1: 1, 2: None}
    with pytest.raises(fetch.MissingTotalError, match="feed 2"):
        fetch.page_plan(spark, folder, strict=True)


def test_an_empty_snapshot_fails(spark, tmp_path):
    day = dt.date(2026, 3, 1)
    folder = write_tables(spark, str(tmp_path), meta=[meta_reply(day, 13)])
    report = {r.check_order: r for r in checks.landing_quality_gate(spark, folder, day).collect()}
    assert sorted(report) == [1, 2, 3, 4, 5, 6, 7]
    assert [report[i].violations for i in range(1, 8)] == [0, 0, 0, 0, 13, 13, 0]


def test_only_whole_json_values_and_numbers_count(spark):
    from hopvault.functions.records import as_number, is_object
    from hopvault.sources.api import is_json_array

    texts = ['{"a":1}', ' {"a":1} ', '{"a":1}{"b":2}', '{"a":1}}', "[1]", "[1]<html>", "[]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select(is_object(df.t).alias("o"), is_json_array(df.t).alias("a")).collect()
    assert [r.o for r in got] == [True, True, *[False] * 7]
    assert [r.a for r in got] == [False] * 4 + [True, False, True, False, False]
    numbers = spark.createDataFrame([(t,) for t in ("1.5", "-2e3", "NaN", "1.5d", "")], "t string")
    assert [r[0] for r in numbers.select(as_number(numbers.t)).collect()] == [1.5, -2000.0, None, None, None]


def test_a_repeated_key_spoils_no_other_field(spark, tmp_path):
    served = json.dumps(record("k1"))
    # made up for the test: one record repeats its phone, one its name with another type
    recs = [served[:-1] + ', "phone": "1"}', served.replace("k1", "k2")[:-1] + ', "name": 7}', record("k3", city=None)]
    folder = write_tables(spark, str(tmp_path / "keys"), landing=landing_rows(FILE, recs))
    found = {r.field: r.violations for r in checks.check_field_types(spark, folder).collect()}
    assert found == {"id": 0, "name": 1, "brewery_type": 0, "address_1": 0, "city": 1, "country": 0, "state": 0}
