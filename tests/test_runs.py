"""Daily runs and catch-up: gate before write, resume, and restart independence."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from hopvault.operators.quality import GateFailure
from hopvault.plans import runs


def test_daily_run_counts_and_resume(spark, sf01, tmp_path):
    root = str(tmp_path / "lake")
    first = runs.daily_run(spark, sf01, "2026-03-11", lake_root=root).first()
    again = runs.daily_run(spark, sf01, "2026-03-11", lake_root=root, resume=True).first()
    assert first == again
    assert first.gold_rows > 0 and first.inserted >= 0


def test_failing_gate_writes_no_bronze(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    with pytest.raises(GateFailure):
        runs.daily_run(spark, sf001, "2026-03-12", lake_root=root)
    assert os.path.exists(root) and not glob.glob(f"{root}/**/bronze", recursive=True)


@pytest.mark.parametrize("layer", ["write_bronze", "write_silver", "write_gold"])
def test_stopped_run_goes_on_where_it_stopped(spark, sf001, tmp_path, monkeypatch, layer):
    root, done = str(tmp_path), []

    def stop(*args):
        raise InterruptedError(layer)

    complete = runs.daily_run(spark, sf001, "2026-03-11", lake_root=root, domain="subset").first()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(runs, layer, stop)
        runs.daily_run(spark, sf001, "2026-03-11", lake_root=root, domain="subset")
    for name in ("land_day", "write_bronze", "write_silver", "write_gold"):
        step = getattr(runs, name)
        monkeypatch.setattr(runs, name, lambda *args, name=name, step=step: (done.append(name), step(*args))[1])
    assert runs.daily_run(spark, sf001, "2026-03-11", lake_root=root, resume=True, domain="subset").first() == complete
    assert done == ["write_bronze", "write_silver", "write_gold"][["write_bronze", "write_silver", "write_gold"].index(layer):]


def test_runs_of_other_days_and_baselines_are_not_resumed(spark, sf001, tmp_path):
    root = str(tmp_path)
    fixed = runs.daily_run(spark, sf001, "2026-03-11", lake_root=root, domain="subset").first()
    previous = runs.daily_run(spark, sf001, "2026-03-11", "previous", lake_root=root, resume=True, domain="subset").first()
    assert previous != fixed and previous == runs.daily_run(spark, sf001, "2026-03-11", "previous", lake_root=str(tmp_path / "new"), domain="subset").first()
    with pytest.raises(GateFailure):
        runs.daily_run(spark, sf001, "2026-03-12", lake_root=root, resume=True, domain="subset")


def test_catch_up_result_does_not_depend_on_a_stop(spark, sf001, tmp_path):
    land = spark.read.parquet(os.path.join(sf001, "landing_records.parquet"))
    meta = spark.read.parquet(os.path.join(sf001, "api_meta.parquet"))
    early = str(tmp_path / "early")
    land.where(F.col("file_name") <= "20260305_data.json").write.parquet(os.path.join(early, "landing_records.parquet"))
    meta.write.parquet(os.path.join(early, "api_meta.parquet"))
    stopped_root = str(tmp_path / "stopped")
    partial = runs.catch_up_runs(spark, early, lake_root=stopped_root)
    assert partial.count() == 5
    resumed = runs.catch_up_runs(spark, sf001, lake_root=stopped_root)
    straight = runs.catch_up_runs(spark, sf001, lake_root=str(tmp_path / "straight"))
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, straight.collect()), key=str)
    rows = {r.snapshot_date: r for r in straight.collect()}
    failed = [d for d, r in rows.items() if r.first_failure is not None]
    assert all(rows[d].deleted is None for d in failed)
    assert all(r.baseline_date not in failed for r in rows.values())
    assert min(rows) == dt.date(2026, 3, 1) and rows[min(rows)].baseline_date == dt.date(1900, 1, 1)
