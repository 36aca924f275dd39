"""End-to-end runs: one run day from the paged source to gold, and catching
up on every landed day after a stop.

``daily_run`` lands the day, gates it, and only then writes bronze, silver
and gold; a ledger records every finished step, so a stopped run can go on. ``catch_up_runs`` gates every landed day in one job, chains each
passing day to the latest earlier passing day, and diffs all pending pairs
in one more job; outcomes are appended to a durable table so a restart skips
the days already processed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault import ledger
from hopvault.functions.dates import as_date
from hopvault.lake import job_root, source_id, materialize
from hopvault.operators import diff as D
from hopvault.operators import quality as Q
from hopvault.plans.defaults import default_run_date
from hopvault.plans.fetch import land_day
from hopvault.plans.layers import LayerPaths, write_bronze, write_gold, write_silver
from hopvault.operators import star as S
from hopvault.schema import BASELINE_DAY, CHANGE_DELETED, CHANGE_INSERTED, CHANGE_UPDATED, KEY, VALUE_FIELDS
from hopvault.sources import landed
from hopvault.sources.api import announced_totals, read_meta
from hopvault.sources.landing import read_landing, snapshot_days, snapshot_files

BASELINE_MODES = ("fixed", "previous")


def previous_snapshot_day(landing: DataFrame, run_date: dt.date) -> dt.date | None:
    """The latest landed snapshot day strictly before ``run_date``."""
    row = snapshot_days(landing).where(F.col("snapshot_date") < F.lit(run_date)).agg(F.max("snapshot_date")).first()
    return row[0]


STEPS = "run string, step string, folder string"


class RunSteps:
    """The finished steps of a run, kept in a ledger. With ``resume`` the latest
    run is continued, otherwise a new one begins, for which nothing is finished."""

    def __init__(self, spark: SparkSession, path: str, resume: bool) -> None:
        self.spark, self.path = spark, path
        rows = ledger.entries(spark, path, STEPS).orderBy("entry").collect() if resume else []
        self.run = rows[-1].run if rows else uuid.uuid4().hex
        self.done = {row.step: row.folder for row in rows if row.run == self.run}
        if not rows:
            self.finish("start")

    def finish(self, step: str, folder: str = "") -> None:
        ledger.append(self.spark, self.path, STEPS, (self.run, step, folder))
        self.done[step] = folder


def daily_run(
    spark: SparkSession,
    source_dir: str,
    run_date=None,
    baseline_mode: str = "fixed",
    lake_root: str | None = None,
    resume: bool = False,
    domain: str = "equal",
) -> DataFrame:
    """Land a run day, gate it, and build bronze, silver and gold against the
    fixed or the previous baseline. Returns one row of change counts and the
    number of gold rows written.

    A failing check raises ``GateFailure`` before any bronze write. A rerun
    replaces the day's outputs; with ``resume`` the latest run of the same day
    and baseline goes on at the first layer that it did not finish.
    ``domain`` is the gate's type-check mode (see ``quality.gate_report``).
    """
    if baseline_mode not in BASELINE_MODES:
        raise ValueError(f"baseline_mode must be one of {BASELINE_MODES}")
    day = as_date(run_date) or default_run_date(spark, source_dir)
    totals = announced_totals(read_meta(spark, source_dir).where(F.col("run_date") == F.lit(day)))
    if totals.where(F.col("announced").isNotNull()).isEmpty():
        raise ValueError(f"no usable meta reply for {day}: nothing is landed or changed")
    landing = read_landing(spark, source_dir)
    if baseline_mode == "fixed":
        base_day = BASELINE_DAY
    else:
        base_day = previous_snapshot_day(landing, day)
    paths = LayerPaths(job_root(spark, "daily_run", lake_root, source=source_id(source_dir), run_date=day, baseline=base_day or "none"))
    steps = RunSteps(spark, f"{paths.root}/steps", resume)

    if "landing" not in steps.done:
        steps.finish("landing", land_day(spark, source_dir, day, lake_root))
    served = landed.read_day(spark, steps.done["landing"], day).withColumnRenamed("run_date", "snapshot_date")
    if "bronze" not in steps.done:
        Q.enforce(Q.gate_report(served, totals, domain, [day]))
        current = D.require_diffable(materialize(D.keyed_rows(served)), day)
        if base_day is None:
            baseline = current.limit(0)
        else:
            baseline = D.require_diffable(materialize(D.keyed_snapshot(landing, base_day)), base_day)
        diff = D.diff_records(baseline, current)
        S.require_known_labels(S.bronze_rows(diff))
        write_bronze(spark, diff, paths, day)
        steps.finish("bronze")
    if "silver" not in steps.done:
        write_silver(spark, spark.read.parquet(paths.bronze), paths)
        steps.finish("silver")
    if "gold" not in steps.done:
        write_gold(spark, paths)
        steps.finish("gold")
    counts = spark.read.parquet(paths.change_counts).first()
    gold_rows = spark.read.parquet(paths.gold).count()
    return spark.createDataFrame(
        [(counts["deleted"], counts["updated"], counts["inserted"], gold_rows)],
        "deleted bigint, updated bigint, inserted bigint, gold_rows bigint",
    )


OUTCOME_SCHEMA = (
    "snapshot_date date, baseline_date date, first_failure string, deleted bigint, updated bigint, inserted bigint"
)


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(OUTCOME_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], OUTCOME_SCHEMA)


def chain_baselines(days: list[dt.date], passed: dict[dt.date, bool]) -> dict[dt.date, dt.date]:
    """Baseline of each day: the latest earlier day that passed its gate, or
    the fixed baseline when none did. Failed days never become baselines."""
    out: dict[dt.date, dt.date] = {}
    last_good = BASELINE_DAY
    for d in sorted(days):
        out[d] = last_good
        if passed[d]:
            last_good = d
    return out


def pair_counts(landing: DataFrame, pairs: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Change counts of many (current, baseline) day pairs in one job.

    The keyed records of every day involved are built once; baseline rows are
    copied once per day that uses them (one copy, unless a day failed), and a
    single full outer join on (day, id) diffs all pairs. A pair whose either
    side cannot be diffed gets null counts.
    """
    spark = landing.sparkSession
    pair_df = spark.createDataFrame(pairs, "current_date date, baseline_date date")
    needed = sorted({d for p in pairs for d in p})
    keyed = D.keyed_rows(snapshot_files(landing, needed), by_day=True)
    ok = D.day_problems(keyed)
    records = keyed.where(F.col(KEY).isNotNull()).select("snapshot_date", KEY, F.struct(*VALUE_FIELDS).alias("rec"))
    new = records.join(F.broadcast(pair_df), records.snapshot_date == pair_df.current_date).select(
        "current_date", KEY, F.col("rec").alias("new")
    )
    old = records.join(F.broadcast(pair_df), records.snapshot_date == pair_df.baseline_date).select(
        "current_date", KEY, F.col("rec").alias("old")
    )
    joined = old.join(new, ["current_date", KEY], "full_outer")
    differs = F.lit(False)
    for f in VALUE_FIELDS:
        differs = differs | D.field_differs(F.col(f"old.{f}"), F.col(f"new.{f}"))
    change = (
        F.when(F.col("old").isNull(), F.lit(CHANGE_INSERTED))
        .when(F.col("new").isNull(), F.lit(CHANGE_DELETED))
        .when(differs, F.lit(CHANGE_UPDATED))
    )
    counts = joined.groupBy("current_date").agg(
        F.count_if(change == CHANGE_DELETED).alias("deleted"),
        F.count_if(change == CHANGE_UPDATED).alias("updated"),
        F.count_if(change == CHANGE_INSERTED).alias("inserted"),
    )
    cur_ok = ok.select(F.col("snapshot_date").alias("current_date"), F.col("diffable").alias("cur_ok"))
    base_ok = ok.select(F.col("snapshot_date").alias("baseline_date"), F.col("diffable").alias("base_ok"))
    full = (
        pair_df.join(counts, "current_date", "left")
        .join(cur_ok, "current_date", "left")
        .join(base_ok, "baseline_date", "left")
    )
    good = F.coalesce(F.col("cur_ok"), F.lit(False)) & F.coalesce(F.col("base_ok"), F.lit(False))
    return full.select(
        F.col("current_date").alias("snapshot_date"),
        *[F.when(good, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in ("deleted", "updated", "inserted")],
    )


def catch_up_runs(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, domain: str = "equal"
) -> DataFrame:
    """Process every landed day in date order against the previous good day
    and return each day's gate outcome and change counts."""
    landing = read_landing(spark, source_dir)
    path = job_root(spark, "catch_up", lake_root, source=source_id(source_dir)) + "/outcomes"
    done = read_outcomes(spark, path)
    known = {r["snapshot_date"]: r["first_failure"] is None for r in done.select("snapshot_date", "first_failure").collect()}
    all_days = [
        r[0]
        for r in snapshot_days(landing).where(F.col("snapshot_date") != F.lit(BASELINE_DAY)).orderBy("snapshot_date").collect()
    ]
    pending = [d for d in all_days if d not in known]
    if pending:
        report = Q.gate_report(snapshot_files(landing, pending), announced_totals(read_meta(spark, source_dir)), domain)
        failures = {
            r["snapshot_date"]: r["first_failure"]
            for r in report.select("snapshot_date", "first_failure").distinct().collect()
        }
        passed = {**known, **{d: failures.get(d) is None for d in pending}}
        baselines = chain_baselines(all_days, passed)
        good = [(d, baselines[d]) for d in pending if passed[d]]
        counts = {r["snapshot_date"]: r for r in pair_counts(landing, good).collect()} if good else {}
        outcome = []
        for d in pending:
            c = counts.get(d)
            outcome.append(
                (
                    d,
                    baselines[d],
                    failures.get(d),
                    c["deleted"] if c else None,
                    c["updated"] if c else None,
                    c["inserted"] if c else None,
                )
            )
        spark.createDataFrame(outcome, OUTCOME_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return read_outcomes(spark, path)

