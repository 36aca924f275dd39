"""Physical plan checks: one join per diff, broadcast only of fixed tables,
pushed-down day filters, pruned columns, and no row-at-a-time Python."""

from pyspark.sql import functions as F

from hopvault.operators import star as S
from hopvault.plans import changes, layers, profiles
from hopvault.sources.landing import daily_view, read_landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_diff_is_one_join_without_python(spark, sf001):
    plan = plan_of(changes.snapshot_diff(spark, sf001))
    joins = sum(plan.count(j) for j in ("SortMergeJoin", "ShuffledHashJoin", "BroadcastHashJoin", "BroadcastNestedLoopJoin"))
    assert joins == 1
    assert "FullOuter" in plan
    assert "EvalPython" not in plan


def test_gold_broadcasts_the_type_dimension(spark, sf001, tmp_path):
    paths = layers.build_layers(spark, sf001, lake_root=str(tmp_path))
    gold = S.gold_counts(
        layers.read_fact(spark, paths), spark.read.parquet(paths.address_dim), spark.read.parquet(paths.type_dim)
    )
    plan = plan_of(gold)
    type_join = [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "type_id" in line]
    assert type_join
    assert "ReadSchema: struct<id:string,country:string>" in plan


def test_day_filter_reaches_the_scan(spark, sf001):
    view = profiles.day_view(spark, sf001, "2026-03-10")
    plan = plan_of(view)
    assert "EqualTo(file_name,20260310_data.json)" in plan


def test_daily_view_prunes_columns(spark, sf001):
    plan = plan_of(daily_view(read_landing(spark, sf001)).select("snapshot_date", "id"))
    assert "ReadSchema: struct<file_name:string,raw:string>" in plan
    assert "landed_at" not in plan


def test_history_shuffles_by_id_once(spark, sf001):
    from hopvault.plans import history

    plan = plan_of(history.change_log_history(spark, sf001))
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert "EvalPython" not in plan


def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    plan = plan_of(history_counts(spark, sf001))
    assert "partial_count" in plan


def history_counts(spark, sf001):
    from hopvault.plans import history

    return history.gold_counts_history(spark, sf001).where(F.col("num_of_breweries") > 0)
