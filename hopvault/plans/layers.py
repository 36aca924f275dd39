"""The bronze, silver and gold layers of one (current, baseline) snapshot pair.

``build_layers`` writes bronze, the silver star and gold under one folder;
each public job returns one of those tables read back from storage, so what
a caller sees is exactly what was written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hopvault.lake import job_root, source_id, write_table
from hopvault.operators import diff as D
from hopvault.operators import star as S
from hopvault.plans import sql
from hopvault.plans.changes import diff_of, resolve_days
from hopvault.schema import (
    BASELINE_DAY,
    CHANGE_DELETED,
    CHANGE_INSERTED,
    CHANGE_UPDATED,
    FACT_COLUMNS,
    RECORD_FIELDS,
)
from hopvault.sources.landing import read_landing


@dataclass(frozen=True)
class LayerPaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/breweries_data"

    @property
    def change_counts(self) -> str:
        return f"{self.root}/bronze/change_counts"

    @property
    def fact(self) -> str:
        return f"{self.root}/silver/breweries_fact"

    @property
    def type_dim(self) -> str:
        return f"{self.root}/silver/type_dim"

    @property
    def address_dim(self) -> str:
        return f"{self.root}/silver/address_dim"

    @property
    def additional_dim(self) -> str:
        return f"{self.root}/silver/additional_dim"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/agg_view"


def write_bronze(spark: SparkSession, diff: DataFrame, paths: LayerPaths, run_date: dt.date) -> dict[str, int]:
    """Write bronze and its change counts; the counts are observed on the
    bronze write itself, so they cost no second pass."""
    obs = Observation("change_counts")
    observed = diff.observe(
        obs,
        F.count_if(F.col("change_type") == CHANGE_DELETED).alias("deleted"),
        F.count_if(F.col("change_type") == CHANGE_UPDATED).alias("updated"),
        F.count_if(F.col("change_type") == CHANGE_INSERTED).alias("inserted"),
    )
    write_table(S.bronze_rows(observed), paths.bronze)
    counts = {k: int(v) for k, v in obs.get.items()}
    spark.createDataFrame(
        [(run_date, counts["deleted"], counts["updated"], counts["inserted"])],
        "snapshot_date date, deleted bigint, updated bigint, inserted bigint",
    ).coalesce(1).write.mode("overwrite").parquet(paths.change_counts)
    return counts


def write_silver(spark: SparkSession, bronze: DataFrame, paths: LayerPaths) -> None:
    """Split bronze, whose labels must be known, into the star."""
    write_table(S.fact_table(bronze), paths.fact, partition_by=("country",), order_by=("id",))
    write_table(S.type_dimension(spark).coalesce(1), paths.type_dim)
    write_table(S.address_dimension(bronze), paths.address_dim)
    write_table(S.additional_dimension(bronze), paths.additional_dim)


FACT_SCHEMA = "id string, name string, brewery_type int, status string, country string"


def read_fact(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """The fact read back with its schema, so partition values of country stay
    text (no type inference turns a numeric-looking country into a number)."""
    return spark.read.schema(FACT_SCHEMA).parquet(paths.fact).select(*FACT_COLUMNS)


def write_gold(spark: SparkSession, paths: LayerPaths) -> None:
    gold = S.gold_counts(
        read_fact(spark, paths), spark.read.parquet(paths.address_dim), spark.read.parquet(paths.type_dim)
    )
    write_table(gold, paths.gold)


def build_layers(
    spark: SparkSession,
    source_dir: str,
    current=None,
    baseline=BASELINE_DAY,
    lake_root: str | None = None,
    through: str = "gold",
) -> LayerPaths:
    """Build bronze, then silver, then gold (stopping after ``through``). An
    unknown type label stops a job that goes beyond bronze before it writes anything."""
    landing = read_landing(spark, source_dir)
    cur, base = resolve_days(landing, current, baseline)
    paths = LayerPaths(job_root(spark, "layers", lake_root, source=source_id(source_dir), baseline=base, current=cur))
    diff = diff_of(landing, cur, base)
    if through != "bronze":
        S.require_known_labels(S.bronze_rows(diff))
    write_bronze(spark, diff, paths, cur)
    if through == "bronze":
        return paths
    write_silver(spark, spark.read.parquet(paths.bronze), paths)
    if through == "silver":
        return paths
    write_gold(spark, paths)
    return paths


def landing_to_bronze(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY, lake_root=None):
    """Diff a day against a baseline and write bronze: every id once, latest
    values, soft-deleted rows kept, a status per row, country left-trimmed."""
    paths = build_layers(spark, source_dir, current, baseline, lake_root, through="bronze")
    return spark.read.parquet(paths.bronze)


def bronze_to_silver(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY, lake_root=None):
    """Write the country-partitioned fact and three dimensions; return the fact."""
    paths = build_layers(spark, source_dir, current, baseline, lake_root, through="silver")
    return read_fact(spark, paths)


def silver_to_gold(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY, lake_root=None):
    """Count breweries per country and type label over the rejoined star,
    soft-deleted rows included; return the written gold table."""
    paths = build_layers(spark, source_dir, current, baseline, lake_root, through="gold")
    return spark.read.parquet(paths.gold)


def star_rejoin(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY, lake_root=None):
    """Rejoin the written star into one wide table equal to bronze."""
    paths = build_layers(spark, source_dir, current, baseline, lake_root, through="silver")
    return S.star_rejoin(
        read_fact(spark, paths),
        spark.read.parquet(paths.address_dim),
        spark.read.parquet(paths.additional_dim),
        spark.read.parquet(paths.type_dim),
    )


def gold_counts_active(spark: SparkSession, source_dir: str, current=None, baseline=BASELINE_DAY, lake_root=None):
    """Gold counts without the rows soft-deleted in bronze."""
    paths = build_layers(spark, source_dir, current, baseline, lake_root, through="silver")
    return S.gold_counts(
        read_fact(spark, paths),
        spark.read.parquet(paths.address_dim),
        spark.read.parquet(paths.type_dim),
        include_deleted=False,
    )


# Reference SQL (DuckDB) over the default days: latest snapshot vs fixed baseline.
_BRONZE = (
    "WITH "
    + sql.snapshot_cte("c", sql.LATEST_FILE)
    + ", "
    + sql.snapshot_cte("b", sql.BASELINE_FILE)
    + ", bronze AS ("
    + "SELECT "
    + ", ".join(sql.left_trim("c.country") + " AS country" if f == "country" else f"c.{f}" for f in RECORD_FIELDS)
    + ", CASE WHEN b.id IS NOT NULL AND "
    + sql.any_differs("b", "c")
    + " THEN 'updated' ELSE 'ok' END AS status FROM c LEFT JOIN b ON c.id = b.id "
    + "UNION ALL SELECT "
    + ", ".join(sql.left_trim("b.country") + " AS country" if f == "country" else f"b.{f}" for f in RECORD_FIELDS)
    + ", 'deleted' AS status FROM b WHERE b.id NOT IN (SELECT id FROM c)) "
)
LANDING_TO_BRONZE_SQL = _BRONZE + "SELECT * FROM bronze"
STAR_REJOIN_SQL = LANDING_TO_BRONZE_SQL
_CODES = " ".join(f"WHEN '{label}' THEN {code}" for code, label in enumerate(S.BREWERY_TYPES))
BRONZE_TO_SILVER_SQL = (
    _BRONZE + f"SELECT id, name, country, CAST(CASE brewery_type {_CODES} END AS INTEGER) AS brewery_type, "
    "status FROM bronze"
)
SILVER_TO_GOLD_SQL = (
    _BRONZE + "SELECT country, brewery_type, count(id) AS num_of_breweries FROM bronze GROUP BY 1, 2"
)
GOLD_COUNTS_ACTIVE_SQL = (
    _BRONZE + "SELECT country, brewery_type, count(id) AS num_of_breweries FROM bronze "
    "WHERE status <> 'deleted' GROUP BY 1, 2"
)
