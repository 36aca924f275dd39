"""Tables that are published as a whole: the star of every run, and gold counts
carried on from day to day.

Each result is written to a folder of its own, and one ledger entry then makes it
the one that counts. Readers never see a mix of runs, and a run that stops halfway
changes nothing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopvault import ledger
from hopvault.functions.dates import as_date
from hopvault.functions.text import left_trim
from hopvault.lake import job_root, materialize, source_id, write_table
from hopvault.operators import star as S
from hopvault.operators.diff import SnapshotError
from hopvault.plans import sql
from hopvault.plans.changes import KeyedDays
from hopvault.plans.layers import LayerPaths, read_fact, write_bronze, write_silver
from hopvault.schema import BASELINE_DAY, KEY
from hopvault.sources.landing import daily_view, read_landing, snapshot_days

STARS = "version_date date, folder string"
STAR_TABLES = ("breweries_fact", "type_dim", "address_dim", "additional_dim")


def stars_root(spark: SparkSession, source_dir: str, lake_root: str | None) -> str:
    return job_root(spark, "star_versions", lake_root, source=source_id(source_dir))


#: Runs that are written side by side: each has many small jobs, which leave tasks idle.
RUNS_AT_ONCE = 4


def write_star(spark: SparkSession, days: KeyedDays, day: dt.date, root: str) -> str | None:
    """Write bronze and the four tables of one run to a new folder; None if the day
    cannot be compared or has an unknown type label."""
    paths = LayerPaths(ledger.new_folder(f"{root}/version_date={day.isoformat()}"))
    try:
        diff = days.diff(day, BASELINE_DAY)
        S.require_known_labels(S.bronze_rows(diff))
    except (SnapshotError, S.UnknownLabelError):
        return None
    write_bronze(spark, diff, paths, day)
    write_silver(spark, spark.read.parquet(paths.bronze), paths)
    return paths.root


def read_star(spark: SparkSession, source_dir: str, version=None, lake_root: str | None = None) -> dict[str, DataFrame]:
    """The four tables of one version, by name; of the latest day unless one is named."""
    listed = ledger.latest(spark, f"{stars_root(spark, source_dir, lake_root)}/published", STARS, "version_date").collect()
    folders = {row.version_date: row.folder for row in listed}
    day = as_date(version) or max(folders, default=None)
    if day not in folders:
        raise LookupError(f"no star is published for {day or 'any day'}")
    paths = LayerPaths(folders[day])
    tables = read_fact(spark, paths), *(spark.read.parquet(path) for path in (paths.type_dim, paths.address_dim, paths.additional_dim))
    return dict(zip(STAR_TABLES, tables))


def star_versions(spark: SparkSession, source_dir: str, days=None, lake_root: str | None = None) -> DataFrame:
    """Publish the star of every landed day, or of ``days``, against the fixed
    baseline, and list all versions with the rows of their tables.

    A day that cannot be compared, or has an unknown type label, publishes nothing
    and stops no other. A day that is run again gets a new version; the others stay.
    """
    landing, root = read_landing(spark, source_dir), stars_root(spark, source_dir, lake_root)
    asked = [as_date(day) for day in days] if days else [row[0] for row in snapshot_days(landing).collect()]
    asked = sorted(set(asked) - {BASELINE_DAY})
    keyed = KeyedDays(landing, {BASELINE_DAY, *asked})
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        for day, folder in zip(asked, pool.map(lambda day: write_star(spark, keyed, day, root), asked)):
            if folder:
                ledger.append(spark, f"{root}/published", STARS, (day, folder))
    dates = sorted(row.version_date for row in ledger.latest(spark, f"{root}/published", STARS, "version_date").collect())
    counted = spark.createDataFrame([], "version_date date, table_name string, num_rows bigint, is_current boolean")
    for day in dates:
        for name, table in read_star(spark, source_dir, day, lake_root).items():
            rows = table.agg(F.count(F.lit(1)).alias("num_rows"))
            counted = counted.unionByName(rows.select(F.lit(day).alias("version_date"), F.lit(name).alias("table_name"), "num_rows", F.lit(day == dates[-1]).alias("is_current")))
    return counted


GOLD = "name string, folder string, days array<date>"
GROUP = ("country", "brewery_type")


def group_moves(records: DataFrame, sizes: DataFrame, after: dt.date | None) -> DataFrame:
    """Per day later than ``after`` and group that breweries entered or left: how
    many did, and the group's size then. ``records`` has each brewery's group on the
    days it was seen; ``sizes`` the groups' sizes on the day ``after``."""
    by_id = Window.partitionBy(KEY).orderBy("snapshot_date")
    steps = records.withColumn("now", F.struct(*GROUP)).withColumn("before", F.lag("now").over(by_id)).where(~F.col("now").eqNullSafe(F.col("before")))
    if after is not None:
        steps = steps.where(F.col("snapshot_date") > F.lit(after))
    sides = F.array(F.struct(F.col("now").alias("place"), F.lit(1).alias("step")), F.struct(F.col("before").alias("place"), F.lit(-1).alias("step")))
    signed = steps.select("snapshot_date", F.inline(sides)).where("place IS NOT NULL").select("snapshot_date", "place.*", "step")
    counted = signed.groupBy("snapshot_date", *GROUP).agg(F.count_if(F.col("step") > 0).alias("entered"), F.count_if(F.col("step") < 0).alias("departed"))
    start = sizes.select(F.lit(after).cast("date").alias("snapshot_date"), *GROUP, F.col("num_of_breweries").alias("entered"), F.lit(0).cast("long").alias("departed"))
    by_group = Window.partitionBy(*GROUP).orderBy(F.col("snapshot_date").asc_nulls_first())
    moves = counted.unionByName(start).withColumn("num_of_breweries", F.sum(F.col("entered") - F.col("departed")).over(by_group))
    return moves if after is None else moves.where(F.col("snapshot_date") > F.lit(after))


def gold_from_changes(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Carry the counts per country and type on through the days not applied yet,
    and return every day's moves: breweries that entered and left each group, and
    its size afterwards.

    Breweries that vanish stay in their group. Only new days are read; their moves
    are added with a sign to the stored sizes. If a new day precedes an applied one,
    all days are applied anew. The folder holds ``gold`` (groups that are not
    empty), ``moves`` and ``groups`` (of every brewery), all replaced at once.
    """
    root = job_root(spark, "gold_from_changes", lake_root, source=source_id(source_dir))
    stored = ledger.latest(spark, f"{root}/versions", GOLD, "name").first()
    done = set(stored.days) if stored else set()
    landing = read_landing(spark, source_dir)
    new = {row[0] for row in snapshot_days(landing).collect()} - done
    folder = stored.folder if stored else None
    if new or folder is None:
        after = max(done) if done and min(new) > max(done) else None
        seen = daily_view(landing, sorted(new if after else new | done)).select(KEY, "snapshot_date", left_trim(F.col("country")).alias("country"), "brewery_type")
        gold = seen.limit(0).select(*GROUP, F.lit(0).cast("long").alias("num_of_breweries"))
        if after:
            seen = seen.unionByName(spark.read.parquet(f"{folder}/groups").withColumn("snapshot_date", F.lit(after)))
            gold = spark.read.parquet(f"{folder}/gold")
        seen = materialize(seen)
        moves = group_moves(seen, gold, after)
        if after:
            moves = moves.unionByName(spark.read.parquet(f"{folder}/moves"))
        folder = ledger.new_folder(root)
        write_table(moves, f"{folder}/moves")
        last = F.max_by("num_of_breweries", "snapshot_date").alias("num_of_breweries")
        write_table(spark.read.parquet(f"{folder}/moves").groupBy(*GROUP).agg(last).where("num_of_breweries > 0"), f"{folder}/gold")
        groups = seen.groupBy(KEY).agg(F.max_by(F.struct(*GROUP), "snapshot_date").alias("place"))
        write_table(groups.select(KEY, "place.*"), f"{folder}/groups")
        ledger.append(spark, f"{root}/versions", GOLD, ("gold", folder, sorted(done | new)))
    return spark.read.parquet(f"{folder}/moves").select("snapshot_date", *GROUP, "entered", "departed", "num_of_breweries")


# Reference SQL (DuckDB): a full recount after every day.
GOLD_FROM_CHANGES_SQL = (
    "WITH " + sql.daily_views_cte("v") + ", days AS (SELECT d, lag(d) OVER (ORDER BY d) AS before FROM "
    "(SELECT DISTINCT snapshot_date AS d FROM v)), g AS (SELECT d, id, arg_max({'c': " + sql.left_trim("country") + ", 't': brewery_type}, "
    "snapshot_date) AS g FROM days JOIN v ON snapshot_date <= d GROUP BY 1, 2), "
    "m AS (SELECT g.d, g.id, g.g AS now, o.g AS old FROM g JOIN days USING (d) LEFT JOIN g o ON o.d = days.before AND o.id = g.id), "
    "s AS (SELECT d, now AS g, 1 AS e, 0 AS x FROM m WHERE now IS DISTINCT FROM old UNION ALL "
    "SELECT d, old, 0, 1 FROM m WHERE now IS DISTINCT FROM old AND old IS NOT NULL), "
    "t AS (SELECT d, g, sum(e)::BIGINT AS entered, sum(x)::BIGINT AS departed FROM s GROUP BY 1, 2) "
    "SELECT d AS snapshot_date, t.g.c AS country, t.g.t AS brewery_type, entered, departed, "
    "(SELECT count(*) FROM g WHERE g.d = t.d AND g.g IS NOT DISTINCT FROM t.g) AS num_of_breweries FROM t"
)
