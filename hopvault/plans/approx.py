"""Approximate profiles with stated error: distinct breweries, coordinate
quartiles and frequent cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.dates import as_date
from hopvault.functions.text import left_trim
from hopvault.plans import sql
from hopvault.sources.landing import daily_view, latest_snapshot_day, read_landing, snapshot_files, snapshot_rows, typed_rows

# HyperLogLog++ relative standard deviation; a 5% bound is five of these.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Frequent cities: share to report, items that can hold nine tenths of it, and
# items tracked, which keeps the error of a count near N / 10,000.
FREQUENT_SHARE = 0.01
FREQUENT_MOST = 112
FREQUENT_TRACKED = 20_000


def approx_distinct_ids_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct breweries ever landed per trimmed country.

    A HyperLogLog sketch per group, merged across tasks: no exact distinct
    set is built, and repeated rows cost nothing since the sketch ignores
    duplicates.
    """
    files = snapshot_files(read_landing(spark, source_dir)).select("raw")
    rows = typed_rows(files, ("id", "country")).where(F.col("id").isNotNull())
    return rows.groupBy(left_trim(F.col("country")).alias("country")).agg(
        F.approx_count_distinct("id", rsd=DISTINCT_RSD).alias("approx_breweries")
    )


def approx_coordinate_quantiles(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Estimated quartiles of latitude and longitude per trimmed country on a day."""
    landing = read_landing(spark, source_dir)
    d = as_date(day) or latest_snapshot_day(landing)
    view = daily_view(landing, [d]).select(left_trim(F.col("country")).alias("country"), "latitude", "longitude")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    grouped = view.groupBy("country").agg(
        F.percentile_approx("latitude", probs, QUANTILE_ACCURACY).alias("lat"),
        F.percentile_approx("longitude", probs, QUANTILE_ACCURACY).alias("lon"),
        F.count("latitude").alias("n_lat"),
        F.count("longitude").alias("n_lon"),
    )
    return grouped.where((F.col("n_lat") + F.col("n_lon")) > 0).select(
        "country",
        *[F.col("lat")[i].alias(f"lat_q{i + 1}") for i in range(3)],
        *[F.col("lon")[i].alias(f"lon_q{i + 1}") for i in range(3)],
    )


def approx_frequent_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """(trimmed country, city) items holding at least one percent of all
    landed parseable rows, with estimated counts, from one frequent-items
    sketch whose size does not grow with the number of cities. Rows without a
    country or city count towards the total only."""
    rows = typed_rows(snapshot_rows(read_landing(spark, source_dir)), ("country", "city"))
    items = rows.select(left_trim(F.col("country")).alias("country"), "city")
    named = F.when(F.col("country").isNotNull() & F.col("city").isNotNull(), F.to_json(F.struct("country", "city")))
    top = items.select(named.alias("item")).agg(
        F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(item, {FREQUENT_MOST}, {FREQUENT_TRACKED})").alias("top")
    )
    found = top.select("total", F.inline("top")).where(F.col("item").isNotNull() & (F.col("count") >= FREQUENT_SHARE * F.col("total")))
    return found.select(F.from_json("item", "country string, city string").alias("i"), F.col("count").alias("approx_records")).select("i.*", "approx_records")


# Exact reference SQL (DuckDB); the estimates are tested against it within their error.
EXACT_DISTINCT_IDS_BY_COUNTRY_SQL = (
    "WITH " + sql.all_snapshots_cte("t") + f" SELECT {sql.left_trim('country')} AS country, "
    "count(DISTINCT id) AS breweries FROM t WHERE id IS NOT NULL GROUP BY 1"
)
EXACT_CITY_COUNTS_SQL = (
    "WITH " + sql.all_snapshots_cte("t") + f", n AS (SELECT count(*) AS total FROM t) "
    f"SELECT {sql.left_trim('country')} AS country, city, count(*) AS records, any_value(n.total) AS total "
    "FROM t, n WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2"
)
