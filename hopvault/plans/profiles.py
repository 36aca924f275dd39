"""Profiles of the daily views: field statistics, coordinates, hosts, phones,
cities, states and postal codes.

Per-day jobs take ``day`` (default: the latest landed snapshot day); the
others cover every snapshot day, the fixed baseline included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopvault.functions.dates import as_date
from hopvault.functions.text import left_trim, phone_digits, postal_pattern, website_host
from hopvault.operators.quality import is_string_in, served_values
from hopvault.plans import sql
from hopvault.schema import COORDINATE_FIELDS, KEY, RECORD_FIELDS
from hopvault.sources.landing import daily_view, latest_snapshot_day, read_landing


def day_view(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """The daily view of one day (default: the latest snapshot day)."""
    landing = read_landing(spark, source_dir)
    d = as_date(day) or latest_snapshot_day(landing)
    return daily_view(landing, [d])


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and field: rows, nulls, distinct non-null values and the
    shortest and longest text value in code points.

    Values are unpivoted to (day, field, value) and counted in two partial
    aggregation steps, so a dominant value folds before any shuffle.
    """
    views = daily_view(read_landing(spark, source_dir))
    counts = views.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f).isNull()).alias(f) for f in RECORD_FIELDS]
    )
    nulls = counts.select(
        "snapshot_date",
        "rows",
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("nulls")) for f in RECORD_FIELDS])),
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f).cast("string").alias("value"),
                (F.lit(None).cast("int") if f in COORDINATE_FIELDS else F.length(F.col(f))).alias("len"),
            )
            for f in RECORD_FIELDS
        ]
    )
    values = views.select("snapshot_date", F.inline(entries)).where(F.col("value").isNotNull())
    per_value = values.groupBy("snapshot_date", "field", "value").agg(F.min("len").alias("len"))
    per_field = per_value.groupBy("snapshot_date", "field").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.min("len").alias("min_length"), F.max("len").alias("max_length")
    )
    joined = nulls.join(per_field, ["snapshot_date", "field"], "left")
    return joined.select(
        "snapshot_date",
        "field",
        "rows",
        F.col("nulls").cast("bigint"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def coordinate_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: records with complete, missing, half-missing, out-of-range,
    zero and text-served coordinates."""
    served = served_values(F.col("raw"), COORDINATE_FIELDS)
    extra = {
        "lon_text": is_string_in(served, "longitude"),
        "lat_text": is_string_in(served, "latitude"),
    }
    views = daily_view(read_landing(spark, source_dir), extra=extra)
    lon, lat = F.col("longitude"), F.col("latitude")
    complete = lon.isNotNull() & lat.isNotNull()
    return views.groupBy("snapshot_date").agg(
        F.count_if(complete).alias("complete"),
        F.count_if(lon.isNull() & lat.isNull()).alias("missing_both"),
        F.count_if(lon.isNull() != lat.isNull()).alias("missing_one"),
        F.count_if(complete & ((F.abs(lat) > 90) | (F.abs(lon) > 180))).alias("out_of_range"),
        F.count_if(complete & (lat == 0) & (lon == 0)).alias("zero_point"),
        F.count_if(F.col("lon_text") | F.col("lat_text")).alias("text_coordinates"),
    )


def website_host_counts(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Breweries per website host on a day."""
    view = day_view(spark, source_dir, day)
    hosts = view.select(KEY, website_host(F.col("website_url")).alias("host")).where(F.col("host").isNotNull())
    return hosts.groupBy("host").agg(F.count_distinct(KEY).alias("breweries"))


def shared_phones(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Phone numbers (digits only) held by two or more breweries on a day."""
    view = day_view(spark, source_dir, day)
    phones = view.select(KEY, phone_digits(F.col("phone")).alias("phone")).where(F.col("phone").isNotNull())
    grouped = phones.groupBy("phone").agg(
        F.count_distinct(KEY).alias("breweries"), F.sort_array(F.collect_set(KEY)).alias("ids")
    )
    return grouped.where(F.col("breweries") >= 2)


def top_cities(spark: SparkSession, source_dir: str, day=None, k: int = 10) -> DataFrame:
    """The ``k`` (country, city) groups with most breweries on a day. The
    limit is the report itself: a bounded top-k, not a row cap."""
    view = day_view(spark, source_dir, day)
    groups = (
        view.select(left_trim(F.col("country")).alias("country"), "city")
        .where(F.col("country").isNotNull() & F.col("city").isNotNull())
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("breweries"))
    )
    top = groups.orderBy(F.desc("breweries"), "country", "city").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("breweries"), "country", "city"))
    return top.select(rank.cast("int").alias("rank"), "country", "city", "breweries")


def state_mismatch(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Records of a day whose state is missing or differs from state_province."""
    view = day_view(spark, source_dir, day)
    bad = F.col("state").isNull() | F.col("state_province").isNull() | (F.col("state") != F.col("state_province"))
    return view.where(bad).select(KEY, "state", "state_province")


def postal_code_patterns(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """Postal code shapes (digits as 9, letters as A) per trimmed country."""
    view = day_view(spark, source_dir, day)
    return view.groupBy(
        left_trim(F.col("country")).alias("country"), postal_pattern(F.col("postal_code")).alias("pattern")
    ).agg(F.count(F.lit(1)).alias("records"))


# Reference SQL (DuckDB); per-day statements use the latest snapshot day.
_LATEST = (
    "WITH " + sql.daily_views_cte("v0") + f", v AS (SELECT * FROM v0 WHERE snapshot_date = "
    f"(SELECT max({sql.SNAPSHOT_DATE}) FROM landing_records)) "
)
_HOST = (
    "CASE WHEN contains(website_url, '://') AND "
    "regexp_replace(lower(regexp_extract(website_url, '://([^/:?#]*)', 1)), '^www\\.', '') <> '' THEN "
    "regexp_replace(lower(regexp_extract(website_url, '://([^/:?#]*)', 1)), '^www\\.', '') END"
)
WEBSITE_HOST_COUNTS_SQL = (
    _LATEST + f", h AS (SELECT id, {_HOST} AS host FROM v) "
    "SELECT host, count(DISTINCT id) AS breweries FROM h WHERE host IS NOT NULL GROUP BY host"
)
SHARED_PHONES_SQL = (
    _LATEST + ", p AS (SELECT id, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone FROM v) "
    "SELECT phone, count(DISTINCT id) AS breweries, list_sort(list(DISTINCT id)) AS ids FROM p "
    "WHERE phone IS NOT NULL GROUP BY phone HAVING count(DISTINCT id) >= 2"
)
TOP_CITIES_SQL = (
    _LATEST + f", g AS (SELECT {sql.left_trim('country')} AS country, city, count(*) AS breweries FROM v "
    "WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2) "
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY breweries DESC, country, city) AS INTEGER) AS rank, "
    "country, city, breweries FROM g) WHERE rank <= 10"
)
STATE_MISMATCH_SQL = (
    _LATEST + "SELECT id, state, state_province FROM v WHERE state IS NULL OR state_province IS NULL "
    "OR state <> state_province"
)
_ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
POSTAL_CODE_PATTERNS_SQL = (
    _LATEST + f"SELECT {sql.left_trim('country')} AS country, "
    f"translate(postal_code, '0123456789{_ASCII_LETTERS}', '{'9' * 10}{'A' * len(_ASCII_LETTERS)}') AS pattern, "
    "count(*) AS records FROM v GROUP BY 1, 2"
)
_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT snapshot_date, '{f}' AS field, CAST({f} AS VARCHAR) AS value, "
    + ("NULL" if f in COORDINATE_FIELDS else f"length({f})")
    + " AS len FROM v"
    for f in RECORD_FIELDS
)
COLUMN_PROFILE_SQL = (
    "WITH " + sql.daily_views_cte("v") + f", u AS ({_PROFILE_ROWS}) "
    "SELECT snapshot_date, field, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls, "
    "count(DISTINCT value) AS distinct_values, CAST(min(len) AS INTEGER) AS min_length, "
    "CAST(max(len) AS INTEGER) AS max_length FROM u GROUP BY 1, 2"
)
COORDINATE_VALIDITY_SQL = (
    "WITH " + sql.daily_views_cte("v") + ", t AS (SELECT v.*, coalesce(json_type(r.raw, '$.longitude') = 'VARCHAR' "
    "OR json_type(r.raw, '$.latitude') = 'VARCHAR', false) AS text_coord FROM v JOIN (SELECT DISTINCT "
    f"{sql.SNAPSHOT_DATE} AS snapshot_date, feed_id, page, pos, raw FROM landing_records WHERE "
    f"{sql.IS_SNAPSHOT_NAME}) r USING (snapshot_date, feed_id, page, pos)) "
    "SELECT snapshot_date, count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL) AS complete, "
    "count(*) FILTER (WHERE longitude IS NULL AND latitude IS NULL) AS missing_both, "
    "count(*) FILTER (WHERE (longitude IS NULL) <> (latitude IS NULL)) AS missing_one, "
    "count(*) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND (abs(latitude) > 90 "
    "OR abs(longitude) > 180)) AS out_of_range, count(*) FILTER (WHERE latitude = 0 AND longitude = 0) "
    "AS zero_point, count(*) FILTER (WHERE text_coord) AS text_coordinates FROM t GROUP BY 1"
)
