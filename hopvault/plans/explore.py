"""Exploring one day's typed records: filter, count, scatter, value counts,
histograms, sorting and paging.

Every job reads the typed snapshot of ``day`` (default: the latest landed
snapshot day); repeated ids stay. Conditions are SQL boolean expressions over
the typed columns; blank ones are skipped and a row is kept when every
condition is true (null counts as false).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopvault import ledger
from hopvault.functions.dates import as_date
from hopvault.lake import job_root, source_id, write_table
from hopvault.operators.ranking import with_position
from hopvault.plans import sql
from hopvault.schema import COORDINATE_FIELDS, PAGE_SIZE, RECORD_FIELDS, TEXT_FIELDS
from hopvault.sources.landing import POSITION, latest_snapshot_day, read_landing, snapshot_rows, typed_rows

TYPED_COLUMNS = (*POSITION, *RECORD_FIELDS)
HISTOGRAM_BINS = 100


class ConditionError(ValueError):
    """A caller condition does not parse or names an unknown column."""


def typed_day(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    landing = read_landing(spark, source_dir)
    d = as_date(day) or latest_snapshot_day(landing)
    return typed_rows(snapshot_rows(landing, [d])).select(*TYPED_COLUMNS)


def apply_conditions(df: DataFrame, conditions: Sequence[str] | str | None) -> DataFrame:
    """Keep rows where every non-blank condition is true."""
    if isinstance(conditions, str):
        conditions = [conditions]
    for cond in conditions or ():
        if cond is None or not cond.strip():
            continue
        try:
            df = df.where(F.expr(cond))
        except (AnalysisException, ParseException) as exc:
            raise ConditionError(f"bad condition {cond!r}: {exc}") from exc
    return df


def filter_by_conditions(spark: SparkSession, source_dir: str, day=None, conditions=()) -> DataFrame:
    """A day's typed records satisfying every condition."""
    return apply_conditions(typed_day(spark, source_dir, day), conditions)


def filtered_row_count(spark: SparkSession, source_dir: str, day=None, conditions=()) -> DataFrame:
    """One row: n, the number of a day's typed records meeting the conditions."""
    return filter_by_conditions(spark, source_dir, day, conditions).agg(F.count(F.lit(1)).alias("n"))


def scatter_coordinates(spark: SparkSession, source_dir: str, day=None, conditions=()) -> DataFrame:
    """(longitude, latitude) pairs of the kept records; pairs with a null dropped."""
    kept = filter_by_conditions(spark, source_dir, day, conditions)
    return kept.select(*POSITION, "id", "longitude", "latitude").na.drop(subset=["longitude", "latitude"])


def column_value_counts(spark: SparkSession, source_dir: str, day=None, column: str = "country") -> DataFrame:
    """Rows per distinct non-null value of a text column, with its rank in
    code-point order."""
    if column not in TEXT_FIELDS:
        raise ValueError(f"not a text column: {column!r}")
    values = typed_day(spark, source_dir, day).where(F.col(column).isNotNull())
    counts = values.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = with_position(counts, [F.col("value")], "ordinal")
    return ranked.select("ordinal", "value", "n")


def numeric_histogram(spark: SparkSession, source_dir: str, day=None, column: str = "longitude") -> DataFrame:
    """100 equal-width bins from the minimum to the maximum of a coordinate;
    a constant column is widened by 0.5 each way; the last bin holds the
    maximum. Empty bins are listed with n = 0; no values give no rows. Null
    and NaN values are left out."""
    if column not in COORDINATE_FIELDS:
        raise ValueError(f"not a numeric column: {column!r}")
    values = (
        typed_day(spark, source_dir, day)
        .select(F.col(column).alias("x"))
        .where(F.col("x").isNotNull() & ~F.isnan(F.col("x")))
    )
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo0, hi0 = float(bounds["lo"]), float(bounds["hi"])
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    width = (hi0 - lo0) / HISTOGRAM_BINS
    bin_of = F.least(F.lit(HISTOGRAM_BINS - 1), F.floor((F.col("x") - F.lit(lo0)) / F.lit(width))).cast("int")
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(HISTOGRAM_BINS).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo0) + F.col("bin") * F.lit(width)).alias("lo"),
        (F.lit(lo0) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def sort_order(column: str, descending: bool) -> list[Column]:
    if column not in TYPED_COLUMNS:
        raise ValueError(f"unknown sort column: {column!r}")
    first = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    return [first, F.col("id").asc_nulls_last(), *[F.col(c).asc() for c in POSITION]]


def sorted_rows(
    spark: SparkSession, source_dir: str, day=None, conditions=(), column: str = "name", descending: bool = False
) -> DataFrame:
    """The kept records in sort order (nulls last either way), with their
    1-based position; ties break by id, then feed, page and pos."""
    kept = filter_by_conditions(spark, source_dir, day, conditions)
    ranked = with_position(kept, sort_order(column, descending))
    return ranked.select("position", *TYPED_COLUMNS)


ORDERS = "sort_column string, folder string"
#: Pages that one part of a stored order holds.
PART_PAGES = 1000


def browse_root(spark: SparkSession, source_dir: str, lake_root: str | None) -> str:
    return job_root(spark, "browse_order", lake_root, source=source_id(source_dir))


def stored_browse_order(spark: SparkSession, source_dir: str, column: str = "name", lake_root: str | None = None) -> DataFrame:
    """Store the records of all landed days sorted by ``column``, in numbered pages
    of 50 rows, and return them. Nulls come last; ties go by day and source position.
    The order is stored in parts of many pages, so ``open_page`` reads one part."""
    if column not in RECORD_FIELDS:
        raise ValueError(f"unknown sort column: {column!r}")
    rows = typed_rows(snapshot_rows(read_landing(spark, source_dir)))
    placed = with_position(rows, [F.col(column).asc_nulls_last(), F.col("snapshot_date"), *map(F.col, POSITION)])
    page = F.floor((F.col("position") - 1) / PAGE_SIZE)
    paged = placed.select((page + 1).alias("view_page"), ((F.col("position") - 1) % PAGE_SIZE + 1).cast("int").alias("view_row"), "snapshot_date", *POSITION, *RECORD_FIELDS)
    root = browse_root(spark, source_dir, lake_root)
    folder = ledger.new_folder(root)
    write_table(paged.withColumn("part", page_part(F.col("view_page"))), folder, partition_by=("part",), order_by=("view_page", "view_row"))
    ledger.append(spark, f"{root}/orders", ORDERS, (column, folder))
    return spark.read.parquet(folder).drop("part")


def page_part(page: Column) -> Column:
    return F.floor((page - 1) / PART_PAGES).cast("long")


def open_page(spark: SparkSession, source_dir: str, page: int, column: str = "name", lake_root: str | None = None) -> DataFrame:
    """The rows of one page of a stored order, in order; only its part is read."""
    orders = ledger.latest(spark, f"{browse_root(spark, source_dir, lake_root)}/orders", ORDERS, "sort_column")
    stored = orders.where(F.col("sort_column") == column).first()
    if stored is None:
        raise LookupError(f"no order by {column} is stored")
    rows = spark.read.parquet(stored.folder).where((F.col("part") == (page - 1) // PART_PAGES) & (F.col("view_page") == page))
    return rows.drop("part").orderBy("view_row")


def row_page(
    spark: SparkSession,
    source_dir: str,
    day=None,
    conditions=(),
    column: str = "name",
    descending: bool = False,
    offset: int = 0,
    count: int = 50,
) -> DataFrame:
    """Rows at positions offset+1 to offset+count of ``sorted_rows``, without
    sorting the rest: every task keeps its first rows only. Each call reads the day
    anew; ``stored_browse_order`` serves paging through many pages."""
    if offset < 0 or count < 0:
        raise ValueError("offset and count must not be negative")
    order = sort_order(column, descending)
    page = filter_by_conditions(spark, source_dir, day, conditions).orderBy(*order).offset(offset).limit(count)
    place = F.row_number().over(Window.orderBy(*order)) + F.lit(offset).cast("long")
    return page.select(place.alias("position"), *TYPED_COLUMNS)


_TYPED_LATEST = "WITH " + sql.snapshot_cte("t", sql.LATEST_FILE) + " "
FILTER_BY_CONDITIONS_SQL = _TYPED_LATEST + "SELECT * FROM t"
FILTERED_ROW_COUNT_SQL = _TYPED_LATEST + "SELECT count(*) AS n FROM t"
SCATTER_COORDINATES_SQL = (
    _TYPED_LATEST + "SELECT feed_id, page, pos, id, longitude, latitude FROM t "
    "WHERE longitude IS NOT NULL AND latitude IS NOT NULL"
)
COLUMN_VALUE_COUNTS_SQL = (
    _TYPED_LATEST + "SELECT row_number() OVER (ORDER BY country) AS ordinal, country AS value, n FROM "
    "(SELECT country, count(*) AS n FROM t WHERE country IS NOT NULL GROUP BY 1)"
)
NUMERIC_HISTOGRAM_SQL = (
    _TYPED_LATEST + ", b AS (SELECT CASE WHEN min(longitude) = max(longitude) THEN min(longitude) - 0.5 "
    "ELSE min(longitude) END AS lo0, CASE WHEN min(longitude) = max(longitude) THEN max(longitude) + 0.5 "
    "ELSE max(longitude) END AS hi0 FROM t WHERE longitude IS NOT NULL), "
    "w AS (SELECT lo0, (hi0 - lo0) / 100 AS width FROM b WHERE lo0 IS NOT NULL), "
    "c AS (SELECT CAST(least(99, floor((longitude - lo0) / width)) AS INTEGER) AS bin, count(*) AS n "
    "FROM t, w WHERE longitude IS NOT NULL GROUP BY 1) "
    "SELECT CAST(r.bin AS INTEGER) AS bin, lo0 + r.bin * width AS lo, lo0 + (r.bin + 1) * width AS hi, "
    "coalesce(c.n, 0) AS n FROM (SELECT range AS bin FROM range(100)) r CROSS JOIN w LEFT JOIN c ON c.bin = r.bin"
)
SORTED_ROWS_SQL = (
    _TYPED_LATEST + "SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, id ASC NULLS LAST, feed_id, page, pos) "
    "AS position, * FROM t"
)
ROW_PAGE_SQL = "SELECT * FROM (" + SORTED_ROWS_SQL + ") WHERE position BETWEEN 1 AND 50"
STORED_BROWSE_ORDER_SQL = (
    "WITH " + sql.all_snapshots_cte("t") + ", o AS (SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, snapshot_date, "
    "feed_id, page, pos) - 1 AS place, * FROM t) SELECT place // 50 + 1 AS view_page, CAST(place % 50 + 1 AS INTEGER) AS view_row, "
    "* EXCLUDE (place) FROM o"
)
