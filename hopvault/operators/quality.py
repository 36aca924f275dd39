"""Data-quality checks over landed snapshot rows.

Every check is an aggregation grouped by ``snapshot_date``, so one job checks
any number of days. Rows are landed rows of snapshot files, with ``raw``; copies
count once. They are told apart only after each row is reduced to what the check
needs, so no record text is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopvault.functions.records import is_object, record_keys, with_fields
from hopvault.lake import materialize
from hopvault.schema import BREWERY_TYPES, RECORD_FIELDS, REQUIRED_TEXT_FIELDS
from hopvault.sources.landing import POSITION

GATE_CHECKS = (
    (1, "payload_array", None),
    (2, "required_keys", None),
    (3, "field_types", None),
    (4, "unique_key", "id"),
    (5, "type_domain", "brewery_type"),
    (6, "row_count", None),
    (7, "name_not_null", "name"),
)


def served_values(raw: Column, fields: tuple[str, ...] = REQUIRED_TEXT_FIELDS) -> Column:
    """``fields`` of a record with their JSON types. Fields are read one by
    one, so a key that a record repeats spoils no other field; its last value counts."""
    return F.from_json(raw, ", ".join(f"{field} variant" for field in fields))


def is_string_in(record: Column, field: str) -> Column:
    """True when the parsed record holds ``field`` as a JSON string."""
    kind = F.schema_of_variant(record.getField(field))
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def once(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """The day, position and ``columns`` of every landed row, copies left out."""
    return rows.select("snapshot_date", *POSITION, F.xxhash64("raw").alias("text_key"), *columns).distinct()


def with_checks_input(rows: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Landed rows once each, with ``ok`` (is a JSON object) and typed ``fields``."""
    return once(with_fields(rows.select("snapshot_date", *POSITION, "raw"), fields, ok="ok"), "ok", *fields)


def _faults(rows: DataFrame, faults: Column, names: tuple[str, ...], name_col: str, value_col: str) -> DataFrame:
    """Per day and name, the rows whose list of ``faults`` holds the name."""
    found = once(rows, faults.alias("faults"))
    wide = found.groupBy("snapshot_date").agg(*(F.count_if(F.array_contains("faults", name)).alias(name) for name in names))
    return _unpivot(wide, names, name_col, value_col)


def missing_keys(rows: DataFrame) -> DataFrame:
    """(snapshot_date, key_name, missing): parseable rows lacking each key."""
    lacking = F.array_except(F.array(*map(F.lit, RECORD_FIELDS)), record_keys(F.col("raw")))
    return _faults(rows, F.when(is_object(F.col("raw")), lacking), RECORD_FIELDS, "key_name", "missing")


def field_type_violations(rows: DataFrame) -> DataFrame:
    """(snapshot_date, field, violations): parseable rows where a required text
    field is absent, null or not a JSON string."""
    parsed = rows.withColumn("record", served_values(F.col("raw")))
    wrong = F.array_compact(F.array(*(F.when(~is_string_in(F.col("record"), name), F.lit(name)) for name in REQUIRED_TEXT_FIELDS)))
    return _faults(parsed, F.when(is_object(F.col("raw")), wrong), REQUIRED_TEXT_FIELDS, "field", "violations")


def _unpivot(wide: DataFrame, names: tuple[str, ...], name_col: str, value_col: str) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast("bigint").alias(value_col)) for n in names])
    return wide.select("snapshot_date", F.inline(entries))


def repeated_ids(rows: DataFrame) -> DataFrame:
    """(snapshot_date, id, copies) for ids at two or more distinct positions."""
    ids = with_checks_input(rows, ("id",)).where(F.col("ok") & F.col("id").isNotNull())
    counted = ids.groupBy("snapshot_date", "id").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


def type_domain_problems(rows: DataFrame) -> DataFrame:
    """(snapshot_date, label, problem, records): labels outside the allowed set
    ('unknown', null and absent together as a null label) and allowed labels
    with no rows that day ('missing', 0)."""
    parsed = with_checks_input(rows, ("brewery_type",))
    days = parsed.select("snapshot_date").distinct()
    counts = (
        parsed.where(F.col("ok"))
        .groupBy("snapshot_date", F.col("brewery_type").alias("label"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    allowed = F.col("label").isin(*BREWERY_TYPES)
    unknown = counts.where(F.col("label").isNull() | ~allowed).select(
        "snapshot_date", "label", F.lit("unknown").alias("problem"), "records"
    )
    expected = days.select("snapshot_date", F.explode(F.array(*[F.lit(t) for t in BREWERY_TYPES])).alias("label"))
    missing = expected.join(counts.where(allowed), ["snapshot_date", "label"], "left_anti").select(
        "snapshot_date", "label", F.lit("missing").alias("problem"), F.lit(0).cast("bigint").alias("records")
    )
    return unknown.unionByName(missing)


def name_nulls(rows: DataFrame) -> DataFrame:
    """(snapshot_date, null_names, empty_names) over parseable rows."""
    parsed = with_checks_input(rows, ("name",))
    return parsed.groupBy("snapshot_date").agg(
        F.count_if(F.col("ok") & F.col("name").isNull()).alias("null_names"),
        F.count_if(F.col("ok") & (F.col("name") == F.lit(""))).alias("empty_names"),
    )


def day_announced(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """(snapshot_date, announced): the sum of the day's announced feed totals,
    null when a feed with landed rows has no usable total."""
    landed = rows.select("snapshot_date", "feed_id").distinct().withColumn("landed", F.lit(True))
    announced = totals.select(F.col("run_date").alias("snapshot_date"), "feed_id", "announced")
    feeds = landed.join(announced, ["snapshot_date", "feed_id"], "full_outer")
    return feeds.groupBy("snapshot_date").agg(
        F.when(
            F.count_if(F.col("landed") & F.col("announced").isNull()) == 0,
            F.coalesce(F.sum("announced"), F.lit(0)),
        )
        .cast("bigint")
        .alias("announced")
    )


def row_counts(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """(snapshot_date, records, announced, difference) per snapshot day."""
    records = once(rows).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("records"))
    joined = records.join(day_announced(rows, totals), "snapshot_date", "left")
    return joined.select(
        "snapshot_date", "records", "announced", (F.col("records") - F.col("announced")).alias("difference")
    )


def gate_report(rows: DataFrame, totals: DataFrame, domain: str = "equal", days: list[dt.date] | None = None) -> DataFrame:
    """The seven landing checks per snapshot day, in order, with the first
    failing check of the day on every row.

    ``rows`` are landed rows of any number of days; ``totals`` the
    announced totals per (run_date, feed_id). With ``domain="equal"`` the
    observed labels must be exactly the thirteen (a label never seen fails);
    with ``domain="subset"`` only labels outside the thirteen fail. Each of
    ``days`` is reported even if nothing landed for it: its labels are then
    all unseen.
    """
    if domain not in ("equal", "subset"):
        raise ValueError("domain must be 'equal' or 'subset'")
    parsed = materialize(with_checks_input(rows, ("id", "name", "brewery_type")))
    first = rows.groupBy("snapshot_date").agg(F.min_by(F.col("raw"), F.struct(*POSITION)).alias("first_raw"))
    base = parsed.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("ok")).alias("not_object"),
        F.count_if(F.col("ok") & F.col("id").isNotNull()).alias("keyed_rows"),
        F.count_if(F.col("ok") & F.col("name").isNull()).alias("null_names"),
    )
    distinct_ids = (
        parsed.where(F.col("ok") & F.col("id").isNotNull())
        .select("snapshot_date", "id")
        .distinct()
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    labels = parsed.where(F.col("ok")).select("snapshot_date", "brewery_type").distinct()
    allowed = F.col("brewery_type").isin(*BREWERY_TYPES)
    label_problems = labels.groupBy("snapshot_date").agg(
        (
            F.count_if(F.col("brewery_type").isNull() | ~allowed)
            + (
                F.lit(len(BREWERY_TYPES)) - F.count_if(F.coalesce(allowed, F.lit(False)))
                if domain == "equal"
                else F.lit(0)
            )
        ).alias("domain")
    )
    keys = F.when(is_object(F.col("first_raw")), record_keys(F.col("first_raw")))
    present = F.size(F.array_intersect(F.coalesce(keys, F.array().cast("array<string>")), F.array(*[F.lit(k) for k in RECORD_FIELDS])))
    v = served_values(F.col("first_raw"))
    wrong_types = sum(
        (F.when(is_string_in(v, f), 0).otherwise(1) for f in REQUIRED_TEXT_FIELDS), F.lit(0)
    )
    joined = (
        base.join(first, "snapshot_date")
        .join(distinct_ids, "snapshot_date", "left")
        .join(label_problems, "snapshot_date", "left")
        .join(day_announced(parsed, totals), "snapshot_date", "left")
    )
    if days:
        requested = rows.sparkSession.createDataFrame([(day,) for day in days], "snapshot_date date")
        announced = totals.groupBy(F.col("run_date").alias("snapshot_date")).agg(F.sum("announced").alias("expected"))
        joined = requested.join(joined, "snapshot_date", "left").join(announced, "snapshot_date", "left")
        joined = joined.withColumn("announced", F.when(F.col("rows").isNull(), F.col("expected")).otherwise(F.col("announced")))
        joined = joined.fillna(0, ["rows", "not_object", "keyed_rows", "null_names"])
    empty = F.col("rows") == 0
    values = {
        1: F.col("not_object"),
        2: F.when(empty, 0).otherwise(F.lit(len(RECORD_FIELDS)) - present),
        3: F.when(empty, 0).otherwise(wrong_types),
        4: F.col("keyed_rows") - F.coalesce(F.col("distinct_ids"), F.lit(0)),
        5: F.coalesce(F.col("domain"), F.lit(len(BREWERY_TYPES) if domain == "equal" else 0)),
        6: F.abs(F.col("rows") - F.col("announced")),
        7: F.col("null_names"),
    }
    entries = F.array(
        *[
            F.struct(
                F.lit(order).alias("check_order"),
                F.lit(name).alias("check"),
                F.lit(column).cast("string").alias("column"),
                values[order].cast("bigint").alias("violations"),
            )
            for order, name, column in GATE_CHECKS
        ]
    )
    report = joined.select("snapshot_date", F.inline(entries)).withColumn(
        "passed", F.coalesce(F.col("violations") == 0, F.lit(False))
    )
    day = Window.partitionBy("snapshot_date")
    failing = F.when(~F.col("passed"), F.struct("check_order", "check"))
    return report.withColumn("first_failure", F.min(failing).over(day).getField("check"))


class GateFailure(RuntimeError):
    """A landing check failed; the load stops before any bronze write."""


def enforce(report: DataFrame) -> None:
    """Raise ``GateFailure`` naming the first failing check (of each day,
    when the report covers several)."""
    day = ["snapshot_date"] if "snapshot_date" in report.columns else []
    failed = report.where(F.col("first_failure").isNotNull()).select(*day, "first_failure").distinct()
    rows = failed.orderBy(*day, "first_failure").limit(20).collect()
    if rows:
        raise GateFailure(
            "landing checks failed: "
            + ", ".join((f"{r['snapshot_date']}: " if day else "") + r["first_failure"] for r in rows)
        )
