"""Bronze merge, silver star split and gold counts.

Bronze keeps every key of the baseline and the current snapshot once: the
current values for current keys, the baseline values (soft-deleted) for
vanished ones, and a status per row. Silver splits bronze into a fact with
integer type codes and three dimensions; gold counts the rejoined star per
country and type label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopvault.functions.text import left_trim
from hopvault.schema import (
    ADDITIONAL_COLUMNS,
    ADDRESS_COLUMNS,
    BREWERY_TYPES,
    CHANGE_DELETED,
    CHANGE_UPDATED,
    KEY,
    RECORD_FIELDS,
    STATUS_DELETED,
    STATUS_OK,
    STATUS_UPDATED,
    VALUE_FIELDS,
)

BRONZE_COLUMNS = (*RECORD_FIELDS, "status")


class UnknownLabelError(ValueError):
    """A type label outside the fixed code list reached the star model."""


def bronze_rows(diff: DataFrame) -> DataFrame:
    """Bronze rows from a diff: latest values, soft deletes, status, and the
    country trimmed on the left after the diff (so whitespace-only changes
    still count as updates)."""
    values = F.when(F.col("new").isNotNull(), F.col("new")).otherwise(F.col("old"))
    status = (
        F.when(F.col("change_type") == CHANGE_DELETED, F.lit(STATUS_DELETED))
        .when(F.col("change_type") == CHANGE_UPDATED, F.lit(STATUS_UPDATED))
        .otherwise(F.lit(STATUS_OK))
    )
    out = diff.select(KEY, values.alias("v"), status.alias("status"))
    cols = []
    for f in VALUE_FIELDS:
        c = F.col(f"v.{f}")
        cols.append((left_trim(c) if f == "country" else c).alias(f))
    return out.select(KEY, *cols, "status").select(*BRONZE_COLUMNS)


def type_dimension(spark: SparkSession) -> DataFrame:
    """The fixed code-to-label dimension, all thirteen pairs, used or not."""
    return spark.createDataFrame(
        [(code, label) for code, label in enumerate(BREWERY_TYPES)], "type_id int, brewery_type string"
    )


def type_code(label):
    """Integer code of a type label (exact text); null for null and unknown."""
    pairs = []
    for code, name in enumerate(BREWERY_TYPES):
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), label)


def unknown_labels(bronze: DataFrame, limit: int = 10) -> list[str]:
    """Up to ``limit`` distinct non-null labels outside the code list."""
    bad = bronze.where(F.col("brewery_type").isNotNull() & ~F.col("brewery_type").isin(*BREWERY_TYPES))
    return [r[0] for r in bad.select("brewery_type").distinct().limit(limit).collect()]


def require_known_labels(bronze: DataFrame) -> None:
    labels = unknown_labels(bronze)
    if labels:
        raise UnknownLabelError("unknown brewery_type label(s): " + ", ".join(repr(x) for x in labels))


def fact_table(bronze: DataFrame) -> DataFrame:
    """id, name, country, brewery_type (as code), status; one row per bronze row."""
    return bronze.select(
        KEY, "name", "country", type_code(F.col("brewery_type")).cast("int").alias("brewery_type"), "status"
    )


def address_dimension(bronze: DataFrame) -> DataFrame:
    return bronze.select(*ADDRESS_COLUMNS)


def additional_dimension(bronze: DataFrame) -> DataFrame:
    return bronze.select(*ADDITIONAL_COLUMNS)


def gold_counts(fact: DataFrame, address: DataFrame, types: DataFrame, include_deleted: bool = True) -> DataFrame:
    """Breweries per (country, type label), country taken from the address
    dimension. Null country or label is its own group; ids that are null are
    not counted. The type dimension is a fixed thirteen-row table, so it is
    broadcast; the address join is key-to-key and shuffles on id."""
    if not include_deleted:
        fact = fact.where(F.col("status") != STATUS_DELETED)
    rejoined = (
        fact.select(KEY, F.col("brewery_type").alias("type_code"))
        .join(address.select(KEY, "country"), KEY, "left")
        .join(F.broadcast(types), F.col("type_code") == F.col("type_id"), "left")
    )
    return rejoined.groupBy("country", "brewery_type").agg(F.count(KEY).alias("num_of_breweries"))


def star_rejoin(fact: DataFrame, address: DataFrame, additional: DataFrame, types: DataFrame) -> DataFrame:
    """Rejoin the fact with its three dimensions into the bronze layout."""
    wide = (
        fact.select(KEY, "name", F.col("brewery_type").alias("type_code"), "status")
        .join(address, KEY, "left")
        .join(additional, KEY, "left")
        .join(F.broadcast(types), F.col("type_code") == F.col("type_id"), "left")
    )
    return wide.select(*BRONZE_COLUMNS)
