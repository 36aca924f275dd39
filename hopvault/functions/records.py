"""Parsing of landed JSON record text.

A landed row holds the record as served. It is parseable when it is a JSON
object. String fields are taken as served (no trimming, case kept); a JSON
number in a string field becomes its JSON text; absent and null keys give
null; coordinates become doubles from a JSON number or from a string that
reads as a number, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopvault.schema import COORDINATE_FIELDS, RECORD_FIELDS, raw_text_schema


def with_fields(df: DataFrame, fields: tuple[str, ...] = RECORD_FIELDS, ok: str | None = "is_object") -> DataFrame:
    """``df`` plus the typed ``fields`` of its ``raw`` column and, when ``ok``
    is given, a flag column of that name telling whether ``raw`` is an object.

    The record text is parsed once per row: the parsed struct is unpacked
    through a one-element ``inline``. Reading the fields straight off
    ``from_json`` lets the optimizer split it into one pruned parse per
    field, which parses every record once per field instead.
    """
    flag = [is_object(F.col("raw")).alias(ok)] if ok else []
    if len(fields) == 1:
        return df.select("*", *flag, *parse_record(F.col("raw"), fields))
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    out = df.select("*", *flag, F.inline(F.array(F.from_json(F.col("raw"), schema))))
    for f in fields:
        if f in COORDINATE_FIELDS:
            out = out.withColumn(f, as_number(F.col(f)))
    return out


def is_object(raw: Column) -> Column:
    """True when the text parses as a JSON object, else false (never null).

    ``json_object_keys`` stops reading after the object, so the text must also
    be a single value.
    """
    return F.coalesce(F.json_object_keys(raw).isNotNull() & is_single_value(raw), F.lit(False))


def is_single_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing else: put into a list
    before a further element, it must make a list of two."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def as_number(text: Column) -> Column:
    """The double that a number in JSON notation stands for; null for any
    other text, such as ``NaN`` or ``1.5d``."""
    return F.when(text.rlike(r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))


def record_keys(raw: Column) -> Column:
    """Keys of a JSON object in the order served; null when not an object."""
    return F.json_object_keys(raw)


def parse_record(raw: Column, fields: tuple[str, ...] = RECORD_FIELDS) -> list[Column]:
    """Typed columns for ``fields`` of a JSON object record; meant for one
    field or a few (see ``with_fields`` for whole records)."""
    parsed = F.from_json(raw, raw_text_schema())
    out = []
    for f in fields:
        value = parsed.getField(f)
        if f in COORDINATE_FIELDS:
            value = as_number(value)
        out.append(value.alias(f))
    return out


def json_kind(raw: Column, field: str) -> Column:
    """JSON type of one top-level field: STRING, BIGINT, DECIMAL(..), VOID for
    JSON null, OBJECT<..>, ARRAY<..>, BOOLEAN; null when absent or unparseable.
    """
    value = F.try_variant_get(F.try_parse_json(raw), f"$.{field}", "variant")
    return F.schema_of_variant(value)


def is_json_string(raw: Column, field: str) -> Column:
    """True when the field is present and holds a JSON string."""
    return F.coalesce(json_kind(raw, field) == F.lit("STRING"), F.lit(False))
