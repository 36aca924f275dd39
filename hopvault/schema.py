"""Record layout of the brewery directory and of every lake layer.

The source serves flat JSON objects with sixteen fields, keyed by ``id``.
Everything else in the package is written against these names, so a change
of layout happens here only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The sixteen source fields, in the order the source serves them.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)
KEY = "id"
VALUE_FIELDS = RECORD_FIELDS[1:]
COORDINATE_FIELDS = ("longitude", "latitude")
TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if f not in COORDINATE_FIELDS)

# Fields that must be non-null JSON strings in a landed record.
REQUIRED_TEXT_FIELDS = ("id", "name", "brewery_type", "address_1", "city", "country", "state")

# The brewery type labels, in code order: a label's position is its integer
# code in the silver fact (beergarden 0 ... closed 12).
BREWERY_TYPES = (
    "beergarden",
    "location",
    "taproom",
    "micro",
    "nano",
    "regional",
    "brewpub",
    "large",
    "planning",
    "bar",
    "contract",
    "proprietor",
    "closed",
)
CLOSED_TYPE = "closed"

# The hand-kept fixed baseline snapshot.
BASELINE_DAY = dt.date(1900, 1, 1)

# Records per page of the paged source.
PAGE_SIZE = 50

# Characters stripped from the left of ``country``: the Unicode White_Space
# characters (tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space) and
# the information separators U+001C to U+001F.
LEFT_TRIM_CHARS = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def record_schema() -> T.StructType:
    """Typed record: text fields as strings, coordinates as doubles."""
    return T.StructType(
        [
            T.StructField(f, T.DoubleType() if f in COORDINATE_FIELDS else T.StringType())
            for f in RECORD_FIELDS
        ]
    )


def raw_text_schema() -> T.StructType:
    """Every field read as text; a non-string JSON value keeps its JSON text."""
    return T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])


# Star layout of the silver layer.
FACT_COLUMNS = ("id", "name", "country", "brewery_type", "status")
ADDRESS_COLUMNS = (
    "id",
    "country",
    "state",
    "state_province",
    "city",
    "postal_code",
    "address_1",
    "address_2",
    "address_3",
    "street",
)
ADDITIONAL_COLUMNS = ("id", "phone", "website_url", "latitude", "longitude")

STATUS_OK = "ok"
STATUS_UPDATED = "updated"
STATUS_DELETED = "deleted"

CHANGE_INSERTED = "inserted"
CHANGE_DELETED = "deleted"
CHANGE_UPDATED = "updated"
CHANGE_UNCHANGED = "unchanged"
