"""Text normal forms used by the diff, the star model and the profiles.

All but ``casefold_text`` are built-in Spark expressions, so they stay inside
whole-stage code generation. Full Unicode case folding has no JVM-side
equivalent; it is an Arrow-batched pandas UDF meant for small distinct sets.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopvault.schema import LEFT_TRIM_CHARS

_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Java regex class matching any of the left-trim characters.
_SPACE_CLASS = "[" + "".join(f"\\u{ord(c):04x}" for c in LEFT_TRIM_CHARS) + "]"


def left_trim(value: Column) -> Column:
    """Remove leading Unicode White_Space and U+001C-U+001F; keep the rest."""
    return F.ltrim(value, F.lit(LEFT_TRIM_CHARS))


def spacing_normal_form(value: Column) -> Column:
    """Strip the trim characters at both ends and collapse inner runs to one space."""
    stripped = F.regexp_replace(value, f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")
    return F.regexp_replace(stripped, f"{_SPACE_CLASS}+", " ")


@F.pandas_udf(T.StringType())
def casefold_text(values: pd.Series) -> pd.Series:
    """Full Unicode case folding (``str.casefold``); null stays null."""
    return values.map(lambda v: v.casefold() if isinstance(v, str) else None)


def phone_digits(phone: Column) -> Column:
    """The phone with every non-ASCII-digit removed; empty or null gives null."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)


def website_host(url: Column) -> Column:
    """Host of a URL: after '://' up to '/', ':', '?' or '#', lower-cased, one
    leading 'www.' removed. Null for null or empty URLs, URLs without '://'
    and empty hosts."""
    host = F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(url.contains("://") & (F.length(host) > 0), host)


def postal_pattern(code: Column) -> Column:
    """Shape of a postal code: ASCII digits become 9, ASCII letters A."""
    return F.translate(code, _DIGITS + _LETTERS, "9" * len(_DIGITS) + "A" * len(_LETTERS))


def double_text(value: Column) -> Column:
    """A double as its shortest round-tripping decimal text.

    Spark prints small magnitudes in scientific notation (``1.0E-4``); those
    go through an exact decimal cast and lose their trailing zeros instead.
    """
    plain = value.cast("string")
    decimal = F.regexp_replace(
        F.regexp_replace(value.cast("decimal(38,30)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    return F.when(plain.contains("E") & (F.abs(value) < 1), decimal).otherwise(plain)
