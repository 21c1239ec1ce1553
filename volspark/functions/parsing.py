"""Parsing of raw CSV text into typed columns.

All helpers return native Spark column expressions, so they stay inside
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from the edges of asset names: the Unicode White_Space
# property plus the ASCII file/group/record/unit separators, which Python's
# str.strip() also treats as white space.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_UTC_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"

# Text the cleaner gives an asset whose raw name is missing (pandas' str() of NaN).
MISSING_NAME = "nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text and case are kept."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def asset_key(c: Column | str) -> Column:
    """The asset key used by the cleaner: stripped name, 'nan' for a missing name."""
    c = _col(c)
    plain = [end.between("!", "~") for end in (F.substring(c, 1, 1), F.substring(c, -1, 1))]  # printable ASCII: nothing to strip
    return F.when(plain[0] & plain[1], c).otherwise(F.coalesce(strip_edges(c), F.lit(MISSING_NAME)))


def raw_asset_name(c: Column | str) -> Column:
    """The profiling name: raw text kept as is, 'nan' for a missing name."""
    return F.coalesce(_col(c), F.lit(MISSING_NAME))


def is_finite(c: Column | str) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    """Keep finite values; NaN and infinities become NULL."""
    c = _col(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)  # NaN is the greatest number; Spark computes ``c`` each time it is named


def parse_number(c: Column | str) -> Column:
    """Parse plain decimal text to double, infinite if it is too large; anything else becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_decimal(c: Column | str, keep_infinity: bool = False) -> Column:
    """Parse plain decimal text to double; anything else becomes NULL.

    With ``keep_infinity`` the exact texts ``inf`` and ``-inf`` become the
    infinities (profiling keeps them); otherwise every non-finite value is NULL.
    Java-style suffixes such as ``1d`` and thousands separators are rejected.
    """
    c = _col(c)
    parsed = parse_number(c)
    if keep_infinity:
        return (
            F.when(c == F.lit("inf"), F.lit(float("inf")))
            .when(c == F.lit("-inf"), F.lit(float("-inf")))
            .otherwise(parsed)
        )
    return finite_or_null(parsed)


def parse_date(c: Column | str) -> Column:
    """A valid YYYY-MM-DD calendar date, else NULL (2019-02-30 and 0000-00-00 are NULL)."""
    c = _col(c)
    d = F.when(c.rlike(ISO_DATE), c.try_cast("date"))
    return F.when(F.year(d) >= 1, d)


def parse_utc_timestamp(c: Column | str) -> Column:
    """ISO 8601 'YYYY-MM-DDTHH:MM:SS[.fraction]Z' as a UTC instant, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_TIMESTAMP), c.try_cast("timestamp"))


def positive_or_null(c: Column | str) -> Column:
    """Values at or below zero become NULL (volume and market cap are never <= 0)."""
    c = _col(c)
    return F.when(c > 0, c)


def safe_div(a: Column, b: Column) -> Column:
    """Division that yields NULL on a zero divisor or a non-finite result."""
    return finite_or_null(F.try_divide(a, b))
