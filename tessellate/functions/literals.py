"""Typing text literals: decimal numbers, whole numbers and map points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal after trimming blanks: optional sign, digits, optional
# fraction, optional exponent.  '', '~', 'No data' and '12,345' do not match.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_literal(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; false for null."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def numeric_literal(c: Column | str) -> Column:
    """The literal as a double when it is a decimal number, else null."""
    return F.when(is_decimal_literal(c), F.trim(_col(c)).cast("double"))


def whole_number(c: Column | str) -> Column:
    """Trimmed text read as a whole number (bigint); null when blank or not whole."""
    return F.trim(_col(c)).try_cast("bigint")


def geo_point(lat: Column | str, lon: Column | str) -> Column:
    """``"lat,lon"`` text of a map point in shortest decimal form; null if either is null."""
    return F.concat(_col(lat).cast("string"), F.lit(","), _col(lon).cast("string"))
