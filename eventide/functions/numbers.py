"""Strict text-to-number rules shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number with optional exponent; words such as NaN do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strict_long(text: Column) -> Column:
    """``text`` as a bigint when it is an integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp, rounding toward minus infinity."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


# Calendar values in UTC computed from epoch numbers, so results do not
# depend on the session time zone.
_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int"))


# First and last millisecond of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; null beyond the years 1 to 9999."""
    day = F.floor(F.when(ms.between(_FIRST_MS, _LAST_MS), ms) / F.lit(86_400_000))
    return F.date_from_unix_date(day.cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros((F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US)).cast("bigint"))


def utc_day_text(ms: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """UTC date of epoch milliseconds as text (``yyyy-MM-dd`` or ``yyyyMMdd``)."""
    day = utc_date_of_ms(ms)
    if fmt == "yyyy-MM-dd":
        return day.cast("string")
    if fmt == "yyyyMMdd":
        return F.regexp_replace(day.cast("string"), "-", "")
    raise ValueError(f"unsupported format {fmt}")
