"""Parsing CDN access lines.

A line is ``event_ms,domain,province,city,bytes,user_id,client_ip,longitude,
latitude``.  Fields are split on every comma (trailing empty fields count),
trimmed of spaces, and fields after the ninth are ignored.  A line is valid
when it has at least nine fields, ``event_ms`` is an integer from 0 to
``LATEST_MS`` (a time in other units is beyond it), ``bytes`` is an integer
>= 0, ``user_id`` is an integer and the domain is not empty.  Domains are
lower-cased so that case variants are one domain.

The parse is staged (split once, trim each field once, type once) so that
no expression is evaluated twice per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import strict_double, strict_long
from eventide.functions.rows import rows_where

PARSED_COLUMNS = ("event_ms", "domain", "province", "city", "bytes", "user_id",
                  "client_ip", "longitude", "latitude")

# Largest event time accepted, in epoch milliseconds (the year 9892).
LATEST_MS = 250_000_000_000_000

# Position of each field in the line.
_POSITION = {name: i for i, name in enumerate(PARSED_COLUMNS)}
_TYPED = {
    "event_ms": lambda c: strict_long(c), "domain": lambda c: F.lower(c), "bytes": lambda c: strict_long(c),
    "user_id": lambda c: strict_long(c), "longitude": lambda c: strict_double(c),
    "latitude": lambda c: strict_double(c),
}
# Fields the validity rule needs.
_CHECKED = ("event_ms", "domain", "bytes", "user_id")


def with_parsed_traffic(lines: DataFrame, fields: Sequence[str] = PARSED_COLUMNS,
                        keep: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """All lines with ``keep`` columns, the requested typed fields and a
    ``valid`` flag."""
    keep = list(keep)
    needed = list(dict.fromkeys([*_CHECKED, *fields]))
    split = lines.select(*keep, F.split(F.col(line_col), ",", -1).alias("_parts"))
    trimmed = split.select(*keep, F.size("_parts").alias("_n"), *[
        F.trim(F.get(F.col("_parts"), _POSITION[f])).alias(f"_t_{f}") for f in needed])
    typed = trimmed.select(*keep, "_n", *[
        _TYPED.get(f, lambda c: c)(F.col(f"_t_{f}")).alias(f) for f in needed])
    valid = ((F.col("_n") >= 9) & F.col("event_ms").between(0, LATEST_MS) & (F.col("bytes") >= 0)
             & F.col("user_id").isNotNull() & (F.length("domain") > 0))
    return typed.select(*keep, *fields, F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_traffic(lines: DataFrame, fields: Sequence[str] = PARSED_COLUMNS,
                  keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Valid lines only, with ``keep`` and the requested typed fields."""
    parsed = with_parsed_traffic(lines, fields=fields, keep=keep)
    return rows_where(parsed, "valid", [*keep, *fields])


def split_valid_invalid(lines: DataFrame, fields: Sequence[str] = PARSED_COLUMNS,
                        keep: Sequence[str] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantine of ``keep`` and the raw ``line``)."""
    keep = list(keep)
    parsed = with_parsed_traffic(lines, fields=fields, keep=[*keep, "line"])
    good = rows_where(parsed, "valid", [*keep, *fields])
    bad = rows_where(parsed, "valid", [*keep, "line"], negate=True)
    return good, bad
