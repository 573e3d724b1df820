"""Strict JSON decoding shared by the message topics.

Spark's JSON parser accepts text after the document and single quotes.  Here a
text counts as JSON only when it is exactly one standard document; a key that
repeats inside an object is allowed, and its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false"}


def _documents(text: Column, schema: str) -> Column:
    """The text read as the inside of an array, which anything left over breaks."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", _STRICT)


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON document; false for null."""
    return F.coalesce(F.size(_documents(text, "string")) == 1, F.lit(False))


def strict_json(text: Column, schema: str) -> Column:
    """The document decoded with ``schema``, or null when the text is not JSON."""
    found = _documents(text, schema)
    return F.when(F.size(found) == 1, F.get(found, 0))
