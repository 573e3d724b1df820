"""Tokenising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: commas and whitespace.
WORD_SEPARATORS = r"[,\s]+"
# Anything that is not an ASCII letter, digit or underscore.
NON_WORD = r"[^a-zA-Z0-9_]+"


def literal_pattern(separator: str) -> str:
    """A regular expression matching ``separator`` literally."""
    return r"\Q" + separator.replace(r"\E", r"\E\\E\Q") + r"\E"


def kept_tokens(line: Column, pattern: str = WORD_SEPARATORS) -> Column:
    """Tokens of ``line`` split on ``pattern``, trimmed, empties dropped."""
    return F.filter(F.transform(F.split(line, pattern, -1), lambda t: F.trim(t)),
                    lambda t: F.length(t) > 0)
