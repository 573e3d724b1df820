"""Keeping rows by a computed flag without computing the row twice.

``df.filter(flag)`` over a projection that parsed the row is pushed below
that projection with every parsed expression inlined into the condition, so
the parse runs once for the filter and again for the output.  Emitting the
row through a generator that drops it when the flag is false keeps one
evaluation: a filter inside a generator cannot be pushed down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, flag: str, cols: Sequence[str], negate: bool = False) -> DataFrame:
    """``cols`` of the rows whose boolean column ``flag`` is true (or false
    with ``negate``); a null flag counts as false."""
    names = list(dict.fromkeys([*cols, flag]))
    row = F.struct(*[F.col(c) for c in names])

    def keep(s):
        v = F.coalesce(s[flag], F.lit(False))
        return ~v if negate else v

    return df.select(F.inline(F.filter(F.array(row), keep))).select(*cols)
