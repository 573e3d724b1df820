"""Event-time windows over epoch-millisecond columns.

Windows are epoch-aligned and half-open ``[start, end)``.  Sliding windows
come from Spark's ``window`` expression, which expands each row into the
windows containing it before the partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ms_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start (epoch ms) of the tumbling window of ``size_ms`` holding ``ms``."""
    return (F.floor(ms / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")


def windowed(df: DataFrame, time: Column, size: str, slide: str | None,
             keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Group by window and ``keys``; returns window_start, window_end, keys, aggs."""
    win = F.window(time, size, slide) if slide else F.window(time, size)
    grouped = df.groupBy(win.alias("_w"), *keys).agg(*aggs)
    return grouped.select(F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"), "*").drop("_w")
