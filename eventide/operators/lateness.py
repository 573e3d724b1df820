"""Watermarks and late rows over a table in arrival order.

A bounded-disorder watermark is the highest event time seen so far minus a
delay.  A row is late when its window has already closed, i.e. when the
window end minus one millisecond is at or below the watermark in force just
before the row arrived.  The running maximum is a bucketed prefix scan, so a
whole-table watermark never runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import running_aggregate
from eventide.operators.windows import window_start_ms


def watermark_before(df: DataFrame, order: Sequence[str], event_ms: Column, delay_ms: int,
                     bucket: Column | None, floor_ms: int | None = None,
                     keys: Sequence[str] = ()) -> DataFrame:
    """Add ``max_before_ms`` (greatest earlier event time, or ``floor_ms``
    when given and larger) and ``watermark_ms`` = that minus ``delay_ms``
    (null before the first row when no floor is given)."""
    out = running_aggregate(df.withColumn("_ev", event_ms), list(keys), list(order),
                            {"max_before_ms": ("max", F.col("_ev"))}, bucket, inclusive=False)
    if floor_ms is not None:
        out = out.withColumn("max_before_ms", F.greatest(F.col("max_before_ms"), F.lit(floor_ms)))
    return out.withColumn("watermark_ms", F.col("max_before_ms") - F.lit(delay_ms)).drop("_ev")


def watermark_trace(df: DataFrame, order: Sequence[str], event_ms: Column, delay_ms: int,
                    bucket: Column | None, floor_ms: int = 0) -> DataFrame:
    """Add ``max_ms`` (greatest of ``floor_ms`` and event times up to and
    including the row) and ``watermark_ms = max_ms - delay_ms``."""
    out = running_aggregate(df.withColumn("_ev", event_ms), [], list(order),
                            {"max_ms": ("max", F.col("_ev"))}, bucket, inclusive=True)
    out = out.withColumn("max_ms", F.greatest(F.col("max_ms"), F.lit(floor_ms)))
    return out.withColumn("watermark_ms", F.col("max_ms") - F.lit(delay_ms)).drop("_ev")


def classify_late(df: DataFrame, order: Sequence[str], event_ms: str, window_ms: int,
                  delay_ms: int, bucket: Column | None, allowed_ms: int = 0,
                  floor_ms: int | None = None) -> DataFrame:
    """Add window_start_ms, watermark_ms and ``lateness``: 'on_time',
    'accepted_late' (late but within ``allowed_ms``) or 'too_late'."""
    out = watermark_before(df, order, F.col(event_ms), delay_ms, bucket, floor_ms)
    start = window_start_ms(F.col(event_ms), window_ms)
    out = out.withColumn("window_start_ms", start)
    last_ms = F.col("window_start_ms") + F.lit(window_ms - 1)
    wm = F.col("watermark_ms")
    late = wm.isNotNull() & (last_ms <= wm)
    accepted = late & ((last_ms + F.lit(allowed_ms)) > wm)
    return out.withColumn("lateness", F.when(~late, "on_time").when(accepted, "accepted_late")
                          .otherwise("too_late")).drop("max_before_ms")
