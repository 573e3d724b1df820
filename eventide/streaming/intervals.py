"""Joining two streams on a key within a time interval.

Spark keeps the rows of both sides in its own join state until the watermark shows that
no partner can come any more; then they leave the state, unmatched ones as rows
without a partner.  Nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_within(left: DataFrame, right: DataFrame, key: str | Sequence[str], time: str, after_ms: int, before_ms: int = 0,
                delay: str = "1 minute", how: str = "left_outer") -> DataFrame:
    """Rows of ``left`` with those of ``right`` that have the same ``key`` (one or more columns) and a ``time``
    less than ``after_ms`` later or at most ``before_ms`` earlier.

    Both streams have ``key`` and ``time`` (epoch ms); the columns of ``right`` come back
    with the prefix ``right_``.  ``delay`` is how far rows may arrive behind the newest
    one.  With ``how`` = 'full_outer' unmatched rows of both sides are returned."""
    stamp = lambda df: df.withColumn("event_ts", F.timestamp_millis(time)).withWatermark("event_ts", delay)
    right = stamp(right).withColumnsRenamed({c: f"right_{c}" for c in [*right.columns, "event_ts"]})
    apart = lambda ms: F.expr(f"interval {ms} milliseconds")
    inside = (F.col("right_event_ts") >= F.col("event_ts") - apart(before_ms)) & (
        F.col("right_event_ts") < F.col("event_ts") + apart(after_ms))
    for k in [key] if isinstance(key, str) else key:
        inside = (F.col(k) == F.col(f"right_{k}")) & inside
    return stamp(left).join(right, inside, how)


def totals_after(left: DataFrame, right: DataFrame, key: str, time: str, value: str, period_ms: int, delay: str) -> DataFrame:
    """Every row of ``left`` once, when no more of its partners can come, with the number
    (``rows``) and sum (``value``) of the rows of ``right`` with its ``key`` from its
    own ``time`` on, for less than ``period_ms``.

    Rows meet by key and slice of time, as long as the period: a row of ``left`` looks into the one or
    two slices that its period touches, not at all that the state holds of its key."""
    def part(ms: int) -> Column:
        return F.expr(f"(`{time}` + {ms}) div {period_ms}")

    sliced = left.withColumn("time_slice", F.explode(F.array_distinct(F.array(part(0), part(period_ms - 1)))))
    joined = join_within(sliced, right.select(key, time, value, part(0).alias("time_slice")), [key, "time_slice"], time,
                         period_ms, delay=delay)
    # The aggregate waits for the join: Spark hands it a watermark that lags by the interval.
    totals = joined.groupBy("event_ts", *left.columns).agg(
        F.count(f"right_{value}").alias("rows"), F.coalesce(F.sum(f"right_{value}"), F.lit(0)).alias(value))
    return totals.drop("event_ts")
