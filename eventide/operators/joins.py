"""Dimension, range and as-of joins.

Small sides are broadcast only behind a check of their rows and bytes; above the
limits the same join runs as a shuffle join (adaptive execution splits skewed
partitions).  Dimension lookups return exactly one row per fact row.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

# Largest side, in rows and in bytes, that is replicated to every task.
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About the bytes of a row: 16 a column, and the length of what has no fixed size."""
    fixed = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    longer = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0))
              for f in df.schema if not isinstance(f.dataType, fixed)]
    return functools.reduce(Column.__add__, longer, F.lit(16 * len(df.columns))).cast("bigint")


def is_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` stays within both limits (reads at most one row more)."""
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it is within ``max_rows`` and ``max_bytes``."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def one_row_per_key(dim: DataFrame, key: str, value: str, order_by: str,
                    pick: str = "first") -> DataFrame:
    """Reduce ``dim`` to (key, value) keeping the value of the row with the
    smallest (``pick='first'``) or largest (``pick='last'``) ``order_by``."""
    chooser = F.min_by if pick == "first" else F.max_by
    return dim.groupBy(key).agg(chooser(F.col(value), F.col(order_by)).alias(value))


def lookup(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, value: str,
           out: str, default: str | None = "",
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left lookup of one ``value`` per key (``dim`` must be unique on
    ``dim_key``); a miss or a null value gives ``default``."""
    side = dim.select(F.col(dim_key).alias("_lk_key"), F.col(value).alias("_lk_val"))
    side = broadcast_if_small(side, max_broadcast_rows)
    joined = facts.join(side, facts[fact_key] == side["_lk_key"], "left")
    filled = F.col("_lk_val") if default is None else F.coalesce(F.col("_lk_val"), F.lit(default))
    return joined.withColumn(out, filled).drop("_lk_key", "_lk_val")


def range_lookup(facts: DataFrame, value: Column, ranges: DataFrame, lo: str, hi: str,
                 payload: Sequence[str], bucket_size: int,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join each fact to the range ``lo <= value <= hi`` holding it
    (ranges are disjoint).  Ranges are cut into ``bucket_size``-wide buckets
    so the join is an equi-join on the bucket plus a range check."""
    cut = ranges.select(
        F.explode(F.sequence(F.floor(F.col(lo) / F.lit(bucket_size)).cast("bigint"),
                             F.floor(F.col(hi) / F.lit(bucket_size)).cast("bigint"))).alias("_rb"),
        F.col(lo).alias("_rlo"), F.col(hi).alias("_rhi"),
        *[F.col(c).alias(f"_r_{c}") for c in payload])
    cut = broadcast_if_small(cut, max_broadcast_rows)
    probe = facts.withColumn("_rv", value).withColumn(
        "_rb_fact", F.floor(F.col("_rv") / F.lit(bucket_size)).cast("bigint"))
    cond = ((probe["_rb_fact"] == cut["_rb"]) & (probe["_rv"] >= cut["_rlo"])
            & (probe["_rv"] <= cut["_rhi"]))
    joined = probe.join(cut, cond, "left")
    for c in payload:
        joined = joined.withColumnRenamed(f"_r_{c}", c)
    return joined.drop("_rb", "_rlo", "_rhi", "_rv", "_rb_fact")


def version_intervals(versions: DataFrame, key: str, valid_from: str, tie: str,
                      payload: Sequence[str]) -> DataFrame:
    """Turn versions into validity intervals ``[valid_from, valid_to)``.

    Among versions with the same start the greatest ``tie`` wins, so the
    others get an empty interval and are dropped.  ``valid_to`` is null for
    the newest version.  The window is per key over the (small) version table.
    """
    w = Window.partitionBy(key).orderBy(F.col(valid_from), F.col(tie))
    iv = versions.select(key, valid_from, tie, *payload,
                         F.lead(valid_from).over(w).alias("_valid_to"))
    return iv.filter(F.col("_valid_to").isNull() | (F.col("_valid_to") > F.col(valid_from)))


def asof_join(facts: DataFrame, fact_key: str, fact_time: Column, versions: DataFrame,
              key: str, valid_from: str, tie: str, payload: Sequence[str],
              how: str = "inner", slices: int | None = None) -> DataFrame:
    """Attach to each fact the version of the same key with the greatest
    (``valid_from``, ``tie``) among those with ``valid_from <= fact_time``.

    Versions become validity intervals, cut into slices of time.  The join is on
    key and slice, so a fact meets only the versions of its key in its slice,
    however long the history is; there are as many slices as a key has versions
    on average.  ``how`` is ``inner`` or ``left``; adds ``tie`` and ``payload``
    columns.
    """
    start = F.col(valid_from).cast("bigint")
    n, keys, low, high = versions.agg(F.count(F.lit(1)), F.approx_count_distinct(key),
                                      F.percentile_approx(start, 0.1), F.max(start)).first()
    slices = slices or max(1, n // max(1, keys))
    low, high = low or 0, high or 0
    width = max(1, -(-(high - low + 1) // slices))

    def slice_of(t: Column) -> Column:
        place = F.floor((t.cast("bigint") - low) / F.lit(width))
        return F.when(t.isNotNull(), F.least(F.greatest(place, F.lit(0)), F.lit(slices - 1)).cast("int"))

    iv = version_intervals(versions, key, valid_from, tie, payload)
    last = F.coalesce(slice_of(F.col("_valid_to") - 1), F.lit(slices - 1))
    side = iv.select(F.col(key).alias("_vk"), F.col(valid_from).alias("_vfrom"), F.col("_valid_to").alias("_vto"),
                     F.explode(F.sequence(slice_of(F.col(valid_from)), last)).alias("_vslice"),
                     *[F.col(c).alias(f"_v_{c}") for c in [tie, *payload]])
    probe = facts.withColumn("_ft", fact_time).withColumn("_fslice", slice_of(F.col("_ft")))
    cond = ((probe[fact_key] == side["_vk"]) & (probe["_fslice"] == side["_vslice"])
            & (side["_vfrom"] <= probe["_ft"]) & (side["_vto"].isNull() | (probe["_ft"] < side["_vto"])))
    joined = probe.join(side, cond, how)
    for c in [tie, *payload]:
        joined = joined.withColumnRenamed(f"_v_{c}", c)
    return joined.drop("_vk", "_vfrom", "_vto", "_vslice", "_ft", "_fslice")
