"""Running aggregates and neighbour rows that stay parallel under skew.

A per-key window ``partitionBy(key).orderBy(seq)`` sends every row of a key
to one task, and a window without a key sends the whole table to one task.
With one domain or one shard holding a large share of the rows, that task
becomes the job.  The operators here split each key's ordered rows into
*buckets* of the ordering (slices of time, or of an offset), so the unit of
work is one (key, bucket):

1. aggregate every (key, bucket)                     -- partial aggregate, small
2. accumulate over buckets per key                    -- window over the small table
3. finish with a window inside each (key, bucket)     -- bounded per task
4. combine the bucket offset with the in-bucket value

Steps 3 and 4 share one hash exchange on (key, bucket); the offsets table
joins on the same columns, so the rows are shuffled once.  Adaptive
execution broadcasts the offsets when they turn out small and splits skewed
join partitions otherwise.

The bucket column must never decrease along the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

_BUCKET = "_scan_bucket"
_GROUP = "_scan_group"
# Rows whose ordering value is null sort first, so they go to the lowest bucket.
_NULL_BUCKET = -(2 ** 62)

# Associative combiners: how partial results of consecutive runs merge.
_AGG = {
    "sum": F.sum,
    "count": F.sum,   # count is a sum of ones
    "max": F.max,
    "min": F.min,
}


def _combine(kind: str, before: Column, inside: Column) -> Column:
    if kind in ("sum", "count"):
        return F.when(before.isNull() & inside.isNull(), F.lit(None)).otherwise(
            F.coalesce(before, F.lit(0)) + F.coalesce(inside, F.lit(0)))
    if kind == "max":
        return F.greatest(before, inside)
    return F.least(before, inside)


def _non_null_bucket(bucket: Column) -> Column:
    return F.coalesce(bucket.cast("bigint"), F.lit(_NULL_BUCKET))


def _group_key(keys: Sequence[str]) -> Column:
    """One non-null column for the key: a struct compares and hashes null
    fields as equal, so joins and windows on it are null-safe, and both use
    the same hash partitioning (the fact rows shuffle once)."""
    return F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)


# Session setting holding the bucket size in rows (default below).
BUCKET_ROWS_CONF = "eventide.scan.bucketRows"
DEFAULT_BUCKET_ROWS = 2_000_000


# Most histogram cells whose counts reach the driver when planning buckets.
MAX_FINE_SLICES = 65_536
# Cells per wanted bucket: below this resolution the histogram cannot place
# bucket bounds finely enough, and equal slices are used instead.
CELLS_PER_BUCKET = 8
# Equal slices are sized for this many times the mean row density, so a
# burst of up to that factor still fits a bucket's target.
BURST_MARGIN = 4


def plan_bucket(df: DataFrame, order_col: str, target_rows: int | None = None) -> Column | None:
    """A bucket expression over ``order_col`` (timestamp or number) whose
    buckets each hold about ``target_rows`` rows of the whole table.

    While few buckets are needed, the ordering's range is cut into at most
    ``MAX_FINE_SLICES`` equal cells; a histogram of rows per cell (one
    aggregate, a bounded number of counts) is cut into consecutive runs of
    about ``target_rows`` rows, so bursts get narrow buckets and quiet spells
    wide ones; the bucket of a value is a lookup in a constant array, O(1)
    per row.  When more buckets are needed than the histogram can place
    (very large tables), buckets are equal slices sized for
    ``BURST_MARGIN`` times the mean density.  Even if a single key owned
    every row of a bucket, its task would stay near ``target_rows``.
    Returns None when the whole table fits one bucket.  ``target_rows``
    defaults to the session setting ``eventide.scan.bucketRows``.
    """
    if target_rows is None:
        target_rows = int(df.sparkSession.conf.get(BUCKET_ROWS_CONF, str(DEFAULT_BUCKET_ROWS)))
    col = F.col(order_col)
    dtype = dict(df.dtypes)[order_col]
    as_num = F.unix_micros(col) if dtype.startswith("timestamp") else col.cast("bigint")
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(as_num).alias("lo"),
                   F.max(as_num).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n or lo is None or n <= target_rows:
        return None
    span = hi - lo + 1
    needed = -(-n // target_rows)
    if needed * CELLS_PER_BUCKET > MAX_FINE_SLICES:
        width = max(1, -(-span // (needed * BURST_MARGIN)))
        return F.floor((as_num - F.lit(lo)) / F.lit(width)).cast("bigint")
    width = -(-span // min(MAX_FINE_SLICES, span))
    slices = -(-span // width)
    slice_of = F.least(F.greatest(F.floor((as_num - F.lit(lo)) / F.lit(width)), F.lit(0)),
                       F.lit(slices - 1)).cast("int")
    counts = [0] * slices
    for r in df.groupBy(slice_of.alias("s")).count().collect():
        if r["s"] is not None:
            counts[r["s"]] = r["count"]
    mapping, bucket, filled = [], 0, 0
    for c in counts:
        if filled and filled + c > target_rows:
            bucket, filled = bucket + 1, 0
        mapping.append(bucket)
        filled += c
    if bucket == 0:
        return None
    table = F.split(F.lit(",".join(map(str, mapping))), ",").cast("array<bigint>")
    return F.element_at(table, slice_of + 1)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      aggs: dict[str, tuple[str, Column]], bucket: Column | None,
                      inclusive: bool = True, peers: bool = False) -> DataFrame:
    """Add one column per ``aggs`` entry: the aggregate of its value over the
    rows of the same ``keys`` at or before (``inclusive``) or strictly before
    each row in ``order``.  Kinds: sum, count, max, min.  ``count`` counts rows
    whose value is not null; pass ``F.lit(1)`` to count all rows.

    Strictly-before results are null when no earlier row has a value.
    With ``bucket`` None the table is small enough for plain key windows.
    ``peers`` counts rows that tie with the current row on ``order`` as
    "at or before" it (a RANGE frame), so exact copies get the same value.
    """
    if peers and not inclusive:
        raise ValueError("peers applies to inclusive frames only")

    def frame(w):
        if peers:
            return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    if bucket is None:
        whole = frame((Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order_cols))
        out = df
        for name, (kind, value) in aggs.items():
            v = F.when(value.isNotNull(), F.lit(1)) if kind == "count" else value
            out = out.withColumn(name, _AGG[kind](v).over(whole))
        return out
    vals = {name: F.when(value.isNotNull(), F.lit(1)) if kind == "count" else value
            for name, (kind, value) in aggs.items()}
    base = df.withColumn(_GROUP, _group_key(keys)).withColumn(_BUCKET, _non_null_bucket(bucket))
    for name, value in vals.items():
        base = base.withColumn(f"_v_{name}", value)

    part_keys = [_GROUP, _BUCKET]
    totals = base.groupBy(*part_keys).agg(
        *[_AGG[kind](f"_v_{name}").alias(f"_t_{name}") for name, (kind, _) in aggs.items()])
    over_buckets = Window.partitionBy(_GROUP).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part_keys, *[
        _AGG[kind](f"_t_{name}").over(over_buckets).alias(f"_o_{name}")
        for name, (kind, _) in aggs.items()])

    joined = base.join(offsets, part_keys, "inner")
    inside = frame(Window.partitionBy(*part_keys).orderBy(*order_cols))
    out = joined
    for name, (kind, _) in aggs.items():
        within = _AGG[kind](f"_v_{name}").over(inside)
        out = out.withColumn(name, _combine(kind, F.col(f"_o_{name}"), within))
    drop = [_GROUP, _BUCKET] + [f"_v_{n}" for n in aggs] + [f"_o_{n}" for n in aggs]
    return out.drop(*drop)


def neighbour_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str], bucket: Column | None, previous: bool = True,
                   following: bool = True) -> DataFrame:
    """Add ``_prev`` and/or ``_next``: a struct of ``cols`` of the row just
    before / after within the same ``keys`` in ``order`` (null at the ends).

    Inside a bucket this is ``lag``/``lead``; at a bucket edge the neighbour
    comes from the last row of the previous non-empty bucket (or the first row
    of the next one) of the same key.
    """
    keys = list(keys)
    order = list(order)
    payload = F.struct(*[F.col(c) for c in cols])
    if bucket is None:
        w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*[F.col(c) for c in order])
        out = df.withColumn("_payload", payload)
        if previous:
            out = out.withColumn("_prev", F.lag("_payload").over(w))
        if following:
            out = out.withColumn("_next", F.lead("_payload").over(w))
        return out.drop("_payload")
    part_keys = [_GROUP, _BUCKET]
    sort_key = F.struct(*[F.col(c) for c in order])
    base = (df.withColumn(_GROUP, _group_key(keys)).withColumn(_BUCKET, _non_null_bucket(bucket))
            .withColumn("_payload", payload).withColumn("_sort", sort_key))

    edges = base.groupBy(*part_keys).agg(
        F.min_by("_payload", "_sort").alias("_first"),
        F.max_by("_payload", "_sort").alias("_last"))
    across = Window.partitionBy(_GROUP).orderBy(_BUCKET)
    edges = edges.select(*part_keys,
                         F.lag("_last").over(across).alias("_edge_prev"),
                         F.lead("_first").over(across).alias("_edge_next"))
    joined = base.join(edges, part_keys, "inner")
    inside = Window.partitionBy(*part_keys).orderBy(*[F.col(c) for c in order])
    out = joined
    if previous:
        out = out.withColumn("_prev", F.coalesce(F.lag("_payload").over(inside), F.col("_edge_prev")))
    if following:
        out = out.withColumn("_next", F.coalesce(F.lead("_payload").over(inside), F.col("_edge_next")))
    return out.drop(_GROUP, _BUCKET, "_payload", "_sort", "_edge_prev", "_edge_next")
