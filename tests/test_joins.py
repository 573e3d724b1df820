"""Dimension, range and as-of joins."""

import os

from pyspark.sql import functions as F

from eventide.operators.joins import asof_join, broadcast_if_small, is_small, lookup, one_row_per_key, range_lookup, version_intervals


def test_asof_small_case(spark):
    facts = spark.createDataFrame([("u1", 1001, 1), ("u1", 1001, 10), ("u2", 1002, 2), ("u2", 1002, 15),
                                   ("u3", 9999, 5), ("u4", None, 5)], "user string, city_id int, ts long")
    versions = spark.createDataFrame([(1, 1001, "A", 1), (2, 1001, "A2", 10), (3, 1002, "B", 1),
                                      (4, 1002, "B2", 5)], "version_id long, city_id int, name string, ts long")
    for slices in (None, 1, 7):
        j = asof_join(facts, "city_id", F.col("ts"), versions, "city_id", "ts", "version_id", ["name"], slices=slices)
        got = sorted((r["user"], r["ts"], r["name"]) for r in j.collect())
        assert got == [("u1", 1, "A"), ("u1", 10, "A2"), ("u2", 2, "B"), ("u2", 15, "B2")]


def test_asof_slices_do_not_change_the_result(spark, small_dir):
    orders = spark.read.parquet(os.path.join(small_dir, "order_events.parquet")).select("event_id", "city_id", "event_ms")
    versions = spark.read.parquet(os.path.join(small_dir, "city_versions.parquet"))
    args = (orders, "city_id", F.col("event_ms"), versions, "city_id", "valid_ms", "version_id", ["city_name"])
    one, many = (sorted(asof_join(*args, how="left", slices=n).select("event_id", "version_id", "city_name").collect())
                 for n in (1, 50))
    assert one == many and len(one) == orders.count()


def test_tied_versions_keep_the_greatest_tie_breaker(spark):
    v = spark.createDataFrame([(1, 7, "old", 5), (2, 7, "new", 5)], "version_id long, k int, name string, ts long")
    iv = version_intervals(v, "k", "ts", "version_id", ["name"]).collect()
    assert [(r["name"], r["_valid_to"]) for r in iv] == [("new", None)]


def test_lookup_keeps_every_row_and_fills_misses(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "zz"), (3, None)], "id int, k string")
    dim = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("b", None, 1)], "k string, v string, seq int")
    first = one_row_per_key(dim, "k", "v", "seq", "first")
    got = sorted((r["id"], r["out"]) for r in lookup(facts, "k", first, "k", "v", "out").collect())
    assert got == [(1, "y"), (2, ""), (3, "")]


def test_range_lookup_buckets_and_edges(spark):
    ranges = spark.createDataFrame([(0, 99, "r0"), (100, 70000, "r1"), (70002, 70002, "r2")],
                                   "lo long, hi long, name string")
    facts = spark.createDataFrame([(v,) for v in (0, 99, 100, 65536, 70000, 70001, 70002, None)], "v long")
    for limit in (100, 0):
        j = range_lookup(facts, F.col("v"), ranges, "lo", "hi", ["name"], bucket_size=1 << 16,
                         max_broadcast_rows=limit)
        got = sorted(((r["v"], r["name"]) for r in j.collect()), key=lambda x: (x[0] is None, x[0] or 0))
        assert got == [(0, "r0"), (99, "r0"), (100, "r1"), (65536, "r1"), (70000, "r1"), (70001, None),
                       (70002, "r2"), (None, None)]


def test_wide_sides_are_not_broadcast(spark):
    side = spark.createDataFrame([(i, "x" * 1000, [str(i)] * 10) for i in range(50)] + [(None, None, None)], "k long, v string, a array<string>")
    assert is_small(side, 51) and not is_small(side, 50) and not is_small(side, 51, 50_000)
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(broadcast_if_small(side)) and not hinted(broadcast_if_small(side, max_bytes=50_000))
    assert is_small(side.limit(0), 0)
