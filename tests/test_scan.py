"""Bucketed running aggregates and neighbour rows against a direct pandas
computation on random small tables (with hot keys, ties and nulls)."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.scan import neighbour_rows, running_aggregate

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.integers(0, 40), st.one_of(st.none(), st.integers(-5, 50))),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t int, seq int, v int")


def _expected(rows):
    pdf = pd.DataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)], columns=["k", "t", "seq", "v"])
    pdf = pdf.sort_values(["t", "seq"])
    out = {}
    groups = pdf.groupby(pdf["k"].fillna("<null>"), sort=False)
    for _, g in groups:
        total = mx = None
        n = 0
        prev = None
        for r in g.itertuples():
            if r.v is not None and not pd.isna(r.v):
                total = (total or 0) + int(r.v)
                mx = int(r.v) if mx is None else max(mx, int(r.v))
            n += 1
            out[r.seq] = (total, mx, n, prev)
            prev = r.seq
    return out


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 15))
def test_running_values_match_direct_fold(spark, rows, width):
    df = _frame(spark, rows)
    bucket = F.floor(F.col("t") / width)
    r = running_aggregate(df, ["k"], ["t", "seq"], {
        "total": ("sum", F.col("v")), "mx": ("max", F.col("v")), "n": ("count", F.lit(1))}, bucket)
    r = neighbour_rows(r, ["k"], ["t", "seq"], ["seq"], bucket, previous=True, following=False)
    got = {row["seq"]: (row["total"], row["mx"], row["n"], row["_prev"]["seq"] if row["_prev"] else None)
           for row in r.collect()}
    assert got == _expected(rows)


def test_global_scan_without_keys(spark):
    random.seed(7)
    data = [(i, random.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(data, "seq int, v int")
    r = running_aggregate(df, [], ["seq"], {"m": ("max", F.col("v"))}, F.floor(F.col("seq") / 17),
                          inclusive=False)
    got = dict((row["seq"], row["m"]) for row in r.collect())
    best = None
    for seq, v in data:
        assert got[seq] == best
        best = v if best is None else max(best, v)


def test_peer_rows_share_a_value(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("x", 2)], "k string, o int")
    r = running_aggregate(df, ["k"], ["o"], {"n": ("count", F.lit(1))}, F.col("o"), peers=True)
    assert sorted(x["n"] for x in r.collect()) == [2, 2, 3]


def test_buckets_follow_density(spark):
    from eventide.operators.scan import plan_bucket
    # Made-up times: a dense burst of 3,000 rows over two minutes, then
    # 1,000 rows spread over a day (times in milliseconds).
    rows = [(i, 1_000_000 + i * 40) for i in range(3000)] + [(3000 + i, 2_000_000 + i * 86_400) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, t long")
    bucket = plan_bucket(df, "t", target_rows=500)
    sizes = [r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()]
    assert max(sizes) <= 1000 and len(sizes) >= 6
    ordered = df.select("t", bucket.alias("b")).orderBy("t").collect()
    assert all(a["b"] <= b["b"] for a, b in zip(ordered, ordered[1:]))


def test_equal_slices_when_many_buckets_are_needed(spark):
    from eventide.operators import scan
    df = spark.range(0, 20_000).withColumnRenamed("id", "t")
    bucket = scan.plan_bucket(df, "t", target_rows=2)
    counts = [r["count"] for r in df.groupBy(bucket.alias("b")).count().collect()]
    assert max(counts) <= 2
