"""The key-range reader reads every row exactly once, whatever the bounds."""

import os

from eventide.sources.keyrange import key_ranges, read_by_key_range, scan_by_key_range
from eventide.sources.tables import spread_single_file


def test_ranges_cover_all_integers():
    ranges = key_ranges(10, 20, 4)
    assert ranges[0].lo is None and ranges[-1].hi is None and ranges[0].with_nulls
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi == b.lo


def test_every_row_once_with_narrow_bounds(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    rows = [(k, f"v{k}") for k in range(-5, 40)] + [(None, "null key")]
    spark.createDataFrame(rows, "k int, v string").coalesce(1).write.parquet(path)
    for lower, upper, n in ((0, 10, 3), (100, 200, 5), (7, 7, 4), (None, None, 6)):
        df = read_by_key_range(spark, path, "k", n, lower=lower, upper=upper)
        assert sorted(df.collect(), key=lambda r: (r["k"] is None, r["k"] or 0)) == \
            sorted(spark.read.parquet(path).collect(), key=lambda r: (r["k"] is None, r["k"] or 0))
    for n in (1, 4, 100):
        assert sorted(map(str, scan_by_key_range(spark.read.parquet(path), "k", n).collect())) == sorted(map(str, df.collect()))


def test_small_inputs_are_spread_and_large_ones_kept(spark):
    one = spark.range(100).coalesce(1)
    assert spread_single_file(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(0, 100, 1, 8)
    assert spread_single_file(many) is many
