"""User-defined aggregates against a plain fold, and samples against exact sums."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.aggregates import MergeableAggregate, aggregate_by
from eventide.operators.sampling import sample_by
from eventide.plans.audit import traffic_audit_sample
from eventide.plans.traffic import parse_traffic_lines

# The three longest names of a group and how often a name came.
LONGEST = MergeableAggregate(
    create=lambda: (0, []),
    add=lambda s, names: (s[0] + len(names), sorted({*s[1], *(n for n in names if n is not None)}, key=lambda n: (-len(n), n))[:3]),
    merge=lambda a, b: (a[0] + b[0], sorted({*a[1], *b[1]}, key=lambda n: (-len(n), n))[:3]),
    result=lambda s: s, schema="n bigint, names array<string>")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    moments = [None, dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)]
    # Key 1 holds most rows.
    return [(rng.choice([1, 1, 1, 1, 2 ** 60 + 1, None]), rng.choice(moments), rng.choice([None, "x" * rng.randrange(9), "ab"]))
            for _ in range(3000)]


@pytest.mark.parametrize("parts, options", [(1, {}), (7, {"fan_in": 2}), (40, {"groups_held": 2})])
def test_equals_a_plain_fold_for_any_partitioning(spark, rows, parts, options):
    table = spark.createDataFrame(rows, "k bigint, at timestamp, name string").repartition(parts)
    want = {}
    for k, at, name in rows:
        n, names = want.get((k, at), (0, set()))
        want[k, at] = n + 1, names | ({name} - {None})
    got = {(r["k"], r["at"]): (r["n"], r["names"]) for r in aggregate_by(table, ["k", "at"], ["name"], LONGEST, **options).collect()}
    assert got == {key: (n, sorted(names, key=lambda x: (-len(x), x))[:3]) for key, (n, names) in want.items()}


def test_no_rows(spark, rows):
    table = spark.createDataFrame(rows[:1], "k bigint, at timestamp, name string").limit(0)
    assert aggregate_by(table, ["k"], ["name"], LONGEST).count() == 0


def test_samples_are_exact_where_they_hold_all_rows_and_unbiased_elsewhere(spark):
    table = spark.range(40_000).select(
        "id", (F.col("id") % 400).alias("k"), (F.pmod(F.xxhash64("id"), F.lit(1000)) + 1).alias("w"))
    once = sample_by(table, ["k"], "id", "w", 10)
    rows = once.collect()
    assert all(len(r["sample"]) == 10 and r["rows"] == 100 and [s["id"] for s in r["sample"]] == sorted({s["id"] for s in r["sample"]})
               for r in rows)
    exact = dict(table.groupBy((F.col("w") < 300).alias("small")).agg(F.sum("w")).collect())
    for small, total in exact.items():
        assert sum(s["estimate"] for r in rows for s in r["sample"] if (s["weight"] < 300) == small) == pytest.approx(total, rel=0.08)
    again = sample_by(table.repartition(9, "w"), ["k"], "id", "w", 10).collect()
    assert sorted(again) == sorted(rows)
    for r in sample_by(table, ["k"], "id", "w", 100).collect():
        assert sum(s["estimate"] for s in r["sample"]) == r["total"]


def test_audit_sample_estimates_small_transfers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = traffic_audit_sample(spark, folder).collect()
    by_id = {r["line_id"]: r for r in parse_traffic_lines(spark, folder).select("line_id", "province", "bytes").collect()}
    assert len({(r["hour_start"], r["province"]) for r in got}) == len(got) > 200
    for r in got:
        assert len(r["sample"]) == min(10, r["lines"]) and r["province"]
        assert all((by_id[s["line_id"]]["province"], by_id[s["line_id"]]["bytes"]) == (r["province"], s["bytes"]) for s in r["sample"])
        if r["lines"] <= 10:
            assert sum(s["est_bytes"] for s in r["sample"]) == r["bytes"]
    small = sum(r["bytes"] for r in by_id.values() if r["bytes"] < 1_000_000 and r["province"])
    assert sum(s["est_bytes"] for r in got for s in r["sample"] if s["bytes"] < 1_000_000) == pytest.approx(small, rel=0.1)
