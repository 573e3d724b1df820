"""Approximate distinct counts stay close to the exact ones."""

import os

from eventide.plans import traffic


def _check(est, exact, keys):
    e = {tuple(r[k] for k in keys): r["visitors"] for r in est.collect()}
    x = {tuple(r[k] for k in keys): r["visitors"] for r in exact.collect()}
    assert e.keys() == x.keys()
    errors = [abs(e[k] - x[k]) / x[k] for k in x]
    assert max(errors) <= 0.05
    assert sum(errors) / len(errors) <= 0.02


def test_hourly_visitors(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    _check(traffic.approx_hourly_unique_visitors(spark, d), traffic.hourly_unique_visitors(spark, d), ["window_end"])


def test_daily_domain_visitors(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    t = traffic.valid_lines(spark, d, ["event_ms", "domain", "user_id"])
    from pyspark.sql import functions as F
    from eventide.functions.numbers import utc_date_of_ms
    exact = t.groupBy("domain", utc_date_of_ms(F.col("event_ms")).alias("day")).agg(
        F.count_distinct("user_id").alias("visitors"))
    _check(traffic.approx_daily_domain_visitors(spark, d), exact, ["domain", "day"])
