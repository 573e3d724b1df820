"""Small worked cases run through the jobs on tables made up for the tests."""

import pytest
from pyspark.sql import functions as F

from eventide.operators.lateness import classify_late
from eventide.plans import orders, traffic
from tests import tables


@pytest.fixture
def access_log(spark, scratch):
    tables.traffic(spark, scratch, [("a", 2000), ("b", 6000), ("c", 2000), ("a", 4000), ("b", 4000)])
    return scratch


def test_totals_largest_first(spark, access_log):
    rows = [tuple(r) for r in traffic.domain_traffic_totals(spark, access_log).collect()]
    assert rows == [("b", 10000, 2), ("a", 6000, 2), ("c", 2000, 1)]


def test_running_totals_and_accounts(spark, access_log):
    r = traffic.classify_domain_accounts(spark, access_log).orderBy("line_id").collect()
    assert [x["running_bytes"] for x in r] == [2000, 6000, 2000, 6000, 10000]
    assert [x["account"] for x in r] == ["regular"] * 4 + ["major"]


def test_retract_changelog(spark, access_log):
    r = traffic.domain_total_retractions(spark, access_log).orderBy("line_id", "step").collect()
    got = [("+" if x["is_add"] else "-") + f"{x['domain']} {x['total']}" for x in r]
    assert got == ["+a 2000", "+b 6000", "+c 2000", "-a 2000", "+a 6000", "-b 6000", "+b 10000"]


def test_large_transfers_threshold_is_strict(spark, access_log):
    assert [x["bytes"] for x in traffic.large_transfers(spark, access_log).collect()] == [6000]


def test_domain_name_length(spark, scratch):
    tables.traffic(spark, scratch, [("ab", 1), ("c", 1), ("defghijk", 1), ("ab", 1)])
    r = traffic.domain_name_length_running(spark, scratch).orderBy("line_id").collect()
    assert [x["total_length"] for x in r] == [2, 1, 8, 4]


def test_late_rows_with_zero_delay(spark):
    times = [(1000, "a"), (2000, "a"), (3000, "a"), (4999, "c"), (4000, "a"), (4444, "b"), (8888, "a"), (9999, "b")]
    df = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(times)], "seq int, t long, k string")
    c = classify_late(df, ["seq"], "t", 5000, 0, None).filter(F.col("lateness") != "on_time")
    assert sorted((r["t"], r["k"]) for r in c.collect()) == [(4000, "a"), (4444, "b")]


def test_late_rows_accepted_within_allowed_lateness(spark):
    secs = [30, 27, 25, 36, 24, 23]
    df = spark.createDataFrame([(i, (1590157900 + s) * 1000) for i, s in enumerate(secs)], "seq int, t long")
    strict = classify_late(df, ["seq"], "t", 3000, 10_000, None, floor_ms=0)
    assert sorted(r["seq"] for r in strict.filter(F.col("lateness") != "on_time").collect()) == [4, 5]
    allowed = classify_late(df, ["seq"], "t", 3000, 10_000, None, allowed_ms=2000, floor_ms=0)
    assert {r["seq"]: r["lateness"] for r in allowed.collect()}[4] == "accepted_late"


def _orders(spark, folder, rows):
    data = [(i, side, t, oid, "u", 1, price, city, tables.at(i))
            for i, (side, t, oid, price, city) in enumerate(rows)]
    tables.write(spark, folder, "order_events", data,
                 "event_id long, side string, event_ms long, order_id string, user_id string, goods_id int, "
                 "price int, city_id int, arrival_ts timestamp")


def test_order_pairs(spark, scratch):
    rows = [("small", 1000, "o1", 1, 1), ("big", 61000, "o1", 1, 1), ("small", 2000, "o2", 1, 1),
            ("small", 1000, "o3", 1, 1), ("big", 61001, "o3", 1, 1), ("small", 1000, "o4", 1, 1),
            ("big", 3000, "o4", 1, 1), ("big", 4000, "o4", 1, 1), ("small", 1000, "o5", 1, 1),
            ("small", 2000, "o5", 1, 1), ("big", 3000, "o5", 1, 1)]
    _orders(spark, scratch, rows)
    p = {(r["order_id"], r["small_ms"], r["big_ms"]) for r in orders.pair_orders(spark, scratch).collect()}
    assert p == {("o1", 1000, 61000), ("o4", 1000, 3000), ("o5", 2000, 3000)}
    u = {(r["event_id"], r["status"]) for r in orders.unmatched_orders(spark, scratch).collect()}
    assert u == {(2, "left_only"), (3, "left_only"), (4, "right_only"), (7, "right_only"), (8, "replaced")}


def test_count_window_average(spark, scratch):
    _orders(spark, scratch, [("small", 0, f"o{i}", p, 1) for i, p in enumerate([3, 5, 7, 4, 2])])
    r = orders.price_pair_average(spark, scratch).orderBy("pair_no").collect()
    assert [(x["pair_no"], x["avg_price"]) for x in r] == [(1, 4), (2, 5)]
