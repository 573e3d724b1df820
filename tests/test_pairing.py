"""One-to-one pairing against a direct simulation of the waiting-slot rule."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.pairing import annotate_pairs, pairs
from eventide.plans.orders import pair_orders, unmatched_orders

TIMEOUT = 60


def simulate(events):
    """events: (id, key, side, time).  Returns (pairs, statuses)."""
    out_pairs, status = set(), {}
    by_key = {}
    for e in sorted(events, key=lambda e: (e[1], e[3], e[0])):
        by_key.setdefault(e[1], []).append(e)
    for evs in by_key.values():
        waiting = None
        for e in evs:
            eid, _, side, t = e
            if waiting is not None and t - waiting[3] > TIMEOUT:
                status[waiting[0]] = "left_only" if waiting[2] == "L" else "right_only"
                waiting = None
            if waiting is None:
                waiting = e
            elif waiting[2] != side:
                left, right = (waiting, e) if waiting[2] == "L" else (e, waiting)
                out_pairs.add((left[0], right[0]))
                waiting = None
            else:
                status[waiting[0]] = "replaced"
                waiting = e
        if waiting is not None:
            status[waiting[0]] = "left_only" if waiting[2] == "L" else "right_only"
    return out_pairs, status


events_strategy = st.lists(st.tuples(st.sampled_from(["k1", "k1", "k2", "k3"]),
                                     st.sampled_from(["L", "R"]), st.integers(0, 300)),
                           min_size=1, max_size=40)


@settings(max_examples=10, deadline=None)
@given(raw=events_strategy, width=st.sampled_from([None, 25, 80]))
def test_pairing_matches_simulation(spark, raw, width):
    events = [(i, k, s, t) for i, (k, s, t) in enumerate(raw)]
    df = spark.createDataFrame(events, "id int, key string, side string, t int")
    bucket = None if width is None else F.floor(F.col("t") / width)
    a = annotate_pairs(df, "key", "t", "id", "side", "L", TIMEOUT, bucket)
    got_pairs = {(r["left_id"], r["right_id"]) for r in pairs(a, "key", "t", "id", "side", "L").collect()}
    got_status = {r["id"]: r["status"] for r in a.filter(F.col("status").isNotNull()).collect()}
    want_pairs, want_status = simulate(events)
    assert got_pairs == want_pairs
    assert got_status == want_status


def test_order_tables_against_simulation(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "order_events.parquet")) \
        .select("event_id", "order_id", "side", "event_ms").collect()
    events = [(r["event_id"], r["order_id"], "L" if r["side"] == "small" else "R", r["event_ms"] / 1000.0)
              for r in rows]
    want_pairs, want_status = simulate(events)
    got_pairs = {(r["small_event_id"], r["big_event_id"]) for r in pair_orders(spark, odd_dir).collect()}
    got_status = {r["event_id"]: r["status"] for r in unmatched_orders(spark, odd_dir).collect()}
    fix = {"left_only": "left_only", "right_only": "right_only", "replaced": "replaced"}
    assert got_pairs == want_pairs
    assert got_status == {k: fix[v] for k, v in want_status.items()}
