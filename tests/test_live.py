"""Jobs on running streams: re-firing windows and interval joins."""

import random

import pytest
from pyspark.sql import functions as F
from eventide.plans.traffic import hourly_unique_visitors
from eventide.streaming.intervals import totals_after
from eventide.streaming.jobs import Snapshot, start_append
from eventide.streaming.refiring import RefiringWindows
from eventide.streaming.sinks import read_append_table


def plainly(rows, size, delay, allowed):
    """Reports and late rows of windows, row by row."""
    greatest, windows, reports, late = 0, {}, [], []
    for i, key, time, value in rows:
        window, mark = (key, time // size * size), greatest - delay
        last = window[1] + size - 1
        if last + allowed <= mark:
            late.append((*window, i))
        else:
            state = windows.setdefault(window, [0, 0.0, 0, 0.0])
            if last > mark:
                state[:2] = state[0] + 1, state[1] + value
            state[2:] = state[2] + 1, state[3] + value
            if last <= mark:
                reports.append(("update", *window, i, *state[2:]))
        greatest = max(greatest, time)
    return reports + [("window", *w, None, s[0], s[1]) for w, s in windows.items() if s[0]], late


@pytest.mark.parametrize("cuts", [[], [40], [3, 4, 90, 200]])
def test_windows_report_once_and_again_for_each_accepted_row(spark, scratch, cuts):
    rng = random.Random(9)
    rows = [(i, rng.choice("aab"), max(0, 20 * i - rng.choice([0, 0, 10, 60, 150, 260, 800])), float(rng.randrange(9)))
            for i in range(300)]
    windows = RefiringWindows(scratch, size_ms=100, delay_ms=100, allowed_ms=150)
    for number, (first, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(rows[first:end], "id bigint, key string, time_ms bigint, value double")
        for _ in range(1 + number % 2):    # a batch may be repeated after a stop
            windows.take(batch, number)
    reports, late = plainly(rows, 100, 100, 150)
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(windows.reports(spark, ended=True).collect()) == order(reports)
    assert order(windows.late_rows(spark).collect()) == order(late)
    assert late and {r[0] for r in reports} == {"window", "update"}
    assert order(set(map(tuple, windows.reports(spark).collect())) - set(map(tuple, reports))) == []


def test_totals_look_only_into_the_slices_of_time_that_a_period_touches(spark, scratch):
    # Made-up plays and lines of one user; the last ones, far ahead, end all waits.
    start = 10 ** 6
    lines = [(1, start + 250 * n, n) for n in range(80)]
    plays = [(1, start + t, f"p{t}") for t in (0, 1, 999, 1000, 1001, 5250, 19_750, 19_751)]
    end = 10 ** 9
    for some_plays, some_lines in ((plays, lines), ([(-1, end, "end")], [(-1, end, 0)])):
        spark.createDataFrame(some_plays, "user long, ms long, play string").write.mode("append").parquet(f"{scratch}/plays")
        spark.createDataFrame(some_lines, "user long, ms long, bytes long").write.mode("append").parquet(f"{scratch}/lines")
        left, right = (spark.readStream.schema(spark.read.parquet(f"{scratch}/{n}").schema).parquet(f"{scratch}/{n}") for n in ("plays", "lines"))
        start_append(totals_after(left, right, "user", "ms", "bytes", 1000, "1 day"), f"{scratch}/out", f"{scratch}/chk").awaitTermination()
        if some_plays is plays:
            join = spark.read.format("state-metadata").load(f"{scratch}/chk").where("operatorName = 'symmetricHashJoin'").first()
            state = spark.read.format("statestore").option("operatorId", join["operatorId"]).option("joinSide", "right").load(f"{scratch}/chk")
            assert state.groupBy("key").count().agg(F.max("count")).first()[0] == 4
    got = {r["play"]: (r["rows"], r["bytes"]) for r in read_append_table(spark, f"{scratch}/out").collect() if r["play"] != "end"}
    inside = {p: [b for _, at, b in lines if t <= at < t + 1000] for _, t, p in plays}
    assert got == {p: (len(found), sum(found)) for p, found in inside.items()}


def test_a_snapshot_is_loaded_once_per_period(spark):
    now, loads = [0.0], []

    def load():
        loads.append(now[0])
        return spark.range(len(loads))

    snapshot = Snapshot(load, max_age_s=60, clock=lambda: now[0])
    seen = []
    for now[0] in (0.0, 30.0, 60.0, 61.0, 100.0, 130.0):
        seen.append(snapshot().count())
    assert loads == [0.0, 61.0, 130.0] and seen == [1, 1, 1, 2, 2, 3]
