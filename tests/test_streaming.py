"""Streaming jobs: restart on the same checkpoint, replayed batches,
quarantine, and the day-folder archive.  Input lines are made up for the tests."""

import json
import os
import random

from pyspark.sql import functions as F
from eventide.plans.loads import archived_text
from eventide.streaming import jobs
from eventide.streaming.sinks import read_append_table, read_upsert_table, write_batch
from tests.tables import at


def _drop(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(q):
    q.awaitTermination(300)
    q.stop()


def test_replayed_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "t")
    batch = spark.createDataFrame([("x", 1)], "word string, cnt long")
    write_batch(batch, table, 0)
    write_batch(spark.createDataFrame([("x", 2)], "word string, cnt long"), table, 1)
    # A replay of committed batch 1 is skipped, whatever it carries.
    write_batch(spark.createDataFrame([("x", 99), ("y", 1)], "word string, cnt long"), table, 1)
    assert [tuple(r) for r in read_upsert_table(spark, table, ["word"]).collect()] == [("x", 2)]


def test_stream_pairing_matches_batch_pairing(spark, scratch):
    from eventide.streaming.jobs import start_append
    from eventide.streaming.pairing import pair_stream
    from tests.test_pairing import simulate
    incoming, table, chk = (os.path.join(scratch, x) for x in ("in", "table", "chk"))
    schema = "event_id long, order_id string, side string, event_ms long"
    # Made-up orders in time order: a boundary match, a lone left, a pair too
    # far apart, a match plus a spare right, a replaced left, then a far-future
    # event that moves the watermark past every timer.
    events = [(1, "o1", "small", 1000), (2, "o2", "small", 2000), (3, "o3", "small", 3000),
              (4, "o4", "small", 4000), (5, "o4", "big", 5000), (6, "o5", "small", 6000),
              (7, "o5", "small", 7000), (8, "o5", "big", 8000), (9, "o4", "big", 9000),
              (10, "o1", "big", 61000), (11, "o3", "big", 63001), (12, "zz", "small", 10_000_000)]
    parts = [events[:5], events[5:9], events[9:11], events[11:]]
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        _run(start_append(pair_stream(stream, "order_id", "event_ms", "event_id", "side", "small",
                                      60_000, "0 seconds"), table, chk))
    got = read_append_table(spark, table).collect()
    pairs = {(r["left_id"], r["right_id"]) for r in got if r["kind"] == "pair"}
    status = {(r["left_id"] or r["right_id"]): r["kind"] for r in got if r["kind"] != "pair"}
    want_pairs, want_status = simulate([(i, k, "L" if s == "small" else "R", t / 1000) for i, k, s, t in events[:-1]])
    assert pairs == want_pairs
    assert status == want_status


def test_stream_pairing_keeps_many_keys_in_one_state(spark, scratch):
    from eventide.streaming.pairing import pair_stream
    from tests.test_pairing import simulate
    incoming, table, chk = (os.path.join(scratch, x) for x in ("in", "table", "chk"))
    schema, rng = "event_id long, order_id string, side string, event_ms long", random.Random(4)
    # Made-up orders, out of order by less than the delay.
    events = [(i, f"o{rng.randrange(40)}", rng.choice(["small", "big"]), 3000 * i + rng.randrange(50_000)) for i in range(300)]
    for part in (events[:150], events[150:], [(300, "zz", "small", 10_000_000)]):
        _drop(spark, part, schema, incoming)
        stream = spark.readStream.schema(schema).parquet(incoming)
        _run(jobs.start_append(pair_stream(stream, "order_id", "event_ms", "event_id", "side", "small", 60_000, "60 seconds", groups=3),
                               table, chk))
        assert 0 < spark.read.format("statestore").load(chk).count() <= 3
    got = read_append_table(spark, table).collect()
    want_pairs, want_status = simulate([(i, k, "L" if s == "small" else "R", t / 1000) for i, k, s, t in events])
    assert {(r["left_id"], r["right_id"]) for r in got if r["kind"] == "pair"} == want_pairs
    assert {r["left_id"] if r["right_id"] is None else r["right_id"]: r["kind"] for r in got if r["kind"] != "pair"} == want_status


def test_stream_enrichment_sees_dimension_updates(spark, scratch):
    import time as _time

    from eventide.streaming.jobs import current_versions, start_dimension_enrich
    incoming, dims, table, chk = (os.path.join(scratch, x) for x in ("in", "dims", "table", "chk"))
    schema = "event_id long, city_id int"
    vschema = "version_id long, city_id int, city_name string, valid_ms long"
    # Made-up city versions: the second version of city 1 arrives between batches.
    spark.createDataFrame([(1, 1, "A", 0), (2, 2, "B", 0)], vschema).write.mode("overwrite").parquet(dims)

    def load():
        now = int(_time.time() * 1000)
        return current_versions(spark.read.parquet(dims), "city_id", "valid_ms", "version_id", now)

    def run():
        stream = spark.readStream.schema(schema).parquet(incoming)
        _run(start_dimension_enrich(stream, load, "city_id", "city_id", ["city_name"], table, chk))

    spark.createDataFrame([(1, 1), (2, 2), (3, 9)], schema).coalesce(1).write.mode("append").parquet(incoming)
    run()
    spark.createDataFrame([(1, 1, "A", 0), (2, 2, "B", 0), (3, 1, "A2", 1)], vschema) \
        .write.mode("overwrite").parquet(dims)
    spark.createDataFrame([(4, 1)], schema).coalesce(1).write.mode("append").parquet(incoming)
    run()
    got = sorted((r["event_id"], r["city_name"]) for r in read_append_table(spark, table).collect())
    assert got == [(1, "A"), (2, "B"), (3, ""), (4, "A2")]


def test_stream_asof_join_matches_batch(spark, scratch):
    from eventide.operators.joins import asof_join
    from eventide.streaming.asof import asof_stream, tagged_union
    from eventide.streaming.jobs import start_append
    fin, vin, table, chk = (os.path.join(scratch, x) for x in ("facts", "versions", "table", "chk"))
    fschema = "event_id long, city_id int, event_ms long"
    vschema = "version_id long, city_id int, city_name string, valid_ms long"
    # Made-up facts and versions; the version valid from 10 s reaches the
    # stream after a fact at 12 s, within the 5-second delay; two versions
    # share a start; the last fact only moves the watermark.
    t0 = 1_709_251_200_000
    parts = [
        ([(1, 1, t0 + 1000), (2, 2, t0 + 2000), (3, 1, t0 + 12000)], [(1, 1, "A", t0), (2, 2, "B", t0)]),
        ([(4, 2, t0 + 15000), (5, 1, t0 + 9000)],
         [(3, 1, "A2", t0 + 10000), (4, 2, "B2", t0 + 15000), (5, 2, "B3", t0 + 15000)]),
        ([(6, 3, t0 + 16000), (7, 1, t0 + 100000)], []),
    ]
    for facts, versions in parts:
        spark.createDataFrame(facts, fschema).coalesce(1).write.mode("append").parquet(fin)
        spark.createDataFrame(versions or [(0, -1, None, -1)], vschema).coalesce(1).write.mode("append").parquet(vin)
        f = spark.readStream.schema(fschema).parquet(fin)
        v = spark.readStream.schema(vschema).parquet(vin).filter(F.col("city_id") >= 0)
        tagged = tagged_union(f, v, "city_id", "event_ms", "event_id", "city_id", "valid_ms", "version_id",
                              "city_name")
        _run(start_append(asof_stream(tagged, "5 seconds"), table, chk))
    got = {r["fact_id"]: (r["version_id"], r["value"]) for r in read_append_table(spark, table).collect()}
    allf = spark.createDataFrame([x for p in parts for x in p[0]], fschema)
    allv = spark.createDataFrame([x for p in parts for x in p[1]], vschema)
    batch = asof_join(allf, "city_id", F.col("event_ms"), allv, "city_id", "valid_ms", "version_id",
                      ["city_name"], how="left")
    want = {r["event_id"]: (r["version_id"], r["city_name"]) for r in batch.collect() if r["event_id"] != 7}
    assert got == want
    assert got[3] == (3, "A2") and got[4] == (5, "B3") and got[6] == (None, None)


def test_compaction_keeps_the_latest_row_per_key(spark, scratch):
    from eventide.streaming.sinks import compact_upsert_table
    table = os.path.join(scratch, "t")
    add = lambda number, *rows: write_batch(spark.createDataFrame(rows, "word string, cnt long"), table, number)
    read = lambda **options: read_upsert_table(spark, table, ["word"], **options)
    rows = lambda **options: sorted(tuple(r) for r in read(**options).collect())
    add(0, ("x", 1), ("y", 5))
    add(1, ("x", 3))
    compact_upsert_table(spark, table, ["word"])
    assert rows() == [("x", 3), ("y", 5)]
    assert all("/compacted/batch_id=1/" in path for path in read().inputFiles())
    add(2, ("y", 6), ("z", 0))
    assert rows() == [("x", 3), ("y", 6), ("z", 0)]
    assert not any("/batch_id=0/" in path for path in read().inputFiles())
    compact_upsert_table(spark, table, ["word"])
    compact_upsert_table(spark, table, ["word"])
    assert rows() == [("x", 3), ("y", 6), ("z", 0)]
    # Earlier states stay readable, for batches that are repeated.
    assert rows(before=2) == [("x", 3), ("y", 5)] and rows(before=1) == [("x", 1), ("y", 5)]
    assert rows(before=0, schema="word string, cnt long") == []


def test_merging_takes_only_newer_rows(spark, scratch):
    from eventide.streaming.sinks import merge_newer
    table = os.path.join(scratch, "t")

    def merged(*rows):
        changes = spark.createDataFrame(rows, "who string, at long, what string")
        return sorted((tuple(r) for r in merge_newer(changes, table, ["who"], "at", compact_every=2).collect()), key=str)

    first = [("a", 5, "x"), ("b", 7, None), (None, 1, "n")]
    assert merged(*first) == sorted(first, key=str)
    assert merged(*first) == sorted(first, key=str)
    assert merged(("a", 4, "old"), ("b", 8, "new"), ("c", 1, "c")) == sorted(
        [("a", 5, "x"), ("b", 8, "new"), ("c", 1, "c"), (None, 1, "n")], key=str)
    assert merged() == merged()
