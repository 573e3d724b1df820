"""Small cases worked out by hand, written as the tables the jobs read."""

import json
from datetime import datetime

import pytest

from eventide.plans import orders, traffic
from eventide.streaming.sinks import read_append_table, write_batch

LINES = "line_id bigint, edge_host string, ingest_ts timestamp, line string"
MESSAGES = "topic_partition int, msg_offset bigint, broker_ts timestamp, msg_key string, payload string"
NOON = datetime(2024, 3, 1, 12)
# 2024-03-01 12:00:00 UTC
NOON_MS = 1_709_294_400_000


@pytest.fixture
def write(spark, tmp_path):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return put


def _line(ms, domain="a.example", province="P", size="10", user=1, place="1.5,2.5"):
    return f"{ms},{domain},{province},C,{size},{user},10.0.0.1,{place}"


def test_sliding_views_and_times_out_of_range(spark, write):
    lines = [_line(NOON_MS), _line(NOON_MS + 600_000), _line(NOON_MS * 1_000_000), _line(-1)]
    folder = write("traffic_lines", [(i, "h", NOON, x) for i, x in enumerate(lines)], LINES)
    got = {r["window_end"]: r["views"] for r in traffic.province_sliding_views(spark, folder).collect()}
    # A view counts in six windows of an hour that slide by ten minutes.
    ends = [datetime(2024, 3, 1, 12, 10 * m) for m in range(1, 6)] + [datetime(2024, 3, 1, 13), datetime(2024, 3, 1, 13, 10)]
    assert got == dict(zip(ends, [1, 2, 2, 2, 2, 2, 1]))


def test_visitors_of_the_last_day(spark, write):
    lines = [_line(NOON_MS, user=1), _line(NOON_MS + 3_600_000, user=1), _line(NOON_MS + 3_600_000, user=2),
             _line(NOON_MS, province="", user=9)]
    folder = write("traffic_lines", [(i, "h", NOON, x) for i, x in enumerate(lines)], LINES)
    got = {r["window_end"]: (r["province"], r["visitors"]) for r in traffic.rolling_day_visitors(spark, folder).collect()}
    assert len(got) == 25
    assert got[datetime(2024, 3, 1, 13)] == ("P", 1)
    assert got[datetime(2024, 3, 1, 14)] == got[datetime(2024, 3, 2, 12)] == ("P", 2) == got[datetime(2024, 3, 2, 13)]


def test_owner_bandwidth_counts_copies_once(spark, write):
    lines = [_line(NOON_MS + i * 300_000, size=str(100 + i)) for i in range(16)] + [_line(NOON_MS, size="100")]
    write("traffic_lines", [(i, "h", NOON, x) for i, x in enumerate(lines)], LINES)
    folder = write("domain_owners", [(1, "a.example", "own", NOON), (2, "a.example", "later", NOON)],
                   "mapping_id bigint, domain string, user_id string, created_at timestamp")
    (row,) = traffic.owner_peak_bandwidth(spark, folder).collect()
    assert (row["owner_id"], row["total_bytes"], row["peak_bytes"], row["p95_bytes"]) == ("own", 1720, 115, 101)


def test_latest_geocoder_reply_counts(spark, write):
    lines = [_line(NOON_MS), _line(NOON_MS, place=","), _line(NOON_MS, place="9,9")]
    write("traffic_lines", [(i, "h", NOON, x) for i, x in enumerate(lines)], LINES)
    folder = write("geocode_replies", [(1, 1.5, 2.5, None, None, None), (2, 1.5, 2.5, "P", None, "D")],
                   "reply_id bigint, longitude double, latitude double, province string, city string, district string")
    got = {r["line_id"]: (r["province"], r["city"], r["district"])
           for r in traffic.enrich_traffic_geocode_table(spark, folder).collect()}
    assert got == {0: ("P", "", "D"), 1: ("", "", ""), 2: ("", "", "")}


def _payload(props=None, user=1, action="view", at=100):
    return json.dumps({"user_id": user, "action": action, "log_time": at, "props": props})


def test_a_failed_attempt_of_a_batch_is_ignored(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    # An attempt that wrote data but was lost before it finished.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/batch_id=0/attempt=lost")
    for _ in range(2):
        write_batch(rows, table, 0)
    assert sorted(r["id"] for r in read_append_table(spark, table).collect()) == [1, 2]


def test_pairing_takes_one_shuffle(spark, small_dir):
    spark.conf.set("eventide.scan.bucketRows", "50")
    plan = orders.pair_orders(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("eventide.scan.bucketRows")
    assert plan.count("Exchange hashpartitioning") == 1


def test_replayed_city_changes_leave_the_table_as_it_is(spark, small_dir, scratch):
    from eventide.plans.changes import CHANGED_CITIES, apply_city_row_changes
    from eventide.streaming.sinks import read_append_table
    once = sorted(apply_city_row_changes(spark, small_dir, scratch).collect(), key=str)
    stored = read_append_table(spark, scratch, CHANGED_CITIES).count()
    assert sorted(apply_city_row_changes(spark, small_dir, scratch).collect(), key=str) == once and once
    assert read_append_table(spark, scratch, CHANGED_CITIES).count() == stored > 0
