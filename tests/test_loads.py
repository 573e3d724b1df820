"""Tables that grow load by load: repeated loads, copies that arrive later, file sizes.
All rows are made up for the tests."""

from datetime import date, datetime

from eventide.plans import loads
from eventide.streaming.sinks import append_batch, read_append_table

LINES = "line_id bigint, edge_host string, ingest_ts timestamp, line string"
NOON_MS = 1_709_294_400_000     # 2024-03-01 12:00:00 UTC


def _line(domain="a.example", size=10, ms=NOON_MS):
    return f"{ms},{domain},P,C,{size},1,10.0.0.1,1.5,2.5"


def _tables(spark, folder, lines):
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/traffic_lines.parquet")
    spark.createDataFrame([(1, "a.example", "own")], "mapping_id bigint, domain string, user_id string").write.parquet(
        f"{folder}/domain_owners.parquet")
    spark.createDataFrame([(167772160, 167772170, "RP", "RC")], "lo bigint, hi bigint, province string, city string") \
        .write.parquet(f"{folder}/ip_ranges.parquet")
    return folder


def test_facts_take_each_line_once(spark, scratch):
    first = _tables(spark, f"{scratch}/1", [(1, "h", datetime(2024, 3, 1), _line()), (2, "h", datetime(2024, 3, 1), "junk")])
    later = _tables(spark, f"{scratch}/2", [(3, "h", datetime(2024, 3, 2), _line()), (4, "h", datetime(2024, 3, 2), "junk"),
                                            (5, "h", datetime(2024, 3, 2), _line("B.example"))])
    out = f"{scratch}/out"
    for folder, ids in ((first, [1]), (first, [1]), (later, [1, 5]), (later, [1, 5])):
        got = sorted(loads.build_traffic_fact_table(spark, folder, out).collect())
        assert [r["line_id"] for r in got] == ids
    assert tuple(got[0]) == (1, date(2024, 3, 1), NOON_MS, "a.example", "P", "C", 10, 1, "own", "RP-RC")
    assert got[1]["owner_id"] == ""
    rejected = read_append_table(spark, f"{out}/quarantine").collect()
    assert [(r["line_id"], r["line"]) for r in rejected] == [(2, "junk")]


def test_days_are_restated_once(spark, scratch):
    day = lambda d: datetime(2024, 3, d, 12)
    rows = [(1, "h", day(1), _line()), (2, "h", day(2), _line()), (3, "h", day(2), _line(size=5)), (4, "h", day(3), "junk"),
            (5, "h", day(4), _line(size=7)), (6, "h", day(4), _line(ms=NOON_MS + 3 * 86_400_000))]
    folder = _tables(spark, scratch, rows)
    for _ in range(2):
        got = sorted(map(tuple, loads.restate_domain_days(spark, folder, f"{scratch}/out").collect()))
        assert got == [("a.example", date(2024, 3, 1), 3, 22, 12, 3), ("a.example", date(2024, 3, 4), 1, 10, 0, 1)]


def test_archive_keeps_every_text_in_small_files(spark, scratch):
    texts = ["", "a\nb", "\\n", "\\s\\", "x" * 500, "é" * 30, "", "\r", " end "] + [f"line {i}" for i in range(40)]
    rows = [(i, "h", datetime(2024, 3, 1 + i % 2), t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, LINES)
    for _ in range(2):
        loads.archive_lines(lines, f"{scratch}/archive", max_file_bytes=100)
    back = loads.archived_text(spark, f"{scratch}/archive").collect()
    assert sorted((r["dt"], r["line"]) for r in back) == sorted((f"2024030{1 + i % 2}", t) for i, t in enumerate(texts))
    sizes = {r["file"]: r["file_size"] for r in back}
    assert sorted(sizes.values())[-1] == 501 and sorted(sizes.values())[-2] <= 100


def test_archive_report(spark, scratch):
    rows = [(1, "h", datetime(2024, 3, 1), "é"), (2, "h", datetime(2024, 3, 1), ""), (3, "h", datetime(2024, 3, 2), "a\n")]
    got = sorted(map(tuple, loads.archive_raw_log(spark, _tables(spark, scratch, rows)).collect()))
    assert got == [("20240301", 2, 2, 1, 4), ("20240302", 1, 2, 1, 4)]


def test_a_load_reads_only_the_folders_of_its_own_days(spark, scratch):
    days = spark.createDataFrame([(i, date(2024, 3, 1 + i)) for i in range(5)], "n int, event_day date")
    append_batch(days, f"{scratch}/table", ["event_day"])
    known = loads.of_same_days(read_append_table(spark, f"{scratch}/table", "n int, event_day date"), days.where("n in (1, 3)"))
    assert sorted(r["n"] for r in known.collect()) == [1, 3]
    assert len({r[0] for r in known.select("_metadata.file_path").collect()}) == 2
    scan = known._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [event_day" in scan.replace("isnotnull(event_day), ", "")
