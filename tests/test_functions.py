"""Parsers and scalar rules on hand-made rows (all rows below are made up for the tests)."""

from pyspark.sql import functions as F

from eventide.functions.actions import decode_actions, split_actions
from eventide.functions.ipv4 import ipv4_to_long
from eventide.functions.text import kept_tokens, literal_pattern
from eventide.functions.traffic import parse_traffic, split_valid_invalid


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_traffic_validation_rules(spark):
    lines = [
        "1709251200609, DL.Example.COM ,P1,C1,2021,2234,10.0.0.1,121.5,35.25",  # valid, padded, upper case
        "1709251200609,a.example,P1,C1,12k,1,10.0.0.1,1,2",                    # bytes not a number
        "1709251200609,a.example,P1,C1,-5,1,10.0.0.1,1,2",                     # negative bytes
        "1709251200609,a.example,P1",                                          # cut after three fields
        "1709251200609, ,P1,C1,5,1,10.0.0.1,1,2",                              # empty domain
        "1709251200609,a.example,P1,C1,5,x,10.0.0.1,1,2",                      # user id not an integer
        "1709251200609,a.example,,,0,7,10.0.0.1,,",                            # empty fields, trailing empties
        "1709251200609,a.example,P1,C1,5,7,10.0.0.1,NaN,2,extra",              # extra field, NaN coordinate
        "",
    ]
    good, bad = split_valid_invalid(_lines(spark, lines))
    rows = {r["line_id"]: r for r in good.collect()}
    assert sorted(rows) == [0, 6, 7]
    assert rows[0]["domain"] == "dl.example.com" and rows[0]["bytes"] == 2021
    assert rows[6]["province"] == "" and rows[6]["longitude"] is None
    assert rows[7]["longitude"] is None and rows[7]["latitude"] == 2.0
    assert sorted(r["line_id"] for r in bad.collect()) == [1, 2, 3, 4, 5, 8]


def test_action_decode_rules(spark):
    payloads = [
        '{"user_id": 5, "action": "view", "log_time": 1709251284, "props": {"a": 1, "d": {"x": "y"}}}',
        '{"user_id": "17", "action": "cart", "log_time": 1709256069, "props": "legacy"}',
        '{"user_id": 11, "action": "play", "log_time": 1709290100, "props": {"so',  # truncated
        '{"user_id": 12.5, "action": "x", "log_time": 1}',
        '{"user_id": 1, "action": null, "log_time": 5}',
        '{"user_id": 1, "action": "a", "log_time": "5"}',
        '{"action": "a", "log_time": 5}',
    ]
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)],
                               "topic_partition int, msg_offset long, payload string")
    good, bad = split_actions(df, with_props=True)
    rows = {r["msg_offset"]: r for r in good.collect()}
    assert sorted(rows) == [0, 1]
    assert rows[0]["props"] == {"a": "1", "d": '{"x": "y"}'} and rows[1]["props"] is None
    assert rows[1]["user_id"] == 17
    assert bad.count() == 5
    assert decode_actions(df).count() == 2


def test_tokenisers(spark):
    df = spark.createDataFrame([("a, b,,c  d,",), ("",), (",,",), ("x::y:",)], "line string")
    got = [r[0] for r in df.select(kept_tokens(F.col("line"))).collect()]
    assert got == [["a", "b", "c", "d"], [], [], ["x::y:"]]
    got = [r[0] for r in df.select(kept_tokens(F.col("line"), literal_pattern("::"))).collect()]
    assert got[3] == ["x", "y:"]


def test_ipv4_numbers(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("255.255.255.255",), ("256.1.1.1",), ("1.2.3",), ("a.b.c.d",),
                                (None,)], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [167772161, 4294967295, None, None, None, None]


def test_parse_keeps_only_requested_fields(spark):
    df = parse_traffic(_lines(spark, ["1,a.example,P,C,5,7,10.0.0.1,1,2"]), fields=["domain"])
    assert df.columns == ["line_id", "domain"]


def test_sql_functions(spark):
    from eventide.functions.sql_functions import register_sql_functions
    register_sql_functions(spark)
    r = spark.sql("SELECT ipv4_number('10.0.0.1') a, ipv4_number('1.2.3.256') b, "
                  "line_field('1, a.example ,P', 1) c").first()
    assert (r["a"], r["b"], r["c"]) == (167772161, None, "a.example")
