"""Plan shape: scans read only the columns they need, small dimensions are
broadcast, built-in jobs run no Python, and top-k limits per task."""

import io
from contextlib import redirect_stdout

from eventide.plans import orders, traffic


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_totals_read_one_column_and_stay_in_the_jvm(spark, small_dir):
    plan = _plan(traffic.domain_traffic_totals(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_small_dimension_is_broadcast(spark, small_dir):
    plan = _plan(orders.order_city_static(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(traffic.top_domains_hourly(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_range_join_probes_a_broadcast(spark, small_dir):
    plan = _plan(traffic.ip_to_region(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_rule_partitioning_stores_three_partitions(spark, scratch):
    import os
    from datetime import datetime

    from tests.test_loads import _line, _tables
    hot = "live.brightwave.example"
    lines = [_line(hot), _line("a.example"), _line("b.example"), _line("c.example"), _line(hot.upper())]
    folder = _tables(spark, scratch, [(i, "h", datetime(2024, 3, 1), x) for i, x in enumerate(lines)])
    df = traffic.partition_traffic_by_rule(spark, folder, out_dir=f"{scratch}/lines")
    assert sorted(p for p in os.listdir(f"{scratch}/lines") if "=" in p) == [f"part_no={n}" for n in range(3)]
    assert sorted(map(tuple, df.collect())) == [(0, hot, 0), (1, "a.example", 1), (2, "b.example", 2), (3, "c.example", 2), (4, hot, 0)]
