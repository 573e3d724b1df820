"""Writing small made-up tables in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write(spark, folder: str, name: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def traffic(spark, folder: str, records: list[tuple]) -> None:
    """records: (domain, bytes[, province, city]) in arrival order."""
    rows = []
    for i, rec in enumerate(records):
        domain, nbytes = rec[0], rec[1]
        province = rec[2] if len(rec) > 2 else "P"
        city = rec[3] if len(rec) > 3 else "C"
        line = f"{1709251200000 + i * 1000},{domain},{province},{city},{nbytes},{i},10.0.0.{i % 250},1.0,2.0"
        rows.append((i, "edge", at(i), line))
    write(spark, folder, "traffic_lines", rows, "line_id long, edge_host string, ingest_ts timestamp, line string")


def actions(spark, folder: str, records: list[tuple], partition: int = 0) -> None:
    """records: (user_id, action) in arrival order."""
    rows = [(i, partition, at(i), str(u), f'{{"user_id": {u}, "action": "{a}", "log_time": {1709251200 + i}}}')
            for i, (u, a) in enumerate(records)]
    write(spark, folder, "action_msgs", rows,
          "msg_offset long, topic_partition int, broker_ts timestamp, msg_key string, payload string")
