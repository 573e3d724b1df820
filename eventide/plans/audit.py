"""Samples of the access log for auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.sampling import sample_by
from eventide.operators.windows import ms_to_ts, window_start_ms
from eventide.plans.traffic import valid_lines

HOUR_MS = 3_600_000


def traffic_audit_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per UTC hour and province, the number of lines with traffic, their bytes, and
    ``n`` lines, large ones more often.  ``est_bytes`` summed over any kind of
    sampled line estimates the bytes of all such lines."""
    lines = valid_lines(spark, data_dir, fields=("event_ms", "province", "bytes")).where("bytes > 0 and province != ''")
    hours = lines.select("line_id", "bytes", "province", ms_to_ts(window_start_ms(F.col("event_ms"), HOUR_MS)).alias("hour_start"))
    sampled = sample_by(hours, ["hour_start", "province"], "line_id", "bytes", n)
    sample = F.col("sample").cast("array<struct<line_id: bigint, bytes: bigint, est_bytes: double>>")
    return sampled.select("hour_start", "province", F.col("rows").alias("lines"), F.col("total").alias("bytes"), sample.alias("sample"))
