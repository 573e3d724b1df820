"""Jobs over sensor readings (``sensor_readings``), arrival order = reading_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import classify_late, watermark_trace
from eventide.operators.scan import plan_bucket
from eventide.operators.udf import apply_per_window
from eventide.operators.windows import ms_to_ts, windowed
from eventide.sources.tables import read_table

WATERMARK_DELAY_MS = 10_000
WINDOW_MS = 3_000


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def sensor_tumbling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and reading count per sensor in 3-second windows."""
    r = _readings(spark, data_dir).filter(F.col("temperature").isNotNull())
    out = windowed(r, F.timestamp_seconds("event_sec"), "3 seconds", None, ["sensor_id"],
                   [F.avg("temperature").alias("avg_temp"), F.count(F.lit(1)).alias("readings")])
    return out.select("sensor_id", "window_start", "window_end", "avg_temp", "readings")


SENSOR_TUMBLING_AVG_SQL = """
SELECT sensor_id, make_timestamp((event_sec // 3) * 3 * 1000000) AS window_start,
       make_timestamp((event_sec // 3 + 1) * 3 * 1000000) AS window_end,
       avg(temperature) AS avg_temp, count(*) AS readings
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL"""

SUMMARY_SCHEMA = ("sensor_id string, window_start timestamp, window_end timestamp, readings bigint, "
                  "min_temp double, max_temp double, avg_temp double")


def summarize_window(rows: dict) -> list[tuple]:
    """The window function: count, extremes and mean of one sensor window."""
    t = rows["temperature"]
    return [(rows["sensor_id"][0], rows["window_start"][0], rows["window_end"][0], int(len(t)),
             float(t.min()), float(t.max()), float(t.mean()))]


def sensor_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function that sees every reading of a sensor's 3-second window."""
    r = _readings(spark, data_dir).filter(F.col("temperature").isNotNull()) \
        .select("sensor_id", "temperature", "event_sec")
    return apply_per_window(r, ["sensor_id"], F.timestamp_seconds("event_sec"), "3 seconds",
                            summarize_window, SUMMARY_SCHEMA)


SENSOR_WINDOW_SUMMARY_SQL = """
SELECT sensor_id, make_timestamp((event_sec // 3) * 3 * 1000000) AS window_start,
       make_timestamp((event_sec // 3 + 1) * 3 * 1000000) AS window_end,
       count(*) AS readings, min(temperature) AS min_temp, max(temperature) AS max_temp,
       avg(temperature) AS avg_temp
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY ALL"""


def sensor_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading in arrival order: highest event time so far (floor 0) and
    the watermark 10 s below it.  One watermark for the whole table."""
    raw = _readings(spark, data_dir)
    r = raw.select("reading_id", (F.col("event_sec") * 1000).alias("event_ms"))
    t = watermark_trace(r, ["reading_id"], F.col("event_ms"), WATERMARK_DELAY_MS,
                        plan_bucket(raw, "reading_id"), floor_ms=0)
    return t.select("reading_id", "event_ms", "max_ms", "watermark_ms")


SENSOR_WATERMARK_TRACE_SQL = """WITH r AS (
  SELECT reading_id, event_sec * 1000 AS event_ms,
         greatest(0, max(event_sec * 1000) OVER (ORDER BY reading_id)) AS max_ms FROM sensor_readings
)
SELECT reading_id, event_ms, max_ms, max_ms - 10000 AS watermark_ms FROM r"""


def sensor_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose 3-second window had closed (10 s delay) when they arrived."""
    raw = _readings(spark, data_dir)
    r = raw.select("reading_id", "sensor_id", (F.col("event_sec") * 1000).alias("event_ms"))
    c = classify_late(r, ["reading_id"], "event_ms", WINDOW_MS, WATERMARK_DELAY_MS,
                      plan_bucket(raw, "reading_id"), floor_ms=0)
    return c.filter(F.col("lateness") != "on_time").select(
        "reading_id", "sensor_id", "event_ms", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        "watermark_ms")


SENSOR_LATE_READINGS_SQL = """WITH r AS (
  SELECT reading_id, sensor_id, event_sec * 1000 AS event_ms,
         greatest(0, coalesce(max(event_sec * 1000) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS watermark_ms
  FROM sensor_readings
)
SELECT reading_id, sensor_id, event_ms, make_timestamp((event_ms // 3000) * 3000 * 1000) AS window_start, watermark_ms
FROM r WHERE (event_ms // 3000) * 3000 + 2999 <= watermark_ms"""
