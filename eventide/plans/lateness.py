"""Late access lines under a 2-second watermark delay and 5-second windows.

Valid lines are processed in arrival order (ingest_ts, line_id).  The
watermark before a line is the greatest earlier event time minus the delay;
a line whose window end minus 1 ms is at or below it is late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.functions.traffic import parse_traffic
from eventide.operators.lateness import classify_late
from eventide.operators.scan import plan_bucket
from eventide.operators.windows import ms_to_ts
from eventide.plans.sql_common import TRAFFIC_CTE
from eventide.sources.tables import read_table, spread_single_file

DELAY_MS = 2_000
WINDOW_MS = 5_000
ALLOWED_MS = 2_000


def classified_lines(spark: SparkSession, data_dir: str, allowed_ms: int = 0) -> DataFrame:
    raw = read_table(spark, data_dir, "traffic_lines")
    t = parse_traffic(spread_single_file(raw), fields=["event_ms", "domain", "bytes"],
                      keep=("line_id", "ingest_ts"))
    return classify_late(t, ["ingest_ts", "line_id"], "event_ms", WINDOW_MS, DELAY_MS,
                         plan_bucket(raw, "ingest_ts"), allowed_ms=allowed_ms)


def _window_cols():
    return [ms_to_ts(F.col("window_start_ms")).alias("window_start"),
            ms_to_ts(F.col("window_start_ms") + WINDOW_MS).alias("window_end")]


def late_traffic_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-domain 5-second window counts leaving out late lines."""
    c = classified_lines(spark, data_dir).filter(F.col("lateness") == "on_time")
    g = c.groupBy("window_start_ms", "domain").agg(F.count(F.lit(1)).alias("lines"),
                                                   F.sum("bytes").alias("bytes"))
    return g.select(*_window_cols(), "domain", "lines", "bytes")


def late_traffic_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late lines, as a side output with the watermark they missed."""
    c = classified_lines(spark, data_dir).filter(F.col("lateness") != "on_time")
    return c.select("line_id", "domain", "event_ms", ms_to_ts(F.col("window_start_ms")).alias("window_start"),
                    "watermark_ms")


def late_traffic_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and domain: on-time, accepted-late (within 2 s more) and
    too-late lines; bytes of the lines the window accepted.  Each accepted
    line is one re-emission of its window; the counts are the final state."""
    c = classified_lines(spark, data_dir, allowed_ms=ALLOWED_MS)
    g = c.groupBy("window_start_ms", "domain").agg(
        F.count_if(F.col("lateness") == "on_time").alias("on_time"),
        F.count_if(F.col("lateness") == "accepted_late").alias("accepted_late"),
        F.count_if(F.col("lateness") == "too_late").alias("too_late"),
        F.sum(F.when(F.col("lateness") != "too_late", F.col("bytes"))).alias("bytes"))
    return g.select(ms_to_ts(F.col("window_start_ms")).alias("window_start"), "domain", "on_time",
                    "accepted_late", "too_late", "bytes")


def late_window_refirings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result a window emits: one for all its on-time lines, then a corrected
    one for each late line still accepted (``line_id``), with the totals so far.

    The watermark never falls, so a window's on-time lines arrive before its late
    ones, and arrival order within the window is the order of its results."""
    c = classified_lines(spark, data_dir, allowed_ms=ALLOWED_MS).where("lateness <> 'too_late'")
    arrivals = Window.partitionBy("window_start_ms", "domain").orderBy("ingest_ts", "line_id")
    so_far = arrivals.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = F.col("lateness") == "accepted_late"
    last_on_time = ~late & F.coalesce(F.lead("lateness").over(arrivals) != "on_time", F.lit(True))
    totals = c.select("window_start_ms", "domain", "ingest_ts", "line_id", late.alias("late"),
                      (late | last_on_time).alias("emits"), F.count(F.lit(1)).over(so_far).alias("lines"),
                      F.sum("bytes").over(so_far).alias("bytes"))
    numbered = totals.withColumn("firing", F.sum(F.col("emits").cast("int")).over(so_far)).where("emits")
    return numbered.select(ms_to_ts(F.col("window_start_ms")).alias("window_start"), "domain", "firing",
                           F.when(F.col("late"), F.col("line_id")).alias("line_id"), "lines", "bytes")


_LATE_SQL = f"""{TRAFFIC_CTE}, c AS (
  SELECT line_id, domain, bytes, event_ms, (event_ms // 5000) * 5000 AS ws,
         max(event_ms) OVER (ORDER BY ingest_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM traffic
), k AS (
  SELECT *, CASE WHEN wm IS NOT NULL AND ws + 4999 <= wm THEN
              CASE WHEN ws + 4999 + 2000 > wm THEN 'accepted_late' ELSE 'too_late' END
            ELSE 'on_time' END AS lateness
  FROM c
)"""

LATE_TRAFFIC_DROPPED_SQL = f"""WITH {_LATE_SQL}
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, domain,
       count(*) AS lines, CAST(sum(bytes) AS BIGINT) AS bytes
FROM k WHERE lateness = 'on_time' GROUP BY ALL"""

LATE_TRAFFIC_OUTPUT_SQL = f"""WITH {_LATE_SQL}
SELECT line_id, domain, event_ms, make_timestamp(ws * 1000) AS window_start, wm AS watermark_ms
FROM k WHERE lateness <> 'on_time'"""

LATE_TRAFFIC_ALLOWED_SQL = f"""WITH {_LATE_SQL}
SELECT make_timestamp(ws * 1000) AS window_start, domain,
       count(*) FILTER (WHERE lateness = 'on_time') AS on_time,
       count(*) FILTER (WHERE lateness = 'accepted_late') AS accepted_late,
       count(*) FILTER (WHERE lateness = 'too_late') AS too_late,
       CAST(sum(bytes) FILTER (WHERE lateness <> 'too_late') AS BIGINT) AS bytes
FROM k GROUP BY ALL"""

LATE_WINDOW_REFIRINGS_SQL = f"""WITH {_LATE_SQL}, e AS (
  SELECT ws, domain, NULL AS line_id, 0 AS place, count(*) AS n, sum(bytes) AS b, false AS late
  FROM k WHERE lateness = 'on_time' GROUP BY ws, domain
  UNION ALL
  SELECT ws, domain, line_id, row_number() OVER (ORDER BY ingest_ts, line_id), 1, bytes, true
  FROM k JOIN (SELECT line_id, ingest_ts FROM traffic_lines) USING (line_id) WHERE lateness = 'accepted_late'
)
SELECT make_timestamp(ws * 1000) AS window_start, domain, row_number() OVER w AS firing, line_id,
       CAST(sum(n) OVER w AS BIGINT) AS lines, CAST(sum(b) OVER w AS BIGINT) AS bytes
FROM e WINDOW w AS (PARTITION BY ws, domain ORDER BY late, place)"""
