"""Reports that tell whether the data behind regional and traffic reports can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.functions.ipv4 import with_ipv4_number
from eventide.functions.traffic import parse_traffic
from eventide.operators.joins import range_lookup
from eventide.plans.sql_common import TRAFFIC_CTE
from eventide.plans.traffic import IP_NUMBER_SQL, access_lines, valid_lines
from eventide.sources.tables import read_table


def compare_line_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and bytes per combination of the province written in the line, that of its
    coordinates, and that of its client address ('' where there is none)."""
    lines = valid_lines(spark, data_dir, ["province", "bytes", "longitude", "latitude", "client_ip"], keep=())
    # Lines that agree in all three sources are looked up once.
    alike = lines.withColumnRenamed("province", "line_province").groupBy("line_province", "longitude", "latitude", "client_ip").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    replies = read_table(spark, data_dir, "geocode_replies").where("abs(longitude) < double('infinity') and abs(latitude) < double('infinity')")
    places = replies.groupBy("longitude", "latitude").agg(F.max_by(F.struct("province"), "reply_id").alias("place"))
    placed = with_ipv4_number(alike.join(places, ["longitude", "latitude"], "left"), "client_ip", "_ip")
    found = range_lookup(placed, F.col("_ip"), read_table(spark, data_dir, "ip_ranges"), "lo", "hi", ["province"], bucket_size=1 << 16)
    named = lambda column: F.coalesce(F.col(column), F.lit(""))
    return found.groupBy("line_province", named("place.province").alias("place_province"), named("province").alias("ip_province")).agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"))


COMPARE_LINE_PROVINCES_SQL = f"""WITH {TRAFFIC_CTE}, t AS (
  SELECT province, bytes, TRY_CAST(s_lon AS DOUBLE) AS longitude, TRY_CAST(s_lat AS DOUBLE) AS latitude, {IP_NUMBER_SQL} AS ip FROM traffic
), g AS (
  SELECT longitude, latitude, province FROM geocode_replies
  QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY reply_id DESC) = 1
)
SELECT t.province AS line_province, coalesce(g.province, '') AS place_province, coalesce(r.province, '') AS ip_province,
       count(*) AS lines, CAST(sum(bytes) AS BIGINT) AS bytes
FROM t LEFT JOIN g ON g.longitude = t.longitude AND g.latitude = t.latitude AND isfinite(t.longitude) AND isfinite(t.latitude)
LEFT JOIN ip_ranges r ON t.ip BETWEEN r.lo AND r.hi GROUP BY ALL"""

HOUR_MS = 3_600_000


def domain_traffic_alarms(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Hours in which a domain that was used in each of the 24 hours before carries more
    than ``factor`` times its usual bytes (the median of those hours), or less than the
    usual divided by it.  Re-shipped lines count once."""
    lines = parse_traffic(access_lines(spark, data_dir).select("line").distinct(), fields=["event_ms", "domain", "bytes"], keep=())
    hours = lines.groupBy("domain", F.floor(F.col("event_ms") / HOUR_MS).alias("hour")).agg(F.sum("bytes").alias("bytes"))
    # An hour without lines can be judged too; it follows one with lines.
    candidates = (hours.select("domain", "hour", "bytes", F.explode(F.array(F.lit(0), F.lit(1))).alias("after"))
                  .groupBy("domain", (F.col("hour") + F.col("after")).alias("hour"))
                  .agg(F.max(F.when(F.col("after") == 0, F.col("bytes"))).alias("sent")))
    day_before = Window.partitionBy("domain").orderBy("hour").rangeBetween(-24, -1)
    judged = candidates.withColumn("_day", F.sort_array(F.collect_list("sent").over(day_before))).where(F.size("_day") == 24)
    last = hours.agg(F.max("hour").alias("_last"))
    judged = judged.join(F.broadcast(last), F.col("hour") <= F.col("_last")).select(
        "domain", F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), F.coalesce("sent", F.lit(0)).alias("bytes"),
        ((F.get("_day", F.lit(11)) + F.get("_day", F.lit(12))) / 2).alias("usual_bytes"))
    alarm = (F.when(F.col("bytes") > F.col("usual_bytes") * factor, "surge")
             .when(F.col("bytes") * factor < F.col("usual_bytes"), "drop"))
    return judged.withColumn("alarm", alarm).where("alarm is not null")


DOMAIN_TRAFFIC_ALARMS_SQL = f"""WITH {TRAFFIC_CTE}, h AS (
  SELECT domain, event_ms // 3600000 AS hour, CAST(sum(bytes) AS BIGINT) AS bytes
  FROM (SELECT DISTINCT line, domain, event_ms, bytes FROM traffic) GROUP BY ALL
), c AS (
  SELECT domain, hour FROM h UNION SELECT domain, hour + 1 FROM h WHERE hour < (SELECT max(hour) FROM h)
), j AS (
  SELECT c.domain, c.hour, median(b.bytes) AS usual_bytes FROM c JOIN h b ON b.domain = c.domain AND b.hour BETWEEN c.hour - 24 AND c.hour - 1
  GROUP BY ALL HAVING count(*) = 24
), a AS (SELECT j.*, coalesce(h.bytes, 0) AS bytes FROM j LEFT JOIN h USING (domain, hour))
SELECT domain, make_timestamp(hour * 3600000000) AS hour_start, bytes, usual_bytes,
       CASE WHEN bytes > 3 * usual_bytes THEN 'surge' ELSE 'drop' END AS alarm
FROM a WHERE bytes > 3 * usual_bytes OR bytes * 3 < usual_bytes"""
