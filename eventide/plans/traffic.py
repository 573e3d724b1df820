"""Jobs over the CDN access log (``traffic_lines``).

All jobs start from the same parse (``eventide.functions.traffic``); invalid
lines are left out unless a job says otherwise.  Arrival order is
(ingest_ts, line_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.functions.ipv4 import with_ipv4_number
from eventide.functions.numbers import epoch_ms, utc_date, utc_date_of_ms
from eventide.functions.traffic import parse_traffic, split_valid_invalid
from eventide.operators.joins import lookup, one_row_per_key, range_lookup
from eventide.operators.scan import plan_bucket, running_aggregate
from eventide.operators.windows import ms_to_ts, windowed
from eventide.plans.sql_common import TRAFFIC_CTE
from eventide.session import scratch_dir, shared_path
from eventide.sources.tables import read_table, spread_single_file

ARRIVAL = ["ingest_ts", "line_id"]


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_single_file(read_table(spark, data_dir, "traffic_lines"))


def valid_lines(spark: SparkSession, data_dir: str, fields, keep=("line_id",)) -> DataFrame:
    return parse_traffic(access_lines(spark, data_dir), fields=fields, keep=keep)


# ---------------------------------------------------------------- parse


def parse_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access lines; see ``traffic_quarantine`` for the rejected ones."""
    good, _ = split_valid_invalid(access_lines(spark, data_dir))
    return good


def traffic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing validation, with their raw text."""
    _, bad = split_valid_invalid(access_lines(spark, data_dir))
    return bad


PARSE_TRAFFIC_LINES_SQL = f"""WITH {TRAFFIC_CTE}
SELECT line_id, event_ms, domain, province, city, bytes, user_id, client_ip,
       CASE WHEN regexp_full_match(s_lon, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s_lon AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(s_lat, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s_lat AS DOUBLE) END AS latitude
FROM traffic"""


# ---------------------------------------------------------------- totals


def domain_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and lines per domain, largest total first (ties by domain)."""
    t = valid_lines(spark, data_dir, ["domain", "bytes"], keep=())
    return (t.groupBy("domain").agg(F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("total_bytes"), F.asc("domain")))


DOMAIN_TRAFFIC_TOTALS_SQL = f"""WITH {TRAFFIC_CTE}
SELECT domain, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS lines
FROM traffic GROUP BY domain ORDER BY total_bytes DESC, domain"""


def large_transfers(spark: SparkSession, data_dir: str, n: int = 4000) -> DataFrame:
    """Lines whose byte count is strictly above ``n``."""
    t = valid_lines(spark, data_dir, ["domain", "bytes"])
    return t.filter(F.col("bytes") > F.lit(n))


LARGE_TRANSFERS_SQL = f"""WITH {TRAFFIC_CTE}
SELECT line_id, domain, bytes FROM traffic WHERE bytes > 4000"""


def dedupe_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct line text: the first arrival and the copy count.
    Invalid lines are kept."""
    raw = access_lines(spark, data_dir)
    first = F.min_by(F.struct("line_id", "edge_host", "ingest_ts"), F.struct("ingest_ts", "line_id"))
    return (raw.groupBy("line").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select("_f.line_id", "_f.edge_host", "_f.ingest_ts", "copies"))


DEDUPE_TRAFFIC_LINES_SQL = """
SELECT arg_min(line_id, (ingest_ts, line_id)) AS line_id,
       arg_min(edge_host, (ingest_ts, line_id)) AS edge_host,
       min(ingest_ts) AS ingest_ts, count(*) AS copies
FROM traffic_lines GROUP BY line"""


def late_share_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge node and ingest day, lines arriving over five minutes late."""
    t = valid_lines(spark, data_dir, ["event_ms"], keep=("line_id", "edge_host", "ingest_ts"))
    delay = epoch_ms(F.col("ingest_ts")) - F.col("event_ms")
    return (t.groupBy("edge_host", utc_date(F.col("ingest_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(delay > F.lit(300_000)).alias("late_lines"))
            .withColumn("late_share", F.col("late_lines") / F.col("lines")))


LATE_SHARE_BY_HOST_SQL = f"""WITH {TRAFFIC_CTE}
SELECT edge_host, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingest_ts) // 1000 - event_ms > 300000) AS late_lines,
       (count(*) FILTER (WHERE epoch_us(ingest_ts) // 1000 - event_ms > 300000)) / count(*) AS late_share
FROM traffic GROUP BY ALL"""


# ---------------------------------------------------------------- windows


def province_sliding_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per province in 1 h windows sliding by 10 min, by window end.

    Views are counted per 10 minutes first; only those counts go into six windows each."""
    t = valid_lines(spark, data_dir, ["event_ms", "province"], keep=()).filter(F.length("province") > 0)
    step = (F.floor(F.col("event_ms") / 600_000) * 600_000).cast("bigint")
    counts = t.groupBy(step.alias("step_ms"), "province").agg(F.count(F.lit(1)).alias("views"))
    w = F.window(ms_to_ts(F.col("step_ms")), "1 hour", "10 minutes")
    return (counts.groupBy(w.alias("w"), "province").agg(F.sum("views").alias("views"))
            .select(F.col("w.end").alias("window_end"), "province", "views"))


PROVINCE_SLIDING_VIEWS_SQL = f"""WITH {TRAFFIC_CTE}, shifted AS (
  SELECT province, (event_ms // 600000 - i) * 600000 + 3600000 AS end_ms
  FROM traffic, range(0, 6) AS r(i) WHERE province <> ''
)
SELECT make_timestamp(end_ms * 1000) AS window_end, province, count(*) AS views
FROM shifted GROUP BY ALL"""


def hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per one-hour window, by window end.

    Written as two aggregates (distinct (hour, user), then count per hour)
    so each stage pre-aggregates before its shuffle."""
    t = valid_lines(spark, data_dir, ["event_ms", "user_id"], keep=())
    hour_end = (F.floor(F.col("event_ms") / 3_600_000) + 1) * 3_600_000
    pairs = t.select(hour_end.cast("bigint").alias("end_ms"), "user_id").distinct()
    return (pairs.groupBy("end_ms").agg(F.count(F.lit(1)).alias("visitors"))
            .select(ms_to_ts(F.col("end_ms")).alias("window_end"), "visitors"))


HOURLY_UNIQUE_VISITORS_SQL = f"""WITH {TRAFFIC_CTE}
SELECT make_timestamp((event_ms // 3600000 + 1) * 3600000 * 1000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM traffic GROUP BY 1"""


# Registers per sketch, as a power of two: errors stay well below 5%.
SKETCH_BITS = 14


def _estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch)


def rolling_day_visitors(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Estimated distinct users per province over the 24 hours up to each full hour.

    One sketch per hour and province is stored in ``summary_dir`` (a new folder);
    the days are merged from those, without reading the lines again."""
    t = valid_lines(spark, data_dir, ["event_ms", "province", "user_id"], keep=()).where("province <> ''")
    folder = summary_dir or f"{scratch_dir(spark, 'hourly-visitors')}/summaries"
    (t.groupBy(F.floor(F.col("event_ms") / 3_600_000).alias("hour"), "province")
     .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")).write.parquet(folder))
    ends = spark.read.parquet(folder).withColumn("end", F.explode(F.sequence(F.col("hour") + 1, F.col("hour") + 24)))
    merged = ends.groupBy("end", "province").agg(_estimate(F.hll_union_agg("sketch")).alias("visitors"))
    return merged.select(ms_to_ts(F.col("end") * 3_600_000).alias("window_end"), "province", "visitors")


def enrich_traffic_geocode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province, city and district of each line's coordinates from recorded replies
    of a geocoder; the latest reply to a pair of coordinates counts."""
    t = valid_lines(spark, data_dir, ["event_ms", "domain", "bytes", "latitude", "longitude"])
    finite = lambda c: F.when(F.abs(c) < float("inf"), c)
    t = t.withColumns({c: finite(F.col(c)) for c in ("latitude", "longitude")})
    place = F.struct("province", "city", "district")
    replies = (read_table(spark, data_dir, "geocode_replies").groupBy("longitude", "latitude")
               .agg(F.max_by(place, "reply_id").alias("place")))
    return t.join(replies, ["longitude", "latitude"], "left").select(
        "line_id", "event_ms", "domain", "bytes", "latitude", "longitude",
        *[F.coalesce(F.col(f"place.{c}"), F.lit("")).alias(c) for c in ("province", "city", "district")])


def owner_peak_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily billing figures per owner account: total bytes, the busiest five
    minutes and the 95th percentile of the day's 288 five-minute sums (the 15th
    largest; windows without lines count as zero).  Re-shipped lines count once."""
    raw = access_lines(spark, data_dir).select("line").distinct()
    t = parse_traffic(raw, fields=["event_ms", "domain", "bytes"], keep=())
    window = F.floor(F.col("event_ms") / 300_000)
    per_domain = t.groupBy("domain", window.alias("window")).agg(F.sum("bytes").alias("bytes"))
    owned = lookup(per_domain, "domain", owner_per_domain(spark, data_dir), "domain", "user_id", "owner_id",
                   default=None).where("owner_id is not null")
    sums = owned.groupBy("owner_id", "window").agg(F.sum("bytes").alias("bytes"))
    day = F.floor(F.col("window") / 288)
    largest = Window.partitionBy("owner_id", day).orderBy(F.col("bytes").desc(), "window")
    ranked = sums.withColumn("place", F.row_number().over(largest))
    return (ranked.groupBy("owner_id", utc_date_of_ms(day * 86_400_000).alias("day"))
            .agg(F.sum("bytes").alias("total_bytes"), F.max("bytes").alias("peak_bytes"),
                 F.coalesce(F.max(F.when(F.col("place") == 15, F.col("bytes"))), F.lit(0)).alias("p95_bytes")))


def approx_hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per one-hour window (HyperLogLog sketches)."""
    t = valid_lines(spark, data_dir, ["event_ms", "user_id"], keep=())
    hour_end = ((F.floor(F.col("event_ms") / 3_600_000) + 1) * 3_600_000).cast("bigint")
    return (t.groupBy(hour_end.alias("end_ms"))
            .agg(_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).alias("visitors"))
            .select(ms_to_ts(F.col("end_ms")).alias("window_end"), "visitors"))


def approx_daily_domain_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per domain and UTC day (HyperLogLog sketches)."""
    t = valid_lines(spark, data_dir, ["event_ms", "domain", "user_id"], keep=())
    return (t.groupBy("domain", utc_date_of_ms(F.col("event_ms")).alias("day"))
            .agg(_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).alias("visitors")))


def domain_tumbling_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and lines per domain in 5-second tumbling windows."""
    t = valid_lines(spark, data_dir, ["event_ms", "domain", "bytes"], keep=())
    return windowed(t, ms_to_ts(F.col("event_ms")), "5 seconds", None, ["domain"],
                    [F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("lines")])


DOMAIN_TUMBLING_BYTES_SQL = f"""WITH {TRAFFIC_CTE}
SELECT make_timestamp((event_ms // 5000) * 5000 * 1000) AS window_start,
       make_timestamp((event_ms // 5000 + 1) * 5000 * 1000) AS window_end,
       domain, CAST(sum(bytes) AS BIGINT) AS bytes, count(*) AS lines
FROM traffic GROUP BY ALL"""


def domain_sliding_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per domain in 6-second windows sliding by 2 seconds."""
    t = valid_lines(spark, data_dir, ["event_ms", "domain", "bytes"], keep=())
    return windowed(t, ms_to_ts(F.col("event_ms")), "6 seconds", "2 seconds", ["domain"],
                    [F.sum("bytes").alias("bytes")])


DOMAIN_SLIDING_BYTES_SQL = f"""WITH {TRAFFIC_CTE}, shifted AS (
  SELECT domain, bytes, (event_ms // 2000 - i) * 2000 AS start_ms
  FROM traffic, range(0, 3) AS r(i)
)
SELECT make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 6000) * 1000) AS window_end,
       domain, CAST(sum(bytes) AS BIGINT) AS bytes
FROM shifted GROUP BY ALL"""


def top_domains_hourly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` domains with most bytes per event-time hour.

    ``row_number <= k`` lets Spark apply a per-partition group limit before
    the window's shuffle, so only k candidates per hour and task move."""
    from pyspark.sql import Window
    t = valid_lines(spark, data_dir, ["event_ms", "domain", "bytes"], keep=())
    hour = (F.floor(F.col("event_ms") / 3_600_000) * 3_600_000).cast("bigint")
    per = t.groupBy(hour.alias("hour_ms"), "domain").agg(F.sum("bytes").alias("bytes"))
    w = Window.partitionBy("hour_ms").orderBy(F.desc("bytes"), F.asc("domain"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(ms_to_ts(F.col("hour_ms")).alias("hour_start"), F.col("rank").cast("int"),
                    "domain", "bytes"))


TOP_DOMAINS_HOURLY_SQL = f"""WITH {TRAFFIC_CTE}, per AS (
  SELECT event_ms // 3600000 AS h, domain, CAST(sum(bytes) AS BIGINT) AS bytes FROM traffic GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY bytes DESC, domain) AS rank FROM per
)
SELECT make_timestamp(h * 3600000 * 1000) AS hour_start, CAST(rank AS INTEGER) AS rank, domain, bytes
FROM ranked WHERE rank <= 10"""


# ---------------------------------------------------------------- running values


def _running(spark: SparkSession, data_dir: str, fields, aggs: dict,
             inclusive: bool = True) -> DataFrame:
    t = parse_traffic(access_lines(spark, data_dir), fields=fields, keep=("line_id", "ingest_ts"))
    bucket = plan_bucket(read_table(spark, data_dir, "traffic_lines"), "ingest_ts")
    return running_aggregate(t, ["domain"], ARRIVAL, aggs, bucket, inclusive)


def domain_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the domain's byte total up to and including the line."""
    r = _running(spark, data_dir, ["domain", "bytes"], {"running_bytes": ("sum", F.col("bytes"))})
    return r.select("line_id", "domain", "running_bytes")


DOMAIN_RUNNING_TOTAL_SQL = f"""WITH {TRAFFIC_CTE}
SELECT line_id, domain, CAST(sum(bytes) OVER (PARTITION BY domain ORDER BY ingest_ts, line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_bytes
FROM traffic"""


def domain_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the largest byte count of the domain so far."""
    r = _running(spark, data_dir, ["domain", "bytes"], {"max_bytes": ("max", F.col("bytes"))})
    return r.select("line_id", "domain", "max_bytes")


DOMAIN_RUNNING_MAX_SQL = f"""WITH {TRAFFIC_CTE}
SELECT line_id, domain, max(bytes) OVER (PARTITION BY domain ORDER BY ingest_ts, line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_bytes
FROM traffic"""


def domain_name_length_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, running total of the domain name's length over its lines."""
    r = _running(spark, data_dir, ["domain"],
                 {"total_length": ("sum", F.length("domain").cast("bigint"))})
    return r.select("line_id", "domain", "total_length")


DOMAIN_NAME_LENGTH_RUNNING_SQL = f"""WITH {TRAFFIC_CTE}
SELECT line_id, domain, CAST(sum(length(domain)) OVER (PARTITION BY domain ORDER BY ingest_ts, line_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_length
FROM traffic"""


def classify_domain_accounts(spark: SparkSession, data_dir: str, limit: int = 6000) -> DataFrame:
    """Label each line by its domain's running total: regular up to ``limit``, major above."""
    r = _running(spark, data_dir, ["domain", "bytes"], {"running_bytes": ("sum", F.col("bytes"))})
    return r.select("line_id", "domain", "running_bytes",
                    F.when(F.col("running_bytes") <= limit, "regular").otherwise("major").alias("account"))


CLASSIFY_DOMAIN_ACCOUNTS_SQL = f"""WITH {TRAFFIC_CTE}, r AS (
  SELECT line_id, domain, CAST(sum(bytes) OVER (PARTITION BY domain ORDER BY ingest_ts, line_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_bytes FROM traffic
)
SELECT *, CASE WHEN running_bytes <= 6000 THEN 'regular' ELSE 'major' END AS account FROM r"""


def domain_total_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of per-domain totals: a later line retracts the old
    total (step 0) and adds the new one (step 1)."""
    r = _running(spark, data_dir, ["domain", "bytes"],
                 {"total": ("sum", F.col("bytes")), "n": ("count", F.lit(1))})
    change = F.array(
        F.struct(F.lit(0).alias("step"), F.lit(False).alias("is_add"),
                 (F.col("total") - F.col("bytes")).alias("total")),
        F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"), F.col("total").alias("total")))
    kept = F.filter(change, lambda c: (c["step"] == 1) | (F.col("n") > 1))
    return (r.select("line_id", "domain", F.explode(kept).alias("c"))
            .select("line_id", "c.step", "c.is_add", "domain", "c.total"))


DOMAIN_TOTAL_RETRACTIONS_SQL = f"""WITH {TRAFFIC_CTE}, r AS (
  SELECT line_id, domain, bytes,
         CAST(sum(bytes) OVER (PARTITION BY domain ORDER BY ingest_ts, line_id) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY domain ORDER BY ingest_ts, line_id) AS n
  FROM traffic
)
SELECT line_id, 1 AS step, true AS is_add, domain, total FROM r
UNION ALL
SELECT line_id, 0 AS step, false AS is_add, domain, total - bytes FROM r WHERE n > 1"""


# ---------------------------------------------------------------- enrichment


def owner_per_domain(spark: SparkSession, data_dir: str, pick: str = "first") -> DataFrame:
    owners = read_table(spark, data_dir, "domain_owners")
    return one_row_per_key(owners, "domain", "user_id", "mapping_id", pick)


def traffic_owner_last_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner account per line from the last mapping row of its domain."""
    t = valid_lines(spark, data_dir, ["domain"])
    out = lookup(t, "domain", owner_per_domain(spark, data_dir, "last"), "domain", "user_id", "owner_id")
    return out.select("line_id", "owner_id")


TRAFFIC_OWNER_LAST_MATCH_SQL = f"""WITH {TRAFFIC_CTE}, o AS (
  SELECT domain, arg_max_null(user_id, mapping_id) AS user_id FROM domain_owners GROUP BY domain
)
SELECT line_id, coalesce(o.user_id, '') AS owner_id FROM traffic t LEFT JOIN o USING (domain)"""


def owner_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, lines and distinct domains per owner (first mapping row; '' for none)."""
    t = valid_lines(spark, data_dir, ["domain", "bytes"], keep=())
    per_domain = t.groupBy("domain").agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    e = lookup(per_domain, "domain", owner_per_domain(spark, data_dir), "domain", "user_id", "owner_id")
    # Each domain has one owner, so per-domain totals roll up without a
    # distinct aggregate: one row per domain reaches the owner stage.
    return e.groupBy("owner_id").agg(F.count(F.lit(1)).alias("domains"),
                                     F.sum("lines").alias("lines"),
                                     F.sum("bytes").alias("total_bytes"))


OWNER_TRAFFIC_REPORT_SQL = f"""WITH {TRAFFIC_CTE}, o AS (
  SELECT domain, arg_min_null(user_id, mapping_id) AS user_id FROM domain_owners GROUP BY domain
)
SELECT coalesce(o.user_id, '') AS owner_id, count(DISTINCT domain) AS domains, count(*) AS lines,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM traffic t LEFT JOIN o USING (domain) GROUP BY 1"""


def with_region(t: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    ranges = read_table(spark, data_dir, "ip_ranges")
    numbered = with_ipv4_number(t, "client_ip", "_ip")
    joined = range_lookup(numbered, F.col("_ip"), ranges, "lo", "hi",
                          ["province", "city"], bucket_size=1 << 16)
    return joined.withColumn("region", F.concat(F.col("province"), F.lit("-"), F.col("city"))) \
        .drop("province", "city", "_ip")


def ip_to_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """'province-city' of each line's client address from the range table."""
    t = valid_lines(spark, data_dir, ["client_ip"])
    return with_region(t, spark, data_dir).select("line_id", "client_ip", "region")


IP_NUMBER_SQL = """
CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
      AND list_bool_and(list_transform(string_split(client_ip, '.'), lambda x: CAST(x AS BIGINT) <= 255))
     THEN CAST(string_split(client_ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(client_ip, '.')[2] AS BIGINT) * 65536
          + CAST(string_split(client_ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(client_ip, '.')[4] AS BIGINT)
END"""

IP_TO_REGION_SQL = f"""WITH {TRAFFIC_CTE}, t AS (SELECT line_id, client_ip, {IP_NUMBER_SQL} AS ip FROM traffic)
SELECT t.line_id, t.client_ip, r.province || '-' || r.city AS region
FROM t LEFT JOIN ip_ranges r ON t.ip BETWEEN r.lo AND r.hi"""


def region_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and bytes per event-time hour and client region (null region is a group).

    Totals per hour and address come first, so each address is looked up once an hour."""
    t = valid_lines(spark, data_dir, ["event_ms", "client_ip", "bytes"], keep=())
    hour = (F.floor(F.col("event_ms") / 3_600_000) * 3_600_000).cast("bigint")
    totals = t.groupBy(hour.alias("h"), "client_ip").agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    return (with_region(totals, spark, data_dir).groupBy("h", "region")
            .agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"))
            .select(ms_to_ts(F.col("h")).alias("hour_start"), "region", "lines", "bytes"))


REGION_HOURLY_TRAFFIC_SQL = f"""WITH {TRAFFIC_CTE}, t AS (SELECT event_ms, bytes, {IP_NUMBER_SQL} AS ip FROM traffic)
SELECT make_timestamp((event_ms // 3600000) * 3600000 * 1000) AS hour_start,
       r.province || '-' || r.city AS region, count(*) AS lines, CAST(sum(bytes) AS BIGINT) AS bytes
FROM t LEFT JOIN ip_ranges r ON t.ip BETWEEN r.lo AND r.hi GROUP BY ALL"""


# ---------------------------------------------------------------- routing and sinks


def _provinces_and_cities(spark: SparkSession, data_dir: str) -> tuple:
    """Province A (of city 1001), province B (of the smallest city id whose
    province differs from A) and the names of cities 1001 and 1002, read
    from the fixed city table as four scalars."""
    cities = read_table(spark, data_dir, "cities")
    a_row = cities.filter(F.col("city_id") == 1001).select("province", "city_name").first()
    a, x = (a_row["province"], a_row["city_name"]) if a_row else (None, None)
    b_row = (cities.filter(F.col("province").isNotNull() & (F.col("province") != F.lit(a)))
             .orderBy("city_id").select("province").first())
    y_row = cities.filter(F.col("city_id") == 1002).select("city_name").first()
    return a, (b_row["province"] if b_row else None), x, (y_row["city_name"] if y_row else None)


def tag_traffic_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of province A tagged 'province_a', of province B 'province_b';
    other lines have no tag and vanish.  Tags form a list per line, so one
    line could carry several."""
    a, b, _, _ = _provinces_and_cities(spark, data_dir)
    t = valid_lines(spark, data_dir, ["province", "bytes"])
    tags = F.array_compact(F.array(F.when(F.col("province") == F.lit(a), F.lit("province_a")),
                                   F.when(F.col("province") == F.lit(b), F.lit("province_b"))))
    return t.select("line_id", F.explode(tags).alias("tag"), "province", "bytes")


TAG_TRAFFIC_BY_PROVINCE_SQL = f"""WITH {TRAFFIC_CTE},
a AS (SELECT province FROM cities WHERE city_id = 1001),
b AS (SELECT province FROM cities WHERE province IS NOT NULL AND province <> (SELECT province FROM a) ORDER BY city_id LIMIT 1)
SELECT line_id, CASE WHEN province = (SELECT province FROM a) THEN 'province_a' ELSE 'province_b' END AS tag, province, bytes
FROM traffic WHERE province = (SELECT province FROM a) OR province = (SELECT province FROM b)"""


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route lines: province A by city to 'city_1001' / 'city_1002' (other
    cities vanish), province B to 'province_b', all others vanish."""
    a, b, x, y = _provinces_and_cities(spark, data_dir)
    t = valid_lines(spark, data_dir, ["province", "city", "bytes"])
    p, c = F.col("province"), F.col("city")
    route = (F.when((p == F.lit(a)) & (c == F.lit(x)), "city_1001")
             .when((p == F.lit(a)) & (c == F.lit(y)), "city_1002")
             .when((p == F.lit(b)) & (p != F.lit(a)), "province_b"))
    return t.withColumn("route", route).filter(F.col("route").isNotNull()) \
        .select("line_id", "route", "province", "city", "bytes")


def route_traffic_by_region(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the routed lines with one output folder per route
    (``route=<name>``) in one pass, and return what was written.  ``out_dir``
    must not exist yet; by default a new folder under the checkpoint root."""
    out = out_dir or f"{scratch_dir(spark, 'routes')}/routes"
    route_traffic(spark, data_dir).write.partitionBy("route").parquet(out)
    back = spark.read.parquet(out)
    return back.select("line_id", F.col("route").cast("string"), "province", "city", "bytes")


ROUTE_TRAFFIC_BY_REGION_SQL = f"""WITH {TRAFFIC_CTE},
a AS (SELECT province, city_name FROM cities WHERE city_id = 1001),
y AS (SELECT city_name FROM cities WHERE city_id = 1002),
b AS (SELECT province FROM cities WHERE province IS NOT NULL AND province <> (SELECT province FROM a) ORDER BY city_id LIMIT 1),
r AS (
  SELECT line_id, CASE WHEN province = (SELECT province FROM a) AND city = (SELECT city_name FROM a) THEN 'city_1001'
                       WHEN province = (SELECT province FROM a) AND city = (SELECT city_name FROM y) THEN 'city_1002'
                       WHEN province = (SELECT province FROM b) THEN 'province_b' END AS route,
         province, city, bytes
  FROM traffic
)
SELECT * FROM r WHERE route IS NOT NULL"""


def partition_traffic_by_rule(spark: SparkSession, data_dir: str,
                              d0: str = "live.brightwave.example", out_dir: str | None = None) -> DataFrame:
    """Store the lines in exactly three partitions: domain ``d0`` in 0, the
    domain of owner mapping 1 in 1, every other domain in 2.  Each is a folder
    ``part_no=N`` with as many files as there are writing tasks; one without lines
    has no folder."""
    owners = read_table(spark, data_dir, "domain_owners")
    d1_row = owners.filter(F.col("mapping_id") == 1).select("domain").first()
    d1 = d1_row["domain"] if d1_row else None
    t = valid_lines(spark, data_dir, ["domain"])
    part = (F.when(F.col("domain") == F.lit(d0), 0).when(F.col("domain") == F.lit(d1), 1)
            .otherwise(2)).cast("int")
    out = out_dir or f"{scratch_dir(spark, 'by-rule')}/lines"
    t.withColumn("part_no", part).write.partitionBy("part_no").parquet(out)
    return spark.read.schema("line_id bigint, domain string, part_no int").parquet(out)


PARTITION_TRAFFIC_BY_RULE_SQL = f"""WITH {TRAFFIC_CTE}
SELECT line_id, domain, CAST(CASE WHEN domain = 'live.brightwave.example' THEN 0
                                  WHEN domain = (SELECT domain FROM domain_owners WHERE mapping_id = 1) THEN 1
                                  ELSE 2 END AS INTEGER) AS part_no
FROM traffic"""


def domain_totals_text(spark: SparkSession, data_dir: str, label: str = "traffic") -> DataFrame:
    """One labelled line per domain: ``<label>> <domain>,<total bytes>``."""
    t = valid_lines(spark, data_dir, ["domain", "bytes"], keep=())
    g = t.groupBy("domain").agg(F.sum("bytes").alias("total"))
    return g.select("domain", F.concat(F.lit(label), F.lit("> "), F.col("domain"), F.lit(","),
                                       F.col("total").cast("string")).alias("text"))


def labelled_line_sink(spark: SparkSession, data_dir: str, label: str = "traffic", files: int = 4,
                       out_dir: str | None = None) -> DataFrame:
    """Write the labelled per-domain lines as ``files`` text files into a new
    folder and return the lines read back (domain recovered from the text)."""
    out = out_dir or f"{scratch_dir(spark, 'labelled')}/lines"
    domain_totals_text(spark, data_dir, label).select("text").repartition(files).write.text(out)
    back = spark.read.text(out).withColumnRenamed("value", "text")
    prefix_len = len(label) + 2
    body = F.substring(F.col("text"), prefix_len + 1, 1 << 30)
    domain = F.regexp_extract(body, r"^(.*),[0-9]+$", 1)
    return back.select(domain.alias("domain"), "text")


LABELLED_LINE_SINK_SQL = f"""WITH {TRAFFIC_CTE}
SELECT domain, 'traffic> ' || domain || ',' || CAST(sum(bytes) AS BIGINT) AS text FROM traffic GROUP BY domain"""


def domain_traffic_kv_sink(spark: SparkSession, data_dir: str, hash_dir: str | None = None,
                           client_factory=None) -> DataFrame:
    """Write each domain's latest running byte total to one key-value hash
    (field = domain, value = total as text) and return the hash.

    Running totals only grow, so the last write of a field is the domain's
    whole total; the job writes that value once per field instead of one
    write per line.  ``client_factory`` makes a client with ``hset_many`` and
    ``close`` (one per task), and the pairs sent to it are returned; by default a
    Parquet-folder hash is used and read back."""
    from eventide.streaming.sinks import TableHashClient, read_table_hash, write_hash
    t = valid_lines(spark, data_dir, ["domain", "bytes"], keep=())
    totals = t.groupBy("domain").agg(F.sum("bytes").cast("string").alias("value")) \
        .withColumnRenamed("domain", "field")
    folder = None if client_factory else shared_path(spark, hash_dir or scratch_dir(spark, "hash"))
    factory = client_factory or (lambda: TableHashClient(folder))
    write_hash(totals, "field", "value", factory)
    return totals if client_factory else read_table_hash(spark, folder)


DOMAIN_TRAFFIC_KV_SINK_SQL = f"""WITH {TRAFFIC_CTE}
SELECT domain AS field, CAST(CAST(sum(bytes) AS BIGINT) AS VARCHAR) AS value FROM traffic GROUP BY domain"""


def enrich_traffic_owner(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Owner account (first mapping row; '' for none) per valid line, looked
    up in an owner store that each task opens once and closes at its end.

    The store is the owner table reduced to one row per domain by Spark and
    written once; tasks read it through ``ParquetKeyStore``."""
    from eventide.operators.lookup import ParquetKeyStore, cached_lookup, write_key_store
    store = shared_path(spark, store_dir or f"{scratch_dir(spark, 'owners')}/store")
    write_key_store(owner_per_domain(spark, data_dir), store, "domain")
    t = valid_lines(spark, data_dir, ["event_ms", "domain", "province", "bytes"])
    out = cached_lookup(t, "domain", "owner_id", lambda: ParquetKeyStore(store, "domain", "user_id"),
                        capacity=100_000, ttl_s=float("inf"))
    return out.select("line_id", "event_ms", "domain", "province", "bytes", "owner_id")


ENRICH_TRAFFIC_OWNER_SQL = f"""WITH {TRAFFIC_CTE}, o AS (
  SELECT domain, arg_min_null(user_id, mapping_id) AS user_id FROM domain_owners GROUP BY domain
)
SELECT line_id, event_ms, domain, province, bytes, coalesce(o.user_id, '') AS owner_id
FROM traffic t LEFT JOIN o USING (domain)"""


def enrich_traffic_geocode(spark: SparkSession, data_dir: str, url: str | None = None,
                           in_flight: int = 10, timeout_s: float = 1.0,
                           geocoder_factory=None) -> DataFrame:
    """Province, city and district of each valid line's coordinates from a
    reverse-geocoding service (``url`` with a ``{location}`` placeholder).

    Requests go out once per distinct coordinate pair, at most ``in_flight``
    per task with a ``timeout_s`` limit, and join back to the lines; a failed
    lookup, or no service configured, gives empty text.  ``geocoder_factory``
    replaces the HTTP client with any store answering "lon,lat" keys with the
    reply text."""
    from pyspark.sql import types as T

    from eventide.operators.lookup import HttpReverseGeocoder, bounded_async_lookup
    t = valid_lines(spark, data_dir, ["longitude", "latitude"])
    loc = F.format_string("%.6f,%.6f", F.col("longitude"), F.col("latitude"))
    t = t.withColumn("location", F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), loc))
    places = t.select("location").filter(F.col("location").isNotNull()).distinct()
    factory = geocoder_factory or (lambda: HttpReverseGeocoder(url, timeout_s))
    looked = bounded_async_lookup(places, "location", "reply", factory, in_flight=in_flight, timeout_s=timeout_s)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("province", "city", "district")])
    looked = looked.select("location", F.from_json(F.nullif(F.col("reply"), F.lit("")), schema).alias("g"))
    out = t.join(looked, "location", "left")
    return out.select("line_id", "latitude", "longitude",
                      *[F.coalesce(F.col(f"g.{c}"), F.lit("")).alias(c) for c in ("province", "city", "district")])


def province_city_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, city and UTC event day: lines, bytes and distinct domains.

    Distinct domains come from a (province, city, day, domain) pre-aggregate,
    so the report needs no distinct aggregate over raw lines."""
    t = valid_lines(spark, data_dir, ["event_ms", "province", "city", "domain", "bytes"], keep=())
    per = t.groupBy("province", "city", utc_date_of_ms(F.col("event_ms")).alias("day"), "domain") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"))
    return per.groupBy("province", "city", "day").agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("domains"))


PROVINCE_CITY_DAILY_TRAFFIC_SQL = f"""WITH {TRAFFIC_CTE}
SELECT province, city, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS lines,
       CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT domain) AS domains
FROM traffic GROUP BY ALL"""
