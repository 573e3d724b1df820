"""Stored tables that grow load by load from the access log.

Each load writes folders of its own and readers take finished ones only, so a
load that is repeated, or was lost half-way, leaves every line in a table once.
Lines with the same text are told apart by a 128-bit digest.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.functions.numbers import utc_date, utc_date_of_ms
from eventide.functions.traffic import parse_traffic, split_valid_invalid
from eventide.operators.joins import lookup
from eventide.operators.scan import plan_bucket, running_aggregate
from eventide.plans.sql_common import TRAFFIC_CTE
from eventide.plans.traffic import IP_NUMBER_SQL, access_lines, owner_per_domain, with_region
from eventide.session import scratch_dir
from eventide.sources.tables import read_table
from eventide.streaming.sinks import append_batch, read_append_table, read_batches, write_batch

FACTS = ("line_id bigint, event_ms bigint, domain string, province string, city string, bytes bigint, "
         "user_id bigint, owner_id string, region string, digest binary, event_day date")
REJECTED = "line_id bigint, line string, digest binary"


def _digest() -> Column:
    return F.unhex(F.md5("line"))


# Loads with lines of more event days than this compare them with the whole table.
MOST_DAYS = 1000


def of_same_days(known: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of a table with a folder per ``event_day`` that can hold copies of
    ``rows``: only the folders of their days are read."""
    days = [r[0] for r in rows.select("event_day").distinct().limit(MOST_DAYS + 1).collect()]
    return known if len(days) > MOST_DAYS else known.where(F.col("event_day").isin(days))


def _first_copies(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """The first arrival of each text (``keys``) that ``known`` does not hold.
    Each task drops its own later copies before rows move."""
    arrival = Window.partitionBy(*keys).orderBy("ingest_ts", "line_id")
    first = rows.withColumn("_copy", F.row_number().over(arrival)).where("_copy = 1").drop("_copy")
    return first.join(known.select(*keys), keys, "left_anti")


def load_traffic_facts(spark: SparkSession, data_dir: str, table_dir: str, quarantine_dir: str) -> None:
    """Add the lines of ``data_dir`` that the fact table does not hold yet, with the
    owner of their domain and the region of their client; lines that fail
    validation go to the quarantine with their text.

    The table has a folder per event day.  Copies of a line share its event day,
    so known lines are looked up by day and digest."""
    lines = access_lines(spark, data_dir).select("line_id", "ingest_ts", "line", _digest().alias("digest"))
    good, bad = split_valid_invalid(lines, ["event_ms", "domain", "province", "city", "bytes", "user_id", "client_ip"],
                                    keep=["line_id", "ingest_ts", "digest"])
    good = good.withColumn("event_day", utc_date_of_ms(F.col("event_ms")))
    new = _first_copies(good, of_same_days(read_append_table(spark, table_dir, FACTS), good), ["event_day", "digest"])
    owned = lookup(new, "domain", owner_per_domain(spark, data_dir), "domain", "user_id", "owner_id")
    places = {"province": "_province", "city": "_city"}
    facts = with_region(owned.withColumnsRenamed(places), spark, data_dir).withColumnsRenamed(
        {v: k for k, v in places.items()})
    names = [f.split()[0] for f in FACTS.split(", ")]
    append_batch(facts.select(*names).hint("rebalance", "event_day"), table_dir, ["event_day"])
    rejected = _first_copies(bad, read_append_table(spark, quarantine_dir, REJECTED), ["digest"])
    append_batch(rejected.select("line_id", "line", "digest"), quarantine_dir)


def build_traffic_fact_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored fact table of the access log after loading ``data_dir`` into it:
    typed lines without re-shipped copies, with domain owner and client region.
    ``out_dir`` holds the table and its quarantine; loading again adds nothing."""
    out = out_dir or scratch_dir(spark, "facts")
    load_traffic_facts(spark, data_dir, f"{out}/facts", f"{out}/quarantine")
    return read_append_table(spark, f"{out}/facts", FACTS).select(
        "line_id", "event_day", "event_ms", "domain", "province", "city", "bytes", "user_id", "owner_id", "region")


_FIRST_COPIES_SQL = f"""{TRAFFIC_CTE}, first_copies AS (
  SELECT *, CAST(make_timestamp(event_ms * 1000) AS DATE) AS event_day FROM traffic
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY ingest_ts, line_id) = 1
)"""

BUILD_TRAFFIC_FACT_TABLE_SQL = f"""WITH {_FIRST_COPIES_SQL}, o AS (
  SELECT domain, arg_min_null(user_id, mapping_id) AS owner FROM domain_owners GROUP BY domain
), t AS (SELECT *, {IP_NUMBER_SQL} AS ip FROM first_copies)
SELECT t.line_id, event_day, event_ms, t.domain, t.province, t.city, bytes, t.user_id, coalesce(owner, '') AS owner_id,
       r.province || '-' || r.city AS region
FROM t LEFT JOIN o ON o.domain = t.domain LEFT JOIN ip_ranges r ON t.ip BETWEEN r.lo AND r.hi"""


# ---------------------------------------------------------------- daily totals, restated

ARRIVED = "digest binary, domain string, bytes bigint, event_day date"
TOTALS = "domain string, lines bigint, bytes bigint, late_bytes bigint, loads bigint, event_day date"
_EPOCH = date(1970, 1, 1)


def _latest_totals(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """For each event day, the totals of the last load that touched it."""
    totals = read_batches(spark, folder, TOTALS)
    totals = totals if before is None else totals.where(F.col("batch_id") < before)
    last = totals.groupBy("event_day").agg(F.max("batch_id").alias("batch_id"))
    return totals.join(last, ["event_day", "batch_id"], "left_semi").drop("batch_id")


def load_arrival_day(lines: DataFrame, day: date, out_dir: str) -> None:
    """Add the lines that arrived on ``day`` to the daily totals in ``out_dir``.

    Only event days with new lines get new totals: their last ones plus what the
    day adds.  Days are loaded in order; a day loaded before changes nothing."""
    spark, number = lines.sparkSession, (day - _EPOCH).days
    arrived, totals = f"{out_dir}/lines", f"{out_dir}/totals"
    rows = parse_traffic(lines.withColumn("digest", _digest()), ["event_ms", "domain", "bytes"],
                         keep=["line_id", "ingest_ts", "digest"])
    rows = rows.withColumn("event_day", utc_date_of_ms(F.col("event_ms")))
    new = _first_copies(rows, of_same_days(read_append_table(spark, arrived, ARRIVED), rows), ["event_day", "digest"])
    write_batch(new.select("digest", "domain", "bytes", "event_day").hint("rebalance", "event_day"), arrived, number,
                partition_by=["event_day"])
    late = F.when(F.col("event_day") < F.lit(day), F.col("bytes")).otherwise(0)
    added = (read_batches(spark, arrived, ARRIVED).where(F.col("batch_id") == number).groupBy("domain", "event_day")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("bytes").alias("bytes"), F.sum(late).alias("late_bytes"),
                  F.lit(1).cast("bigint").alias("loads")))
    touched = _latest_totals(spark, totals, number).join(added.select("event_day").distinct(), "event_day", "left_semi")
    sums = touched.unionByName(added).groupBy("domain", "event_day").agg(
        *[F.sum(c).alias(c) for c in ("lines", "bytes", "late_bytes", "loads")])
    write_batch(sums.hint("rebalance", "event_day"), totals, number, partition_by=["event_day"])


def restate_domain_days(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily totals per domain, kept up to date as lines arrive day by day, and how
    much arrived after the day was over."""
    out = out_dir or scratch_dir(spark, "domain-days")
    lines = read_table(spark, data_dir, "traffic_lines")
    days = [r[0] for r in lines.select(utc_date(F.col("ingest_ts"))).distinct().collect()]
    start = lambda day: F.timestamp_seconds(F.lit((day - _EPOCH).days * 86_400))
    for day in sorted(days):
        arrived = lines.where((F.col("ingest_ts") >= start(day)) & (F.col("ingest_ts") < start(day + timedelta(1))))
        load_arrival_day(arrived, day, out)
    return _latest_totals(spark, f"{out}/totals").select("domain", "event_day", "lines", "bytes", "late_bytes", "loads")


RESTATE_DOMAIN_DAYS_SQL = f"""WITH {_FIRST_COPIES_SQL}, t AS (
  SELECT *, CAST(ingest_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_day FROM first_copies
)
SELECT domain, event_day, count(*) AS lines, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(sum(CASE WHEN arrival_day > event_day THEN bytes ELSE 0 END) AS BIGINT) AS late_bytes,
       count(DISTINCT arrival_day) AS loads
FROM t GROUP BY domain, event_day"""


# ---------------------------------------------------------------- raw archive

MAX_FILE_BYTES = 128 << 20


# What stands for characters that a line of a text file cannot hold.  The backslash
# comes first when writing and last when reading.
_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))


def _one_line(text: Column) -> Column:
    """Text without line breaks, from which ``_as_it_was`` restores it."""
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _as_it_was(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def write_text_archive(rows: DataFrame, order: list[str], archive_dir: str, batch_id: int = 0,
                       max_file_bytes: int = MAX_FILE_BYTES) -> None:
    """Write ``line`` of all ``rows`` to text files under folders named after ``dt``.

    The running size of a day's lines, in ``order``, tells each line its file.  Files take lines
    that begin within half of ``max_file_bytes``; a line longer than that half has
    a file of its own.  So only a single line can pass the limit."""
    text = _one_line(F.col("line"))
    sized = rows.select("dt", *order, text.alias("text"), (F.octet_length(text) + 1).cast("bigint").alias("size"))
    placed = running_aggregate(sized, ["dt"], order, {"end": ("sum", F.col("size"))}, plan_bucket(rows, order[0]))
    half = max(1, max_file_bytes // 2)
    part = F.when(F.col("size") > half, -F.col("end")).otherwise(F.floor((F.col("end") - F.col("size")) / half))
    files = placed.select("text", "dt", part.cast("bigint").alias("part")).repartition("dt", "part")
    write_batch(files, archive_dir, batch_id, "text", ["dt", "part"])


def archive_lines(lines: DataFrame, archive_dir: str, batch_id: int = 0, max_file_bytes: int = MAX_FILE_BYTES) -> None:
    """Write the text of all lines to files of limited size under ``dt=yyyyMMdd`` (day of arrival)."""
    days = lines.select("ingest_ts", "line_id", F.date_format(utc_date(F.col("ingest_ts")), "yyyyMMdd").alias("dt"), "line")
    write_text_archive(days, ["ingest_ts", "line_id"], archive_dir, batch_id, max_file_bytes)


def archived_text(spark: SparkSession, archive_dir: str) -> DataFrame:
    """``dt``, the ``line`` as it was, and the file that holds it with its size."""
    rows = read_batches(spark, archive_dir, fmt="text")
    return rows.select(F.col("dt").cast("string").alias("dt"), _as_it_was(F.col("value")).alias("line"),
                       F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"))


def archive_raw_log(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Archive the raw access log and report, per day of arrival, what the archive holds."""
    out = out_dir or scratch_dir(spark, "raw-log")
    archive_lines(access_lines(spark, data_dir), out, max_file_bytes=max_file_bytes)
    files = archived_text(spark, out).groupBy("dt", "file").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line")).alias("text_bytes"), F.max("file_size").alias("size"))
    return files.groupBy("dt").agg(F.sum("lines").alias("lines"), F.sum("text_bytes").alias("text_bytes"),
                                   F.count(F.lit(1)).alias("files"), F.max("size").alias("largest_file_bytes"))
