"""A store of places for the coordinates in the access log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lookup import ParquetKeyStore, bounded_async_lookup, write_key_store
from eventide.plans.sql_common import TRAFFIC_CTE
from eventide.plans.traffic import valid_lines
from eventide.session import scratch_dir, shared_path
from eventide.sources.tables import read_table
from eventide.streaming.sinks import append_batch, read_batches

NAMES = ("province", "city", "district")
PLACES = "longitude double, latitude double, status string, province string, city string, district string"
AT = ["longitude", "latitude"]


def _location() -> Column:
    # Adding zero makes both signs of zero one number.
    return F.concat_ws(",", *[(F.col(c) + F.lit(0.0)).cast("string") for c in AT])


def recorded_service(spark: SparkSession, data_dir: str, folder: str) -> Callable[[], object]:
    """The geocoding service as far as its replies were recorded: answers a
    "longitude,latitude" key with its latest reply, names as JSON."""
    latest = read_table(spark, data_dir, "geocode_replies").groupBy(_location().alias("location")).agg(
        F.to_json(F.max_by(F.struct(*NAMES), "reply_id")).alias("reply"))
    folder = shared_path(spark, folder)
    write_key_store(latest, folder, "location")
    return lambda: ParquetKeyStore(folder, "location", "reply")


def places_known(spark: SparkSession, store_dir: str) -> DataFrame:
    """The latest answer for each coordinate of the store."""
    asked = read_batches(spark, store_dir, PLACES)
    latest = F.max_by(F.struct("status", *NAMES), "batch_id")
    return asked.groupBy(*AT).agg(latest.alias("p")).select(*AT, "p.*")


def geocode_coordinate_store(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                             service: Callable[[], object] | None = None, in_flight: int = 10,
                             timeout_s: float = 1.0) -> DataFrame:
    """Ask the geocoding service once for each coordinate of the access log whose place
    the store in ``store_dir`` does not have yet, and return the store with the number of
    lines per coordinate.

    ``service`` makes a client per task (``open``, ``get_many``, ``close``); by default the
    recorded replies answer.  At most ``in_flight`` requests per task are under way, each
    for ``timeout_s`` seconds."""
    work = scratch_dir(spark, "places")
    store, counted = store_dir or f"{work}/store", f"{work}/coordinates"
    located = valid_lines(spark, data_dir, AT, keep=()).where(" and ".join(f"abs({c}) < double('infinity')" for c in AT))
    located.select(*[(F.col(c) + F.lit(0.0)).alias(c) for c in AT]).groupBy(*AT).agg(F.count(F.lit(1)).alias("lines")).write.parquet(counted)
    counts = spark.read.parquet(counted)

    unknown = counts.join(places_known(spark, store).where("status = 'found'"), AT, "left_anti").select(*AT, _location().alias("location"))
    # In the order of the keys, so that a store sorted by them reads each part of it once.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    unknown = unknown.repartitionByRange(tasks, "location").sortWithinPartitions("location")
    replies = bounded_async_lookup(unknown, "location", "reply", service or recorded_service(spark, data_dir, f"{work}/replies"),
                                   in_flight, timeout_s)
    named = replies.select(*AT, "reply", F.from_json("reply", ", ".join(f"{n} string" for n in NAMES)).alias("r")).select(
        *AT, "reply", *[F.coalesce(f"r.{n}", F.lit("")).alias(n) for n in NAMES])
    status = F.when(F.col("reply") == "", "none").when(F.concat(*NAMES) == "", "empty").otherwise("found")
    append_batch(named.select(*AT, status.alias("status"), *NAMES), store)
    return counts.join(places_known(spark, store), AT).select(*AT, "lines", "status", *NAMES)


GEOCODE_COORDINATE_STORE_SQL = f"""WITH {TRAFFIC_CTE}, c AS (
  SELECT TRY_CAST(s_lon AS DOUBLE) + 0.0 AS longitude, TRY_CAST(s_lat AS DOUBLE) + 0.0 AS latitude, count(*) AS lines FROM traffic GROUP BY ALL
), r AS (
  SELECT longitude, latitude, coalesce(province, '') AS province, coalesce(city, '') AS city, coalesce(district, '') AS district
  FROM geocode_replies QUALIFY row_number() OVER (PARTITION BY longitude, latitude ORDER BY reply_id DESC) = 1
)
SELECT c.longitude, c.latitude, lines,
       CASE WHEN r.longitude IS NULL THEN 'none' WHEN province || city || district = '' THEN 'empty' ELSE 'found' END AS status,
       coalesce(province, '') AS province, coalesce(city, '') AS city, coalesce(district, '') AS district
FROM c LEFT JOIN r USING (longitude, latitude) WHERE isfinite(c.longitude) AND isfinite(c.latitude)"""
