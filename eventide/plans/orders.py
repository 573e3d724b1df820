"""Jobs over the two order streams (``order_events``) and city dimensions.

``side`` is 'small' (left stream) or 'big' (right stream).  Arrival order is
(arrival_ts, event_id); event order for pairing is (event_ms, event_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import epoch_ms, utc_date_of_ms
from eventide.operators.joins import asof_join, lookup
from eventide.operators.lookup import ParquetKeyStore, bounded_async_lookup, cached_lookup
from eventide.operators.pairing import annotate_pairs, pairs
from eventide.operators.scan import plan_bucket, running_aggregate
from eventide.session import shared_path
from eventide.sources.keyrange import scan_by_key_range
from eventide.sources.tables import read_table, table_path

PAIR_TIMEOUT_MS = 60_000


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


# ---------------------------------------------------------------- dimension lookups


def order_city_static(spark: SparkSession, data_dir: str) -> DataFrame:
    """City name per order from the small city table, loaded once
    (broadcast after a size check); '' on a miss."""
    o = _orders(spark, data_dir).select("event_id", "city_id")
    cities = read_table(spark, data_dir, "cities")
    return lookup(o, "city_id", cities, "city_id", "city_name", "city_name")


ORDER_CITY_STATIC_SQL = """
SELECT o.event_id, o.city_id, coalesce(c.city_name, '') AS city_name
FROM order_events o LEFT JOIN cities c ON o.city_id = c.city_id"""


def _city_store(spark: SparkSession, data_dir: str):
    path = shared_path(spark, table_path(data_dir, "cities"))
    return lambda: ParquetKeyStore(path, "city_id", "city_name")


def order_city_cached(spark: SparkSession, data_dir: str, capacity: int = 1000,
                      ttl_s: float = 600.0) -> DataFrame:
    """City name per order through a per-task cache (``capacity`` entries,
    expiring ``ttl_s`` after write) in front of the city store."""
    o = _orders(spark, data_dir).select("event_id", "city_id")
    return cached_lookup(o, "city_id", "city_name", _city_store(spark, data_dir), capacity, ttl_s)


ORDER_CITY_CACHED_SQL = ORDER_CITY_STATIC_SQL


def order_city_async_lookup(spark: SparkSession, data_dir: str, in_flight: int = 2,
                            timeout_s: float = 1.0) -> DataFrame:
    """City name per order with at most ``in_flight`` concurrent store
    requests per task and a ``timeout_s`` limit; rows in arrival order."""
    # Sort the scan, not the lookup's output: a global sort samples its
    # input, which would send every store request twice.  The lookup keeps
    # row order within each range-sorted partition, so output stays in
    # arrival order.
    o = _orders(spark, data_dir).select("event_id", "city_id", "arrival_ts").orderBy("arrival_ts", "event_id")
    out = bounded_async_lookup(o, "city_id", "city_name", _city_store(spark, data_dir), in_flight, timeout_s)
    return out.select("event_id", "city_id", "city_name")


ORDER_CITY_ASYNC_LOOKUP_SQL = ORDER_CITY_STATIC_SQL


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_versions")


def order_city_broadcast_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """City name per order from a dimension fed by updates: the version
    current at the order's arrival; '' when none."""
    o = _orders(spark, data_dir).select("event_id", "city_id", "arrival_ts")
    j = asof_join(o, "city_id", epoch_ms(F.col("arrival_ts")), _versions(spark, data_dir),
                  "city_id", "valid_ms", "version_id", ["city_name"], how="left")
    return j.select("event_id", "city_id", F.coalesce(F.col("city_name"), F.lit("")).alias("city_name"))


_CURRENT_VERSION_SQL = """
SELECT o.*, v.version_id, v.city_name,
       row_number() OVER (PARTITION BY o.event_id ORDER BY v.valid_ms DESC, v.version_id DESC) AS rk
FROM order_events o JOIN city_versions v ON o.city_id = v.city_id AND v.valid_ms <= {t}"""

ORDER_CITY_BROADCAST_UPDATES_SQL = f"""WITH c AS ({_CURRENT_VERSION_SQL.format(t="epoch_us(o.arrival_ts) // 1000")})
SELECT o.event_id, o.city_id, coalesce(c.city_name, '') AS city_name
FROM order_events o LEFT JOIN c ON o.event_id = c.event_id AND c.rk = 1"""


def order_city_proctime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join of each order to the city version current at its arrival."""
    o = _orders(spark, data_dir).select("event_id", "city_id", "arrival_ts")
    j = asof_join(o, "city_id", epoch_ms(F.col("arrival_ts")), _versions(spark, data_dir),
                  "city_id", "valid_ms", "version_id", ["city_name"], how="inner")
    return j.select("event_id", "city_id", "version_id", "city_name")


ORDER_CITY_PROCTIME_SQL = f"""WITH c AS ({_CURRENT_VERSION_SQL.format(t="epoch_us(o.arrival_ts) // 1000")})
SELECT event_id, city_id, version_id, city_name FROM c WHERE rk = 1"""


def order_city_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join: each order gets the city version valid at its event time."""
    o = _orders(spark, data_dir).select("event_id", "city_id", "event_ms")
    j = asof_join(o, "city_id", F.col("event_ms"), _versions(spark, data_dir),
                  "city_id", "valid_ms", "version_id", ["city_name"], how="inner")
    return j.select("event_id", "city_id", "event_ms", "version_id", "city_name")


ORDER_CITY_ASOF_SQL = """
SELECT o.event_id, o.city_id, o.event_ms, v.version_id, v.city_name
FROM order_events o ASOF JOIN (
  SELECT * FROM city_versions QUALIFY row_number() OVER (PARTITION BY city_id, valid_ms ORDER BY version_id DESC) = 1
) v ON o.city_id = v.city_id AND o.event_ms >= v.valid_ms"""


def city_daily_spend_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend per UTC day and city under the name valid at each order's time."""
    o = _orders(spark, data_dir).filter(F.col("price").isNotNull()).select("city_id", "event_ms", "price")
    j = asof_join(o, "city_id", F.col("event_ms"), _versions(spark, data_dir),
                  "city_id", "valid_ms", "version_id", ["city_name"], how="inner")
    return (j.groupBy(utc_date_of_ms(F.col("event_ms")).alias("day"), "city_id", "city_name")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").cast("bigint").alias("spend")))


CITY_DAILY_SPEND_ASOF_SQL = """WITH j AS (
  SELECT o.event_ms, o.city_id, o.price, v.city_name
  FROM (SELECT * FROM order_events WHERE price IS NOT NULL) o ASOF JOIN (
    SELECT * FROM city_versions QUALIFY row_number() OVER (PARTITION BY city_id, valid_ms ORDER BY version_id DESC) = 1
  ) v ON o.city_id = v.city_id AND o.event_ms >= v.valid_ms
)
SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, city_id, city_name, count(*) AS orders,
       CAST(sum(price) AS BIGINT) AS spend
FROM j GROUP BY ALL"""


# ---------------------------------------------------------------- stream merge and SQL windows


def merge_order_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the small and big order streams, duplicates kept."""
    o = _orders(spark, data_dir).select("event_id", "side", "order_id", "event_ms", "price")
    small = o.filter(F.col("side") == "small")
    big = o.filter(F.col("side") == "big")
    return small.unionByName(big)


MERGE_ORDER_STREAMS_SQL = """
SELECT event_id, side, order_id, event_ms, price FROM order_events WHERE side = 'small'
UNION ALL
SELECT event_id, side, order_id, event_ms, price FROM order_events WHERE side = 'big'"""


_SPEND_WINDOW_QUERY = """
SELECT window.start AS window_start, window.end AS window_end, user_id,
       CAST(sum(price) AS BIGINT) AS spend
FROM {orders}
WHERE price IS NOT NULL
GROUP BY window(timestamp_millis(event_ms), {size}{slide}), user_id"""


def user_spend_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per user in 10-second tumbling windows, in Spark SQL."""
    q = _SPEND_WINDOW_QUERY.format(orders="{orders}", size="'10 seconds'", slide="")
    return spark.sql(q, orders=_orders(spark, data_dir))


USER_SPEND_TUMBLE_SQL = """
SELECT make_timestamp((event_ms // 10000) * 10000 * 1000) AS window_start,
       make_timestamp((event_ms // 10000 + 1) * 10000 * 1000) AS window_end,
       user_id, CAST(sum(price) AS BIGINT) AS spend
FROM order_events WHERE price IS NOT NULL GROUP BY ALL"""


def user_spend_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per user in 10-second windows sliding by 2 seconds, in Spark SQL."""
    q = _SPEND_WINDOW_QUERY.format(orders="{orders}", size="'10 seconds'", slide=", '2 seconds'")
    return spark.sql(q, orders=_orders(spark, data_dir))


USER_SPEND_HOP_SQL = """WITH s AS (
  SELECT user_id, price, (event_ms // 2000 - i) * 2000 AS start_ms
  FROM order_events, range(0, 5) AS r(i) WHERE price IS NOT NULL
)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 10000) * 1000) AS window_end,
       user_id, CAST(sum(price) AS BIGINT) AS spend
FROM s GROUP BY ALL"""


# ---------------------------------------------------------------- count windows


def price_pair_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city in arrival order, the floor average of each consecutive pair
    of prices; an odd last order emits nothing.  The position in the city's
    sequence is a bucketed running count (a hot city stays parallel)."""
    raw = _orders(spark, data_dir)
    o = raw.filter(F.col("city_id").isNotNull() & F.col("price").isNotNull()) \
        .select("city_id", "price", "arrival_ts", "event_id")
    r = running_aggregate(o, ["city_id"], ["arrival_ts", "event_id"], {"rn": ("count", F.lit(1))},
                          plan_bucket(raw, "arrival_ts"))
    pair_no = F.floor((F.col("rn") + 1) / 2).cast("bigint")
    g = r.groupBy("city_id", pair_no.alias("pair_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_s"))
    return g.filter(F.col("_n") == 2).select(
        "city_id", "pair_no", F.floor(F.col("_s") / 2).cast("int").alias("avg_price"))


PRICE_PAIR_AVERAGE_SQL = """WITH r AS (
  SELECT city_id, price, row_number() OVER (PARTITION BY city_id ORDER BY arrival_ts, event_id) AS rn
  FROM order_events WHERE city_id IS NOT NULL AND price IS NOT NULL
)
SELECT city_id, CAST((rn + 1) // 2 AS BIGINT) AS pair_no, CAST(floor(sum(price) / 2) AS INTEGER) AS avg_price
FROM r GROUP BY ALL HAVING count(*) = 2"""


# ---------------------------------------------------------------- pairing


def _annotated(spark: SparkSession, data_dir: str, carry=()) -> DataFrame:
    """An order has a handful of events, so plain windows per order do: one shuffle."""
    raw = _orders(spark, data_dir)
    ev = raw.select("event_id", "order_id", "side", "event_ms", *carry)
    return annotate_pairs(ev, "order_id", "event_ms", "event_id", "side", "small",
                          PAIR_TIMEOUT_MS, bucket=None, carry=carry)


def pair_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small and big order events of the same id paired one-to-one within 60 s."""
    p = pairs(_annotated(spark, data_dir), "order_id", "event_ms", "event_id", "side", "small")
    return p.select("order_id", F.col("left_id").alias("small_event_id"),
                    F.col("right_id").alias("big_event_id"), F.col("left_time").alias("small_ms"),
                    F.col("right_time").alias("big_ms"))


# SQL form of the same island rule, with plain per-order windows.
_PAIRING_SQL = """
ev AS (
  SELECT *, lag(side) OVER w AS p_side, lag(event_ms) OVER w AS p_ms, lag(event_id) OVER w AS p_id,
         lag(city_id) OVER w AS p_city, lead(side) OVER w AS n_side, lead(event_ms) OVER w AS n_ms
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY event_ms, event_id)
), linked AS (
  SELECT *, coalesce(p_side <> side AND event_ms - p_ms <= 60000, false) AS link FROM ev
), isl AS (
  SELECT *, sum(CASE WHEN link THEN 0 ELSE 1 END) OVER (PARTITION BY order_id ORDER BY event_ms, event_id) AS island
  FROM linked
), pos AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, island ORDER BY event_ms, event_id) AS k FROM isl
), marked AS (
  SELECT *, link AND k % 2 = 0 AS paired,
         coalesce(n_side <> side AND n_ms - event_ms <= 60000, false) AND k % 2 = 1 AS consumed,
         coalesce(n_side = side AND n_ms - event_ms <= 60000, false) AS repl
  FROM pos
)"""

PAIR_ORDERS_SQL = f"""WITH {_PAIRING_SQL}
SELECT order_id,
       CASE WHEN side = 'small' THEN event_id ELSE p_id END AS small_event_id,
       CASE WHEN side = 'small' THEN p_id ELSE event_id END AS big_event_id,
       CASE WHEN side = 'small' THEN event_ms ELSE p_ms END AS small_ms,
       CASE WHEN side = 'small' THEN p_ms ELSE event_ms END AS big_ms
FROM marked WHERE paired"""


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events that end without a partner, by status."""
    a = _annotated(spark, data_dir)
    return a.filter(F.col("status").isNotNull()).select("event_id", "order_id", "side", "status")


def unmatched_by_status(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The side outputs: one DataFrame per status."""
    u = unmatched_orders(spark, data_dir)
    return {s: u.filter(F.col("status") == s) for s in ("left_only", "right_only", "replaced")}


UNMATCHED_ORDERS_SQL = f"""WITH {_PAIRING_SQL}
SELECT event_id, order_id, side,
       CASE WHEN repl THEN 'replaced' WHEN side = 'small' THEN 'left_only' ELSE 'right_only' END AS status
FROM marked WHERE NOT paired AND NOT consumed"""


def pairing_latency_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and mean (big - small) time gap per city of the small event."""
    a = _annotated(spark, data_dir, carry=("city_id",))
    p = pairs(a, "order_id", "event_ms", "event_id", "side", "small", carry=("city_id",))
    return (p.groupBy(F.col("left_city_id").alias("city_id"))
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.col("right_time") - F.col("left_time")).alias("avg_gap_ms")))


PAIRING_LATENCY_BY_CITY_SQL = f"""WITH {_PAIRING_SQL}, p AS (
  SELECT CASE WHEN side = 'small' THEN city_id ELSE p_city END AS city_id,
         CASE WHEN side = 'small' THEN p_ms - event_ms ELSE event_ms - p_ms END AS gap
  FROM marked WHERE paired
)
SELECT city_id, count(*) AS pairs, avg(gap) AS avg_gap_ms FROM p GROUP BY city_id"""


def load_city_table(spark: SparkSession, data_dir: str, readers: int = 4) -> DataFrame:
    """The whole city table, read once in ``readers`` parallel key ranges."""
    cities = read_table(spark, data_dir, "cities").select("city_id", "city_name", "province", "city_level", "population")
    return scan_by_key_range(cities, "city_id", readers)


LOAD_CITY_TABLE_SQL = "SELECT city_id, city_name, province, city_level, population FROM cities"


def order_pairing_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: order events that paired, and those left unpaired by
    status (left only, right only, replaced) -- a monitor for the pairing job."""
    a = _annotated(spark, data_dir)
    outcome = F.when(F.col("status").isNull(), F.lit("paired")).otherwise(F.col("status"))
    g = a.groupBy(utc_date_of_ms(F.col("event_ms")).alias("day")).agg(
        *[F.count_if(outcome == s).alias(s) for s in ("paired", "left_only", "right_only", "replaced")])
    return g.select("day", F.col("paired").alias("paired_events"), "left_only", "right_only", "replaced")


ORDER_PAIRING_DAILY_STATUS_SQL = f"""WITH {_PAIRING_SQL}, o AS (
  SELECT event_ms, CASE WHEN paired OR consumed THEN 'paired' WHEN repl THEN 'replaced'
                        WHEN side = 'small' THEN 'left_only' ELSE 'right_only' END AS outcome
  FROM marked
)
SELECT CAST(make_timestamp(event_ms * 1000) AS DATE) AS day,
       count(*) FILTER (WHERE outcome = 'paired') AS paired_events,
       count(*) FILTER (WHERE outcome = 'left_only') AS left_only,
       count(*) FILTER (WHERE outcome = 'right_only') AS right_only,
       count(*) FILTER (WHERE outcome = 'replaced') AS replaced
FROM o GROUP BY ALL"""
