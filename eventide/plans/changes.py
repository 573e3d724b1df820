"""Jobs over change-data topics: app-table change capture (``change_msgs``)
and the database change log of the city table (``row_change_msgs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.actions import decode_actions
from eventide.functions.changes import (CHANGE_SCHEMA, ROW_CHANGE_SCHEMA, last_new_value)
from eventide.functions.json import is_json
from eventide.functions.numbers import strict_long, utc_date, utc_day_text, utc_hour_start
from eventide.functions.rows import rows_where
from eventide.operators.scan import neighbour_rows, plan_bucket, running_aggregate
from eventide.plans.sql_common import ACTIONS_CTE
from eventide.session import scratch_dir
from eventide.sources.tables import read_table
from eventide.streaming.sinks import append_batch, merge_newer, read_append_table

# The app tables whose inserts grant rights, and the columns that hold the
# user id and the granted target.
RIGHTS_TABLES = {
    "member_boost_record": ("Id", "Type"),
    "daily_pick_record": ("UserId", "RecommendTime"),
}


def _decoded_changes(msgs: DataFrame) -> DataFrame:
    return msgs.select("msg_offset", "broker_ts", "payload", is_json(F.col("payload")).alias("_json"),
                       F.from_json("payload", CHANGE_SCHEMA).alias("c"))


def _rights(decoded: DataFrame, change_types: tuple[str, ...] | None = ("INSERT",)) -> DataFrame:
    """(msg_offset, broker_ts, raw user id text, table_name, target) for the rights tables.
    ``change_types=None`` keeps every change type."""
    c = F.col("c")
    wanted = F.col("_json") & c["tableName"].isin(list(RIGHTS_TABLES))
    if change_types is not None:
        wanted = wanted & c["changeType"].isin(list(change_types))
    kept = rows_where(decoded.withColumn("_keep", wanted), "_keep", ["msg_offset", "broker_ts", "c"])
    changes = c["columnChanges"]
    boost_user, boost_target = RIGHTS_TABLES["member_boost_record"]
    pick_user, pick_time = RIGHTS_TABLES["daily_pick_record"]
    is_boost = c["tableName"] == "member_boost_record"
    user_text = F.when(is_boost, last_new_value(changes, boost_user)).otherwise(last_new_value(changes, pick_user))
    target = F.when(is_boost, last_new_value(changes, boost_target)).otherwise(
        utc_day_text(strict_long(last_new_value(changes, pick_time))))
    return kept.select("msg_offset", "broker_ts", user_text.alias("_user_text"),
                       c["tableName"].alias("table_name"), target.alias("target"))


def extract_rights_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inserted row of the two rights tables: user id, table and granted target."""
    r = _rights(_decoded_changes(read_table(spark, data_dir, "change_msgs")))
    return (r.withColumn("user_id", strict_long(F.col("_user_text"))).filter(F.col("user_id").isNotNull())
            .select("msg_offset", "user_id", "table_name", "target"))


def rights_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not JSON, and rights rows whose user id is missing
    or not an integer, with a reason."""
    d = _decoded_changes(read_table(spark, data_dir, "change_msgs"))
    not_json = rows_where(d, "_json", ["msg_offset", "payload"], negate=True).withColumn("reason", F.lit("not_json"))
    bad_id = (_rights(d).filter(strict_long(F.col("_user_text")).isNull())
              .join(d.select("msg_offset", "payload"), "msg_offset")
              .select("msg_offset", "payload", F.lit("bad_user_id").alias("reason")))
    return not_json.unionByName(bad_id)


_RIGHTS_SQL = """rights_json AS (
  SELECT msg_offset, broker_ts, TRY_CAST(payload AS JSON) AS j FROM change_msgs
), rights_cols AS (
  SELECT msg_offset, json_extract_string(j, '$.tableName') AS table_name,
         json_extract_string(j, '$.changeType') AS change_type,
         CAST(json_extract(j, '$.columnChanges') AS STRUCT(columnName VARCHAR, columnType VARCHAR, oldValue VARCHAR, newValue VARCHAR)[]) AS cc
  FROM rights_json WHERE j IS NOT NULL
), rights_raw AS (
  SELECT msg_offset, table_name,
         CASE WHEN table_name = 'member_boost_record'
              THEN list_filter(cc, lambda x: x.columnName = 'Id')[-1].newValue
              ELSE list_filter(cc, lambda x: x.columnName = 'UserId')[-1].newValue END AS user_text,
         CASE WHEN table_name = 'member_boost_record'
              THEN list_filter(cc, lambda x: x.columnName = 'Type')[-1].newValue
              ELSE strftime(make_timestamp(TRY_CAST(list_filter(cc, lambda x: x.columnName = 'RecommendTime')[-1].newValue AS BIGINT) * 1000), '%Y-%m-%d') END AS target
  FROM rights_cols
  WHERE change_type = 'INSERT' AND table_name IN ('member_boost_record', 'daily_pick_record')
), rights AS (
  SELECT msg_offset, CASE WHEN regexp_full_match(user_text, '[+-]?[0-9]+') THEN TRY_CAST(user_text AS BIGINT) END AS user_id,
         table_name, target
  FROM rights_raw
)"""

EXTRACT_RIGHTS_FROM_CHANGES_SQL = f"""WITH {_RIGHTS_SQL}
SELECT msg_offset, user_id, table_name, target FROM rights WHERE user_id IS NOT NULL"""


def latest_rights_by_user(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Per user and table, the right of the most recent inserted change (greatest
    offset).  They are kept in the table in ``table_dir``, into which each run merges
    what is newer."""
    r = extract_rights_from_changes(spark, data_dir)
    latest = F.max_by(F.struct("target", "msg_offset"), F.col("msg_offset"))
    last = r.groupBy("user_id", "table_name").agg(latest.alias("_l")).select("user_id", "table_name", "_l.target", "_l.msg_offset")
    return merge_newer(last, table_dir or f"{scratch_dir(spark, 'rights')}/latest", ["user_id", "table_name"], "msg_offset")


LATEST_RIGHTS_BY_USER_SQL = f"""WITH {_RIGHTS_SQL}
SELECT user_id, table_name, arg_max_null(target, msg_offset) AS target, max(msg_offset) AS msg_offset
FROM rights WHERE user_id IS NOT NULL GROUP BY ALL"""


def rights_activity_report(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Per day and app table: rights granted, users who got one, and how many of them
    were active and bought within ``hours`` of a grant.

    Grants and actions share one time line per user, read backwards: the nearest
    action from a grant on is the running minimum of the action times met so far."""
    granted = _rights(_decoded_changes(read_table(spark, data_dir, "change_msgs"))).select(
        strict_long(F.col("_user_text")).alias("user_id"), F.unix_micros("broker_ts").alias("at"), "table_name",
        utc_date(F.col("broker_ts")).alias("day")).where("user_id is not null")
    acts = decode_actions(read_table(spark, data_dir, "action_msgs"), keep=())
    done = acts.select("user_id", (F.col("log_time").cast("bigint") * 1_000_000).alias("at"),
                       (F.col("action") == "buy").alias("buy"))
    line = granted.unionByName(done, allowMissingColumns=True).withColumns(
        {"back": -F.col("at"), "granted": F.col("table_name").isNotNull()})
    acted = F.when(~F.col("granted"), F.col("at"))
    met = running_aggregate(line, ["user_id"], ["back", "granted"],
                            {"next_action": ("min", acted), "next_buy": ("min", F.when(F.col("buy"), acted))},
                            plan_bucket(line, "back"))
    within = lambda t: F.coalesce(F.col(t) - F.col("at") < hours * 3_600_000_000, F.lit(False))
    per_user = met.where("granted").groupBy("table_name", "day", "user_id").agg(
        F.count(F.lit(1)).alias("grants"), F.max(within("next_action")).alias("active"), F.max(within("next_buy")).alias("bought"))
    return per_user.groupBy("table_name", "day").agg(
        F.sum("grants").alias("grants"), F.count(F.lit(1)).alias("users"), F.count_if("active").alias("active_users"),
        F.count_if("bought").alias("buyers"))


RIGHTS_ACTIVITY_REPORT_SQL = f"""WITH {_RIGHTS_SQL}, {ACTIONS_CTE}, g AS (
  SELECT table_name, user_id, epoch_us(broker_ts) AS t, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM rights JOIN change_msgs USING (msg_offset) WHERE user_id IS NOT NULL
), f AS (
  SELECT g.*, EXISTS (SELECT 1 FROM actions a WHERE a.user_id = g.user_id AND log_time * 1000000::BIGINT >= t
                      AND log_time * 1000000::BIGINT < t + 86400000000) AS active,
         EXISTS (SELECT 1 FROM actions a WHERE a.user_id = g.user_id AND log_time * 1000000::BIGINT >= t
                 AND log_time * 1000000::BIGINT < t + 86400000000 AND action = 'buy') AS bought
  FROM g
)
SELECT table_name, day, count(*) AS grants, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE active) AS active_users, count(DISTINCT user_id) FILTER (WHERE bought) AS buyers
FROM f GROUP BY table_name, day"""


def change_volume_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per broker hour, captured table and change type (as written)."""
    d = rows_where(_decoded_changes(read_table(spark, data_dir, "change_msgs")), "_json", ["broker_ts", "c"])
    return (d.groupBy(utc_hour_start(F.col("broker_ts")).alias("hour_start"),
                      F.col("c.tableName").alias("table_name"), F.col("c.changeType").alias("change_type"))
            .agg(F.count(F.lit(1)).alias("messages")))


CHANGE_VOLUME_BY_TABLE_SQL = """WITH j AS (SELECT broker_ts, TRY_CAST(payload AS JSON) AS j FROM change_msgs)
SELECT date_trunc('hour', broker_ts AT TIME ZONE 'UTC') AS hour_start, json_extract_string(j, '$.tableName') AS table_name,
       json_extract_string(j, '$.changeType') AS change_type, count(*) AS messages
FROM j WHERE j IS NOT NULL GROUP BY ALL"""


# ---------------------------------------------------------------- database change log


def decoded_row_changes(msgs: DataFrame) -> DataFrame:
    """JSON messages of the change log with their decoded fields."""
    d = msgs.select("msg_offset", "broker_ts", is_json(F.col("payload")).alias("_json"),
                    F.from_json("payload", ROW_CHANGE_SCHEMA).alias("m"))
    return rows_where(d, "_json", ["msg_offset", "broker_ts", "m"])


def changed_rows(decoded: DataFrame) -> DataFrame:
    """One row per element of ``data``: msg_offset, row_index and the message fields."""
    return decoded.select("msg_offset", "broker_ts", "m.id", "m.es", "m.ts", "m.type", "m.isDdl",
                          F.posexplode("m.data").alias("row_index", "row"))


def flatten_row_changes(msgs: DataFrame) -> DataFrame:
    """Non-DDL change-log rows as delimited lines with their day folder:
    id, es, ts, type, then the row's values in document order, unquoted,
    null as the empty string."""
    d = decoded_row_changes(msgs).filter(~F.coalesce(F.col("m.isDdl"), F.lit(False)))
    rows = changed_rows(d)
    values = F.transform(F.map_values("row"), lambda v: F.coalesce(v, F.lit("")))
    head = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("id", "es", "ts", "type")]
    line = F.concat_ws(",", *head, values)
    return rows.select("msg_offset", F.col("row_index").cast("int"), utc_day_text(F.col("es"), "yyyyMMdd").alias("dt"),
                       line.alias("line"))


def archive_row_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive lines of the city change log with their dt=yyyyMMdd folder.
    ``eventide.streaming.jobs`` writes the same lines as rolling text files."""
    return flatten_row_changes(read_table(spark, data_dir, "row_change_msgs"))


ARCHIVE_ROW_CHANGES_BY_DAY_SQL = """WITH j AS (
  SELECT msg_offset, TRY_CAST(payload AS JSON) AS j FROM row_change_msgs
), m AS (
  SELECT msg_offset, j, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.es') AS es,
         json_extract_string(j, '$.ts') AS ts, json_extract_string(j, '$.type') AS type,
         CAST(json_extract(j, '$.es') AS BIGINT) AS es_ms
  FROM j WHERE j IS NOT NULL AND coalesce(CAST(json_extract(j, '$.isDdl') AS BOOLEAN), false) = false
), r AS (
  SELECT msg_offset, id, es, ts, type, es_ms, unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS i, j FROM m
  WHERE json_type(j, '$.data') = 'ARRAY'
), e AS (
  SELECT msg_offset, id, es, ts, type, es_ms, i, json_extract(j, '$.data[' || i || ']') AS el FROM r
)
SELECT msg_offset, CAST(i AS INTEGER) AS row_index, strftime(make_timestamp(es_ms * 1000), '%Y%m%d') AS dt,
       concat_ws(',', id, es, ts, type,
                 array_to_string(list_transform(json_keys(el), lambda k: coalesce(json_extract_string(el, '$."' || k || '"'), '')), ',')) AS line
FROM e"""


def _first_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cities").select(
        "city_id", "city_name", "province", F.col("city_level").cast("string").alias("level"))


def _city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed rows of the city table: ``city_id``, their order (``es``, ``id``,
    ``row_index``) and the ``city`` they leave, null after a deletion."""
    d = decoded_row_changes(read_table(spark, data_dir, "row_change_msgs")).filter(
        (F.col("m.isDdl") == F.lit(False)) & F.col("m.type").isin("INSERT", "UPDATE", "DELETE"))
    rows = changed_rows(d).withColumn("city_id", strict_long(F.col("row")["city_id"]))
    city = F.struct(*[F.col("row")[c].alias(c) for c in ("city_name", "province", "level")])
    return rows.filter(F.col("city_id").between(-(2 ** 31), 2 ** 31 - 1)).select(
        F.col("city_id").cast("int").alias("city_id"), "es", "id", "row_index",
        F.when(F.col("type") != "DELETE", city).alias("city"))


# The last change of every changed city; ``city`` is null after a deletion.
CHANGED_CITIES = ("city_id int, es bigint, id bigint, row_index int, "
                  "city struct<city_name: string, province: string, level: string>")


def _last_changes(changes: DataFrame) -> DataFrame:
    order = F.struct("es", "id", "row_index")
    last = changes.groupBy("city_id").agg(F.max_by(F.struct("es", "id", "row_index", "city"), order).alias("_c"))
    return last.select("city_id", "_c.*")


def merge_city_changes(spark: SparkSession, data_dir: str, table_dir: str) -> None:
    """Merge the change log into the keyed table of changed cities in ``table_dir``.
    Only changes later, in (es, id, row_index) order, than what the table holds of a
    city are written, so replaying messages adds nothing."""
    last = _last_changes(_city_changes(spark, data_dir))
    known = _last_changes(read_append_table(spark, table_dir, CHANGED_CITIES)).select(
        "city_id", F.struct("es", "id", "row_index").alias("_known"))
    newer = last.join(known, "city_id", "left").where(F.col("_known").isNull() | (F.struct("es", "id", "row_index") > F.col("_known")))
    append_batch(newer.drop("_known"), table_dir)


def apply_city_row_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The city table after merging the change log into it: INSERT and UPDATE upsert
    the row of their city_id, DELETE removes it.  ``out_dir`` keeps the merged changes."""
    out = out_dir or f"{scratch_dir(spark, 'cities')}/changed"
    merge_city_changes(spark, data_dir, out)
    merged = _last_changes(read_append_table(spark, out, CHANGED_CITIES))
    untouched = _first_cities(spark, data_dir).join(merged.select("city_id"), "city_id", "left_anti")
    return untouched.unionByName(merged.where("city is not null").select("city_id", "city.*"))


_CITY_CHANGES_SQL = """j AS (
  SELECT TRY_CAST(payload AS JSON) AS j FROM row_change_msgs
), m AS (
  SELECT j, CAST(json_extract(j, '$.id') AS BIGINT) AS id, CAST(json_extract(j, '$.es') AS BIGINT) AS es,
         json_extract_string(j, '$.type') AS type
  FROM j WHERE j IS NOT NULL AND CAST(json_extract(j, '$.isDdl') AS BOOLEAN) = false
    AND json_extract_string(j, '$.type') IN ('INSERT', 'UPDATE', 'DELETE') AND json_type(j, '$.data') = 'ARRAY'
), r AS (
  SELECT id, es, type, unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS i, j FROM m
), e AS (
  SELECT id, es, type, i, json_extract(j, '$.data[' || i || ']') AS el FROM r
)"""

APPLY_CITY_ROW_CHANGES_SQL = f"""WITH {_CITY_CHANGES_SQL}, c AS (
  SELECT TRY_CAST(json_extract_string(el, '$.city_id') AS INTEGER) AS city_id, type,
         json_extract_string(el, '$.city_name') AS city_name, json_extract_string(el, '$.province') AS province,
         json_extract_string(el, '$.level') AS level,
         row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(el, '$.city_id') AS INTEGER) ORDER BY es DESC, id DESC, i DESC) AS rk
  FROM e WHERE regexp_full_match(json_extract_string(el, '$.city_id'), '[+-]?[0-9]+')
)
SELECT city_id, city_name, province, CAST(city_level AS VARCHAR) AS level FROM cities
WHERE city_id NOT IN (SELECT city_id FROM c WHERE city_id IS NOT NULL)
UNION ALL
SELECT city_id, city_name, province, level FROM c WHERE rk = 1 AND type <> 'DELETE'"""


def city_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every city with its validity ``[valid_from, valid_to)`` in
    epoch milliseconds, for as-of joins.

    The city table gives the first versions (``valid_from`` null).  Of changes at the
    same time the last counts, and one that leaves a city as it was starts nothing."""
    changes = (_city_changes(spark, data_dir).where("es is not null").groupBy("city_id", F.col("es").alias("valid_from"))
               .agg(F.max_by(F.struct("city"), F.struct("id", "row_index")).alias("_c"))
               .select("city_id", "valid_from", "_c.city"))
    first = _first_cities(spark, data_dir).select(
        "city_id", F.lit(None).cast("bigint").alias("valid_from"), F.struct("city_name", "province", "level").alias("city"))
    # Slices of time keep the many changes of one city apart.
    slices, in_order = plan_bucket(changes, "valid_from"), (["city_id"], ["valid_from"])
    steps = (neighbour_rows(first.unionByName(changes), *in_order, ["city"], slices, following=False)
             .where(~F.col("city").eqNullSafe(F.col("_prev.city"))).drop("_prev"))
    return (neighbour_rows(steps, *in_order, ["valid_from"], slices, previous=False).where("city is not null")
            .select("city_id", "valid_from", F.col("_next.valid_from").alias("valid_to"), "city.*"))


CITY_HISTORY_FROM_CHANGES_SQL = f"""WITH {_CITY_CHANGES_SQL}, c AS (
  SELECT TRY_CAST(json_extract_string(el, '$.city_id') AS INTEGER) AS city_id, es, type,
         json_extract_string(el, '$.city_name') AS city_name, json_extract_string(el, '$.province') AS province,
         json_extract_string(el, '$.level') AS level
  FROM e WHERE regexp_full_match(json_extract_string(el, '$.city_id'), '[+-]?[0-9]+') AND es IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city_id, es ORDER BY id DESC, i DESC) = 1
), s AS (
  SELECT city_id, es, CASE WHEN type <> 'DELETE' THEN {{'n': city_name, 'p': province, 'l': level}} END AS v
  FROM c WHERE city_id IS NOT NULL
  UNION ALL
  SELECT city_id, NULL, {{'n': city_name, 'p': province, 'l': CAST(city_level AS VARCHAR)}} FROM cities
), k AS (
  SELECT * FROM s QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY city_id ORDER BY es NULLS FIRST)
), h AS (
  SELECT city_id, es AS valid_from, lead(es) OVER (PARTITION BY city_id ORDER BY es NULLS FIRST) AS valid_to, v FROM k
)
SELECT city_id, valid_from, valid_to, v.n AS city_name, v.p AS province, v.l AS level FROM h WHERE v IS NOT NULL"""
