"""SQL building blocks shared by the reference SQL of the jobs (DuckDB dialect)."""

# Valid access lines: split on every comma, trim, require nine fields,
# integer event_ms and bytes >= 0, integer user_id, non-empty domain.
TRAFFIC_CTE = """
traffic_parts AS (
  SELECT line_id, edge_host, ingest_ts, line, string_split(line, ',') AS f FROM traffic_lines
), traffic_typed AS (
  SELECT line_id, edge_host, ingest_ts, line, len(f) AS n_fields,
         CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS event_ms,
         lower(trim(f[2])) AS domain, trim(f[3]) AS province, trim(f[4]) AS city,
         CASE WHEN regexp_full_match(trim(f[5]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[5]) AS BIGINT) END AS bytes,
         CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS BIGINT) END AS user_id,
         trim(f[7]) AS client_ip, trim(f[8]) AS s_lon, trim(f[9]) AS s_lat
  FROM traffic_parts
), traffic_checked AS (
  SELECT *, coalesce(n_fields >= 9 AND event_ms BETWEEN 0 AND 250000000000000 AND bytes >= 0 AND user_id IS NOT NULL
                     AND domain <> '', false) AS valid
  FROM traffic_typed
), traffic AS (
  SELECT * FROM traffic_checked WHERE valid
)"""

# Valid user-action messages: JSON with integer (or quoted digits) user_id,
# non-null action and integer log_time.
ACTIONS_CTE = """
action_json AS (
  SELECT topic_partition, msg_offset, broker_ts, payload, TRY_CAST(payload AS JSON) AS j FROM action_msgs
), action_fields AS (
  SELECT topic_partition, msg_offset, broker_ts,
         CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT)
              WHEN json_type(j, '$.user_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.user_id'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) END AS user_id,
         json_extract_string(j, '$.action') AS action,
         CASE WHEN json_type(j, '$.log_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.log_time') AS INTEGER) END AS log_time,
         CASE WHEN json_type(j, '$.props') = 'OBJECT' THEN map_from_entries(list_transform(
           json_keys(j, '$.props'),
           lambda k: {'key': k, 'value': CASE WHEN json_type(json_extract(j, '$.props'), '$."' || k || '"') IN ('OBJECT', 'ARRAY')
             THEN replace(replace(json_extract_string(json_extract(j, '$.props'), '$."' || k || '"'), '":', '": '), ',"', ', "')
             ELSE json_extract_string(json_extract(j, '$.props'), '$."' || k || '"') END})) END AS props
  FROM action_json
), action_checked AS (
  SELECT *, coalesce(user_id IS NOT NULL AND action IS NOT NULL AND log_time IS NOT NULL, false) AS valid
  FROM action_fields
), actions AS (
  SELECT * FROM action_checked WHERE valid
)"""
