"""Scalar functions registered for Spark SQL.

They are SQL-bodied, so the optimizer inlines them into the plan and they
run in the JVM with whole-stage code generation (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    # a.b.c.d with each part 0..255 -> a*2^24 + b*2^16 + c*2^8 + d, else NULL
    "ipv4_number": r"""(ip STRING) RETURNS BIGINT RETURN
      CASE WHEN ip RLIKE '^[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}$'
            AND forall(split(ip, '\\.'), p -> CAST(p AS INT) <= 255)
           THEN aggregate(split(ip, '\\.'), CAST(0 AS BIGINT), (acc, p) -> acc * 256 + CAST(p AS BIGINT))
      END""",
    # the field at 0-based position i of a comma-separated line, trimmed of spaces
    "line_field": r"""(line STRING, i INT) RETURNS STRING RETURN trim(get(split(line, ',', -1), i))""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the session's temporary SQL functions; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
