"""Decoding change-data messages.

Two formats:

* change capture of app tables: ``{"tableName", "changeType", "columnChanges":
  [{"columnName", "columnType", "oldValue", "newValue"}]}``;
* database change log of a table: ``{"id", "database", "table", "es", "ts",
  "type", "isDdl", "data": [row object, ...]}``.  Row objects are read as
  maps so that their values keep document order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


COLUMN_CHANGE = T.StructType([
    T.StructField("columnName", T.StringType()),
    T.StructField("columnType", T.StringType()),
    T.StructField("oldValue", T.StringType()),
    T.StructField("newValue", T.StringType()),
])

CHANGE_SCHEMA = T.StructType([
    T.StructField("tableName", T.StringType()),
    T.StructField("changeType", T.StringType()),
    T.StructField("columnChanges", T.ArrayType(COLUMN_CHANGE)),
])

ROW_CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("es", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("isDdl", T.BooleanType()),
    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])


def last_new_value(changes: Column, column_name: str) -> Column:
    """``newValue`` of the last entry for ``column_name`` (null when absent)."""
    hits = F.filter(changes, lambda c: c["columnName"] == F.lit(column_name))
    return F.try_element_at(hits, F.lit(-1))["newValue"]

