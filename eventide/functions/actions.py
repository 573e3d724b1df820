"""Decoding the user-action topic.

A message payload is JSON ``{"user_id", "action", "log_time", "props"}``.  It
is valid when it parses, ``user_id`` is an integer (a quoted run of digits
counts), ``action`` is not null and ``log_time`` is an integer epoch second.
``props`` is a free-form object kept as a map of top-level keys to text;
nested objects keep their JSON text.  It is null when absent, null or not an
object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.json import strict_json
from eventide.functions.numbers import strict_long
from eventide.functions.rows import rows_where

ACTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("log_time", T.LongType()),
    T.StructField("props", T.MapType(T.StringType(), T.StringType())),
])

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

# Text up to the next colon or comma outside of string literals.  Nothing is
# tried twice, so long values cost time in proportion to their length.
_SEPARATOR = r'([^",:]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^",:]*+)*+)([,:])'


def spaced_json(text: Column) -> Column:
    """Compact JSON text with the usual separators restored (", " between
    members and ": " after keys), as it is written in the messages."""
    return F.regexp_replace(text, _SEPARATOR, "$1$2 ")


def props_text(props: Column, kinds: Column) -> Column:
    """Map values as text; values that are objects or arrays keep their JSON text.
    ``kinds`` holds the same map as variants, which tell text from structure."""
    def is_nested(key: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(kinds, key))
        return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))

    return F.transform_values(props, lambda k, v: F.when(is_nested(k), spaced_json(v)).otherwise(v))


def with_decoded_actions(msgs: DataFrame, keep=("topic_partition", "msg_offset"),
                         with_props: bool = False) -> DataFrame:
    """All messages with ``keep``, the decoded fields and a ``valid`` flag.
    The JSON is parsed once per message."""
    keep = list(keep)
    schema = ACTION_SCHEMA if with_props else T.StructType(ACTION_SCHEMA.fields[:3])
    doc = msgs.select(*keep, strict_json(F.col("payload"), schema.simpleString()).alias("_doc"), *(
        [F.from_json("payload", "struct<props: map<string, variant>>")["props"].alias("_kinds")] if with_props else []))
    user_id = strict_long(F.col("_doc.user_id"))
    log_time = F.when(F.col("_doc.log_time").between(INT_MIN, INT_MAX), F.col("_doc.log_time").cast("int"))
    typed = doc.select(*keep, user_id.alias("user_id"), F.col("_doc.action").alias("action"),
                       log_time.alias("log_time"),
                       *([props_text(F.col("_doc.props"), F.col("_kinds")).alias("props")] if with_props else []))
    valid = F.col("user_id").isNotNull() & F.col("action").isNotNull() & F.col("log_time").isNotNull()
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def decode_actions(msgs: DataFrame, keep=("topic_partition", "msg_offset"),
                   with_props: bool = False) -> DataFrame:
    """Valid messages as (keep..., user_id, action, log_time[, props])."""
    names = ["user_id", "action", "log_time"] + (["props"] if with_props else [])
    return rows_where(with_decoded_actions(msgs, keep, with_props), "valid", [*keep, *names])


def split_actions(msgs: DataFrame, keep=("topic_partition", "msg_offset"),
                  with_props: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid decoded messages, quarantine of partition, offset and payload)."""
    keep = list(keep)
    names = ["user_id", "action", "log_time"] + (["props"] if with_props else [])
    tagged = with_decoded_actions(msgs, [*keep, "payload"], with_props)
    good = rows_where(tagged, "valid", [*keep, *names])
    bad = rows_where(tagged, "valid", [*keep, "payload"], negate=True)
    return good, bad
