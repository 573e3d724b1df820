"""Jobs over free text lines (``word_lines``).

Words are split on commas and whitespace, trimmed, and empty tokens dropped;
case and accents are kept.  Arrival order is (arrival_ts, line_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import NON_WORD, kept_tokens, literal_pattern
from eventide.operators.scan import plan_bucket, running_aggregate
from eventide.operators.windows import windowed
from eventide.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def words(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """One row per kept token: keep..., position, word."""
    return lines.select(*keep, F.posexplode(kept_tokens(F.col("line"))).alias("position", "word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Occurrences per word (partial counts before the shuffle)."""
    return words(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return count_words(_lines(spark, data_dir))


_TOKENS_SQL = """tok AS (
  SELECT line_id, arrival_ts, unnest(list_filter(list_transform(regexp_split_to_array(line, '[,\\s]+'), lambda x: trim(x)), lambda x: length(x) > 0)) AS word,
         generate_subscripts(list_filter(list_transform(regexp_split_to_array(line, '[,\\s]+'), lambda x: trim(x)), lambda x: length(x) > 0), 1) - 1 AS position
  FROM word_lines
)"""

WORD_COUNT_SQL = f"""WITH {_TOKENS_SQL}
SELECT word, count(*) AS cnt FROM tok GROUP BY word"""


def explode_word_lines(spark: SparkSession, data_dir: str, separator: str = ",") -> DataFrame:
    """Split each line on a literal ``separator``; one row per kept piece."""
    pieces = kept_tokens(F.col("line"), literal_pattern(separator))
    return (_lines(spark, data_dir)
            .select("line_id", F.posexplode(pieces).alias("position", "word"))
            .select("line_id", F.col("position").cast("int"), "word"))


EXPLODE_WORD_LINES_SQL = """WITH p AS (
  SELECT line_id, list_filter(list_transform(string_split(line, ','), lambda x: trim(x)), lambda x: length(x) > 0) AS pieces
  FROM word_lines
)
SELECT line_id, CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS position, unnest(pieces) AS word FROM p"""


def tokens_with_suffix(spark: SparkSession, data_dir: str, suffix: str = "defaultName") -> DataFrame:
    """Lower-cased word tokens (ASCII letters, digits, underscore) with a suffix and a one."""
    toks = F.filter(F.split(F.lower(F.col("line")), NON_WORD, -1), lambda t: F.length(t) > 0)
    return (_lines(spark, data_dir)
            .select("line_id", F.posexplode(toks).alias("position", "tok"))
            .select("line_id", F.col("position").cast("int"),
                    F.concat(F.col("tok"), F.lit(suffix)).alias("token"), F.lit(1).alias("one")))


TOKENS_WITH_SUFFIX_SQL = """WITH p AS (
  SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^a-zA-Z0-9_]+'), lambda x: length(x) > 0) AS toks
  FROM word_lines
)
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       unnest(toks) || 'defaultName' AS token, 1 AS one FROM p"""


def word_count_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions of a counting changelog: each occurrence with its word's count so far."""
    raw = _lines(spark, data_dir)
    occ = words(raw, keep=("line_id", "arrival_ts"))
    bucket = plan_bucket(raw, "arrival_ts")
    r = running_aggregate(occ, ["word"], ["arrival_ts", "line_id", "position"],
                          {"n": ("count", F.lit(1))}, bucket)
    return r.select("line_id", F.col("position").cast("int"), "word", "n")


WORD_COUNT_ADDITIONS_SQL = f"""WITH {_TOKENS_SQL}
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       row_number() OVER (PARTITION BY word ORDER BY arrival_ts, line_id, position) AS n
FROM tok"""


def word_count_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 2-second arrival-time windows sliding by 1 second."""
    w = words(_lines(spark, data_dir), keep=("arrival_ts",))
    return windowed(w, F.col("arrival_ts"), "2 seconds", "1 second", ["word"],
                    [F.count(F.lit(1)).alias("cnt")])


WORD_COUNT_ARRIVAL_WINDOWS_SQL = f"""WITH {_TOKENS_SQL}, s AS (
  SELECT word, (epoch_us(arrival_ts) // 1000000 - i) AS start_s FROM tok, range(0, 2) AS r(i)
)
SELECT make_timestamp(start_s * 1000000) AS window_start, make_timestamp((start_s + 2) * 1000000) AS window_end,
       word, count(*) AS cnt FROM s GROUP BY ALL"""


def prefix_with_broadcast_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix each line with the second element of the list
    ``action_rules.first_action`` ordered by ``rule_id``.  The list is one row,
    broadcast to every task."""
    rules = read_table(spark, data_dir, "action_rules")
    ordered = F.array_sort(F.collect_list(F.struct("rule_id", "first_action")))
    prefixes = rules.agg(ordered.alias("rules")).select(F.col("rules.first_action").alias("prefixes"))
    return _lines(spark, data_dir).join(F.broadcast(prefixes)).select(
        "line_id", F.concat(F.get("prefixes", F.lit(1)), F.col("line")).alias("prefixed"))


PREFIX_WITH_BROADCAST_VALUE_SQL = """WITH v AS (
  SELECT first_action FROM action_rules ORDER BY rule_id LIMIT 1 OFFSET 1
)
SELECT line_id, v.first_action || line AS prefixed FROM word_lines, v"""
