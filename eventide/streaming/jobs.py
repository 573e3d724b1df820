"""Streaming jobs.

Each ``start_*`` function builds a streaming query from a streaming
DataFrame and starts it; ``trigger`` defaults to processing everything
available and stopping (``availableNow``), or pass ``processing_time`` for
a long-running job.  Restarting with the same checkpoint continues where
the last run stopped.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.actions import split_actions
from eventide.functions.text import kept_tokens
from eventide.functions.traffic import split_valid_invalid
from eventide.plans.changes import flatten_row_changes
from eventide.plans.loads import MAX_FILE_BYTES, write_text_archive
from eventide.streaming.sinks import compact_upsert_table, write_batch

INGEST_FIELDS = ("event_ms", "domain", "province", "city", "bytes", "user_id")


def _writer(df: DataFrame, checkpoint: str, processing_time: str | None, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)


def start_traffic_ingest(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                         processing_time: str | None = None) -> StreamingQuery:
    """Parse streamed access lines; valid rows go to ``table_dir``, invalid
    ones (line_id and raw text) to ``quarantine_dir``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = split_valid_invalid(batch, fields=INGEST_FIELDS)
        write_batch(good, table_dir, batch_id)
        write_batch(bad, quarantine_dir, batch_id)
        batch.unpersist()

    return _writer(lines, checkpoint, processing_time).foreachBatch(each_batch).start()


def start_action_ingest(msgs: DataFrame, table_dir: str, quarantine_dir: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Decode streamed topic messages; valid ones are appended to
    ``table_dir``, invalid ones (partition, offset, payload) quarantined."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = split_actions(batch)
        write_batch(good, table_dir, batch_id)
        write_batch(bad, quarantine_dir, batch_id)
        batch.unpersist()

    return _writer(msgs, checkpoint, processing_time).foreachBatch(each_batch).start()


def word_counts(lines: DataFrame) -> DataFrame:
    """Running count per word of a stream of lines (update mode)."""
    words = lines.select(F.explode(kept_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_upsert(updates: DataFrame, table_dir: str, checkpoint: str, processing_time: str | None = None,
                 keys: Sequence[str] = (), compact_every: int = 50) -> StreamingQuery:
    """Write the keys each micro-batch changed, with their new values, to a
    keyed upsert table (``eventide.streaming.sinks.read_upsert_table``).  If its
    ``keys`` are named, the table is compacted after every ``compact_every`` batches."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)
        if keys and (batch_id + 1) % compact_every == 0:
            compact_upsert_table(batch.sparkSession, table_dir, keys)

    return _writer(updates, checkpoint, processing_time, mode="update").foreachBatch(each_batch).start()


def domain_traffic(lines: DataFrame) -> DataFrame:
    """Running byte total per domain of streamed access lines (update mode)."""
    good, _ = split_valid_invalid(lines, fields=("domain", "bytes"))
    return good.groupBy("domain").agg(F.sum("bytes").cast("double").alias("traffic"))


def windowed_sum(events: DataFrame, time_col: str, delay: str, size: str, slide: str | None,
                 keys: list[str], value: str) -> DataFrame:
    """Event-time windows of a stream under a bounded-disorder watermark:
    sum of ``value`` and row count per window and key.  In append mode a
    window is emitted once the watermark passes its end; rows for windows
    already closed are dropped by Spark."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    agg = (events.withWatermark(time_col, delay).groupBy(win.alias("_w"), *keys)
           .agg(F.sum(value).alias(value), F.count(F.lit(1)).alias("rows")))
    return agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *keys, value, "rows")


def hourly_visitors(lines: DataFrame, delay: str) -> DataFrame:
    """Exact number of distinct users per hour of streamed access lines, each hour once
    it is over and ``delay`` has passed (append mode).

    The first aggregate keeps one row per hour and user, the second counts those, so
    no state holds a set of users."""
    good, _ = split_valid_invalid(lines, fields=("event_ms", "user_id"))
    visits = good.select("user_id", F.timestamp_millis("event_ms").alias("event_ts")).withWatermark("event_ts", delay)
    users = visits.groupBy(F.window("event_ts", "1 hour").alias("hour"), "user_id").agg(F.count(F.lit(1)).alias("lines"))
    counted = users.groupBy(F.window(F.window_time("hour"), "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("users"))
    return counted.select(F.col("hour.end").alias("window_end"), "users")


class Snapshot:
    """A dimension that is loaded when first asked for and again once it is older than
    ``max_age_s``.  Loading writes nothing; ``load`` returns a DataFrame, which stays cached."""

    def __init__(self, load: Callable[[], DataFrame], max_age_s: float, clock: Callable[[], float] = time.monotonic):
        self.load, self.max_age_s, self.clock = load, max_age_s, clock
        self._loaded: float | None = None
        self._rows: DataFrame | None = None

    def __call__(self) -> DataFrame:
        if self._loaded is None or self.clock() - self._loaded > self.max_age_s:
            if self._rows is not None:
                self._rows.unpersist()
            self._rows, self._loaded = self.load().cache(), self.clock()
            self._rows.count()
        return self._rows


def open_windows(spark: SparkSession, checkpoint: str, keys: list[str], value: str) -> DataFrame:
    """Windows of a stopped ``windowed_sum`` that the watermark has not closed yet,
    read from its state."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                        *[F.col(f"key.{k}") for k in keys], F.col("value.sum").alias(value), F.col("value.count").alias("rows"))


def start_windowed_sum(windows: DataFrame, table_dir: str, checkpoint: str,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append closed windows to ``table_dir``, one folder per micro-batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    return _writer(windows, checkpoint, processing_time, mode="append").foreachBatch(each_batch).start()


def start_append(rows: DataFrame, table_dir: str, checkpoint: str, processing_time: str | None = None,
                 partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append each micro-batch's rows to ``table_dir`` (one folder per batch, and in
    it one per value of ``partition_by``)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id, partition_by=partition_by)

    return _writer(rows, checkpoint, processing_time, mode="append").foreachBatch(each_batch).start()


def start_dimension_enrich(facts: DataFrame, load_dimension, fact_key: str, dim_key: str,
                           columns: list[str], table_dir: str, checkpoint: str,
                           processing_time: str | None = None, default: str | None = "") -> StreamingQuery:
    """Join each micro-batch of facts to the dimension as it is when the batch
    runs (processing-time semantics): ``load_dimension()`` returns the current
    dimension, e.g. ``current_versions`` of a versioned table, and is re-read
    every batch, so an update affects only later facts.  A ``Snapshot`` of it is re-read
    only once it is too old.  Misses give
    ``default`` in every added column (None keeps nulls)."""
    from eventide.operators.joins import broadcast_if_small

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        dim = load_dimension().select(F.col(dim_key).alias("_dk"), *columns)
        joined = batch.join(broadcast_if_small(dim), batch[fact_key] == F.col("_dk"), "left").drop("_dk")
        if default is not None:
            joined = joined.fillna({c: default for c in columns})
        write_batch(joined, table_dir, batch_id)

    return _writer(facts, checkpoint, processing_time).foreachBatch(each_batch).start()


def current_versions(versions: DataFrame, key: str, valid_from: str, tie: str, now_ms: int) -> DataFrame:
    """The version of each key in force at ``now_ms``: the greatest
    (valid_from, tie) with valid_from <= now_ms."""
    live = versions.filter(F.col(valid_from) <= F.lit(now_ms))
    latest = F.max_by(F.struct(*[c for c in versions.columns if c != key]), F.struct(valid_from, tie))
    return live.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")


def start_row_change_archive(msgs: DataFrame, out_dir: str, checkpoint: str,
                             processing_time: str | None = "60 seconds",
                             max_file_bytes: int = MAX_FILE_BYTES) -> StreamingQuery:
    """Archive change-log rows as text lines under ``dt=yyyyMMdd`` folders
    (``eventide.plans.loads.archived_text`` reads them back).

    Files start anew with every micro-batch (every ``processing_time``; an idle
    stream writes nothing, so no file stays open) and before they reach ``max_file_bytes``.
    Each row is one line whatever its values hold, once however often a batch is repeated."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_text_archive(flatten_row_changes(batch), ["msg_offset", "row_index"], out_dir, batch_id, max_file_bytes)

    return _writer(msgs, checkpoint, processing_time).foreachBatch(each_batch).start()
