"""Windows that report while a stream runs, correct themselves, and let late rows go
to a second output.

Rows are taken in the order of an id.  A row's watermark is the greatest event time
of all rows before it minus a delay.  A row is on time while its window's last
millisecond is above its watermark, accepted for ``allowed_ms`` longer, and late after that.
A window is reported once no row can be on time any more, and again with each
accepted row; then it is forgotten.

Every micro-batch joins its rows to the windows that the batch before left open and
writes four things under its number: reports, late rows, open windows and the greatest
event time.  Each is written once however often a batch is repeated, so a stop at any point loses and
repeats nothing, and how the input is cut into batches changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.scan import plan_bucket, running_aggregate
from eventide.operators.windows import window_start_ms
from eventide.streaming.sinks import read_append_table, read_batch, write_batch

REPORTS = "output string, key string, window_ms bigint, id bigint, rows bigint, total double"
LATE = "key string, window_ms bigint, id bigint"
OPEN = "key string, window_ms bigint, on_time bigint, on_time_total double, rows bigint, total double, reported boolean"
CLOCK = "greatest_ms bigint"


@dataclass(frozen=True)
class RefiringWindows:
    """Tumbling windows of ``size_ms`` over rows with ``id``, ``key``, ``time_ms`` and
    ``value``; their outputs and open state live under ``folder``."""

    folder: str
    size_ms: int
    delay_ms: int
    allowed_ms: int

    def start(self, rows: DataFrame, checkpoint: str) -> StreamingQuery:
        """Follow a stream whose batches come in the order of ``id``."""
        return (rows.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
                .foreachBatch(self.take).start())

    def _last_ms(self):
        return F.col("window_ms") + (self.size_ms - 1)

    def take(self, batch: DataFrame, number: int) -> None:
        """One micro-batch; ``number`` counts from 0 without gaps."""
        spark = batch.sparkSession
        before = lambda name, schema: read_batch(spark, f"{self.folder}/{name}", number - 1, schema)
        greatest = before("clock", CLOCK).agg(F.max("greatest_ms")).first()[0] or 0
        batch = batch.persist()
        timed = running_aggregate(batch, [], ["id"], {"_before": ("max", F.col("time_ms"))}, plan_bucket(batch, "id"), inclusive=False)
        late_by = F.greatest(F.coalesce("_before", F.lit(0)), F.lit(greatest)) - self.delay_ms - self._last_ms()
        timed = (timed.withColumn("window_ms", window_start_ms(F.col("time_ms"), self.size_ms))
                 .select("key", "window_ms", "id", "value", late_by.alias("late_by")).persist())
        now = max(greatest, batch.agg(F.max("time_ms")).first()[0] or 0)

        kept = timed.where(F.col("late_by") < self.allowed_ms)
        on_time = F.col("late_by") < 0
        entries = kept.select("key", "window_ms", "id", F.lit(1).cast("bigint").alias("rows"), F.col("value").alias("total"),
                              F.when(on_time, 1).otherwise(0).cast("bigint").alias("on_time"),
                              F.when(on_time, F.col("value")).otherwise(0.0).alias("on_time_total"), F.lit(False).alias("reported"))
        # What the batch before left open comes first in its window.
        entries = entries.unionByName(before("open", OPEN).withColumn("id", F.lit(None).cast("bigint")))
        so_far = Window.partitionBy("key", "window_ms").orderBy(F.asc_nulls_first("id")).rowsBetween(Window.unboundedPreceding, 0)
        updates = (entries.select("key", "window_ms", "id", "on_time", F.sum("rows").over(so_far).alias("rows"),
                                  F.sum("total").over(so_far).alias("total"))
                   .where("id is not null and on_time = 0").select(F.lit("update").alias("output"), "key", "window_ms", "id", "rows", "total"))
        windows = entries.groupBy("key", "window_ms").agg(
            *[F.sum(c).alias(c) for c in ("on_time", "on_time_total", "rows", "total")], F.max("reported").alias("reported"))
        closed = self._last_ms() <= now - self.delay_ms
        reports = windows.where(closed & ~F.col("reported") & (F.col("on_time") > 0))
        write_batch(first_reports(reports).unionByName(updates), f"{self.folder}/reports", number)
        write_batch(timed.where(F.col("late_by") >= self.allowed_ms).select("key", "window_ms", "id"), f"{self.folder}/late", number)
        write_batch(windows.where(self._last_ms() + self.allowed_ms > now - self.delay_ms)
                    .withColumn("reported", F.col("reported") | closed), f"{self.folder}/open", number)
        write_batch(spark.range(1).select(F.lit(now).cast("bigint").alias("greatest_ms")), f"{self.folder}/clock", number)
        timed.unpersist()
        batch.unpersist()

    def reports(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """All reports so far.  If the input has ``ended``, windows still open report too."""
        written = read_append_table(spark, f"{self.folder}/reports", REPORTS)
        if not ended:
            return written
        left = read_batch(spark, f"{self.folder}/open", None, OPEN).where(~F.col("reported") & (F.col("on_time") > 0))
        return written.unionByName(first_reports(left))

    def late_rows(self, spark: SparkSession) -> DataFrame:
        return read_append_table(spark, f"{self.folder}/late", LATE)


def first_reports(windows: DataFrame) -> DataFrame:
    """The regular report of each window: its rows on time."""
    return windows.select(F.lit("window").alias("output"), "key", "window_ms", F.lit(None).cast("bigint").alias("id"),
                          F.col("on_time").alias("rows"), F.col("on_time_total").alias("total"))
