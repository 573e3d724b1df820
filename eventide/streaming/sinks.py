"""Idempotent micro-batch sinks.

* append table: each batch's rows under ``batch_id=N``, one folder per attempt;
* keyed upsert table: each batch's changed keys with their new values under
  ``batch_id=N``; a reader takes, per key, the row of the highest batch.
  Snapshots of it under ``compacted`` spare readers the batches before;
* key-value hash: last write per field wins, written from executors through
  a caller-supplied client.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_package_code
from eventide.sources.growing import file_system


def _found(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().getParent().toString() for s in found or [])


def _committed(spark: SparkSession, table_dir: str, batch: str = "*") -> list[str]:
    """Folders of finished attempts, one per batch: Spark writes ``_SUCCESS`` last."""
    done = _found(spark, f"{table_dir.rstrip('/')}/batch_id={batch}/attempt=*/_SUCCESS")
    return list({path.rsplit("/attempt=", 1)[0]: path for path in done}.values())


def _number(path: str) -> int:
    return int(path.rsplit("/batch_id=", 1)[1].split("/")[0])


def write_batch(df: DataFrame, table_dir: str, batch_id: int, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Write this micro-batch's rows to its own ``batch_id=N`` folder, in folders
    per value of ``partition_by`` below it.

    Each attempt has a folder of its own, and readers take one finished attempt
    per batch.  So a replay after a failure half-way adds nothing twice, a replay
    of a finished batch is skipped, and nothing is ever deleted."""
    if not _committed(df.sparkSession, table_dir, str(batch_id)):
        df.write.format(fmt).partitionBy(*partition_by).save(
            f"{table_dir.rstrip('/')}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")


def append_batch(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the batch after the last finished one."""
    write_batch(df, table_dir, len(_committed(df.sparkSession, table_dir)), partition_by=partition_by)


def _no_rows(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("r")).select("r.*")


def read_batches(spark: SparkSession, table_dir: str, schema: str | T.StructType | None = None, fmt: str = "parquet",
                 after: int = -1, before: int | None = None) -> DataFrame:
    """All rows of the batches between ``after`` and ``before``, both left out, with
    their ``batch_id``.  With a ``schema`` (without ``batch_id``) a table that holds
    no such batch, or only empty ones, has no rows."""
    paths = [p for p in _committed(spark, table_dir) if _number(p) > after and (before is None or _number(p) < before)]
    if not paths:
        if schema is None:
            raise FileNotFoundError(table_dir)
        return _no_rows(spark, schema).withColumn("batch_id", F.lit(0))
    reader = spark.read.format(fmt).option("basePath", table_dir)
    return (reader.schema(schema) if schema else reader).load(paths).drop("attempt")


def read_batch(spark: SparkSession, table_dir: str, batch_id: int | None, schema: str) -> DataFrame:
    """The rows of one batch, or of the last one if ``batch_id`` is None; none if it was never written."""
    paths = _committed(spark, table_dir, "*" if batch_id is None else str(batch_id))
    return spark.read.schema(schema).parquet(max(paths, key=_number)) if paths else _no_rows(spark, schema)


def read_append_table(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All rows of an append table (without the batch column)."""
    return read_batches(spark, table_dir, schema).drop("batch_id")


def _snapshots(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/compacted"


def read_upsert_table(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: str | T.StructType | None = None,
                      before: int | None = None) -> DataFrame:
    """Latest row per key of a keyed upsert table, as it was ahead of batch ``before``
    if that is given.  Only the last snapshot and the batches after it are read."""
    taken = [_number(p) for p in _committed(spark, _snapshots(table_dir))]
    last = max((n for n in taken if before is None or n < before), default=None)
    if last is None:
        t = read_batches(spark, table_dir, schema, before=before)
    else:
        t = read_batches(spark, _snapshots(table_dir), schema, after=last - 1, before=last + 1)
        t = t.unionByName(read_batches(spark, table_dir, schema or t.drop("batch_id").schema, after=last, before=before))
    values = [c for c in t.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return t.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[f"_l.{c}" for c in values])


def compact_upsert_table(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> None:
    """Write the latest row per key as a snapshot, from which readers start.

    It may run while batches are added.  Nothing is deleted; batches and snapshots
    before the last snapshot are no longer read."""
    last = max(map(_number, _committed(spark, table_dir)), default=None)
    if last is not None:
        write_batch(read_upsert_table(spark, table_dir, keys, before=last + 1), _snapshots(table_dir), last)


def merge_newer(changes: DataFrame, table_dir: str, keys: Sequence[str], order: str, compact_every: int = 50) -> DataFrame:
    """Merge ``changes``, one row per key, into a keyed upsert table and return the table.

    Only rows whose ``order`` is above what the table holds of their key are written,
    so changes that arrive again or late alter nothing."""
    spark, columns = changes.sparkSession, changes.columns
    known = read_upsert_table(spark, table_dir, keys, changes.schema).select(
        F.struct(*keys).alias("_known"), F.col(order).alias("_order"))
    newer = changes.join(known, F.struct(*keys) == F.col("_known"), "left").where(
        F.col("_known").isNull() | F.col("_order").isNull() | (F.col(order) > F.col("_order")))
    append_batch(newer.select(*columns), table_dir)
    if len(_committed(spark, table_dir)) % compact_every == 0:
        compact_upsert_table(spark, table_dir, keys)
    return read_upsert_table(spark, table_dir, keys, changes.schema).select(*columns)


# ---------------------------------------------------------------- key-value hash


class TableHashClient:
    """A hash kept as Parquet files in a folder: every flush appends one file
    of (field, value, written_ns); the hash's state is the latest write per
    field.  Stands in for a key-value server's ``HSET``."""

    def __init__(self, folder: str):
        self.folder = folder
        self._pending: dict[str, str] = {}

    def hset_many(self, mapping: dict[str, str]) -> None:
        self._pending.update(mapping)

    def close(self) -> None:
        if not self._pending:
            return
        import pyarrow as pa
        import pyarrow.parquet as pq
        fs, root = file_system(self.folder)
        fs.create_dir(root, recursive=True)
        written = time.time_ns()
        table = pa.table({"field": list(self._pending), "value": list(self._pending.values()),
                          "written_ns": [written] * len(self._pending)})
        pq.write_table(table, f"{root.rstrip('/')}/part-{written}-{uuid.uuid4().hex}.parquet", filesystem=fs)
        self._pending = {}


def read_table_hash(spark: SparkSession, folder: str) -> DataFrame:
    """State of a ``TableHashClient`` hash: one row per field, latest write."""
    t = spark.read.parquet(folder)
    return t.groupBy("field").agg(F.max_by("value", "written_ns").alias("value"))


def write_hash(df: DataFrame, field: str, value: str, client_factory: Callable[[], object],
               chunk: int = 1000) -> None:
    """HSET every (field, value) of ``df`` from the executors, ``chunk``
    fields per request; one client per task, closed at the task's end."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for r in rows:
                batch[r[field]] = r[value]
                if len(batch) >= chunk:
                    client.hset_many(batch)
                    batch = {}
            if batch:
                client.hset_many(batch)
        finally:
            client.close()

    ship_package_code()
    df.select(field, value).foreachPartition(send)
