"""Sharding over fixed virtual slots.

Records are hashed into thousands of virtual slots, and a small map says which
shard holds each slot.  The map is stored in versions.  Rebalancing aggregates
the bytes per slot and writes a new version in which some slots have moved;
records never change their slot.

Slots follow the text, so equal texts share a shard.  A slot that alone outweighs
a shard's fair share (one text repeated very often) hands its records over to
extra slots by their id, twice as many as there are shards at least.

With a folder of stored maps, a run edits the latest one: few slots move, and the
result is stored as the next version.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import free_name, place_slice, shared_folder, shuffled_place, stored
from eventide.operators.scan import running_aggregate

SLOTS = 4096
SHARDS = 24
# Least number of extra slots that take over an overweight one.
PARTS = 64


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus eight for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def base_slot(text: str = "text", slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slots)).cast("int")


@dataclass
class ShardMap:
    """Which shard holds each slot; ``split`` lists slots whose records moved on
    to extra slots, ``parts`` of them for each."""

    shard_of: dict[int, int]
    split: tuple[int, ...] = ()
    slots: int = SLOTS
    version: int = 1
    parts: int = PARTS

    def slot(self, base: Column, record: Column) -> Column:
        """A record's slot, from its base slot and a hash of the record."""
        extra = base + self.slots * (1 + F.pmod(record, F.lit(self.parts)).cast("int"))
        return F.when(base.isin(list(self.split)), extra).otherwise(base) if self.split else base

    def with_splits(self, overweight: Sequence[int], shards: int) -> ShardMap:
        """This map with extra slots for those of ``overweight`` that have none yet."""
        new = [s for s in overweight if s not in self.split]
        extra = {s + self.slots * (1 + p): p % shards for s in new for p in range(self.parts)}
        return replace(self, shard_of=self.shard_of | extra, split=tuple(sorted({*self.split, *new})))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(s, d, self.version) for s, d in sorted(self.shard_of.items())],
                                     "slot int, shard int, version int")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Add this version to the maps in ``folder``."""
        self.table(spark).coalesce(1).write.parquet(f"{folder.rstrip('/')}/map={self.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> ShardMap:
    """The latest stored version, or the one asked for."""
    maps = spark.read.parquet(folder)
    version = version or maps.agg(F.max("version")).first()[0]
    shard_of = {r["slot"]: r["shard"] for r in maps.where(F.col("version") == version).collect()}
    extra = [s for s in shard_of if s >= SLOTS]
    return ShardMap(shard_of, tuple(sorted({s % SLOTS for s in extra})), SLOTS, version,
                    max(extra) // SLOTS if extra else PARTS)


def latest_map(spark: SparkSession, folder: str) -> ShardMap | None:
    """The latest stored version, or None for a folder that does not exist yet."""
    try:
        return load_map(spark, folder)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def rebalanced(current: ShardMap, loads: dict[int, int], shards: Sequence[int] | int) -> ShardMap:
    """The next version: shards above the mean give up slots that fit their
    excess, largest first; those slots, and slots without a living shard, go to
    the lightest shard, largest first.  Other slots stay where they are."""
    names = list(range(shards)) if isinstance(shards, int) else list(shards)
    mean = sum(loads.values()) / len(names)
    held: dict[int, list[int]] = {s: [] for s in names}
    loose = []
    for slot in sorted(current.shard_of, key=lambda s: (-loads.get(s, 0), s)):
        held.get(current.shard_of[slot], loose).append(slot)
    weight = {}
    for shard, slots in held.items():
        excess = sum(loads.get(s, 0) for s in slots) - mean
        for slot in list(slots):
            if 0 < loads.get(slot, 0) <= excess:
                excess -= loads[slot]
                slots.remove(slot)
                loose.append(slot)
        weight[shard] = excess + mean
    heap = [(w, s) for s, w in weight.items()]
    heapq.heapify(heap)
    shard_of = {slot: shard for shard, slots in held.items() for slot in slots}
    for slot in sorted(loose, key=lambda s: (-loads.get(s, 0), s)):
        load, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (load + loads.get(slot, 0), shard))
    return replace(current, shard_of=shard_of, version=current.version + 1)


def first_map(shards: int, split: Sequence[int] = (), slots: int = SLOTS) -> ShardMap:
    """Slots dealt out in turn, whatever they hold."""
    parts = max(PARTS, 2 * shards) if split else PARTS
    extra = [s + slots * (1 + p) for s in split for p in range(parts)]
    return ShardMap({s: s % shards for s in [*range(slots), *extra]}, tuple(split), slots, parts=parts)


def plan_shards(records: DataFrame, shards: int, folder: str) -> ShardMap:
    """Balance ``records`` (``base``, ``place``, ``size``) over the shards.  Only
    bytes per slot reach the driver.  The latest map in ``folder``, or a first one, is
    edited and stored as the next version."""
    spark = records.sparkSession
    loads = {r[0]: r[1] for r in records.groupBy("base").agg(F.sum("size")).collect()}
    fair = sum(loads.values()) / shards
    overweight = sorted(s for s, n in loads.items() if n > fair)
    start = latest_map(spark, folder)
    if start is None:
        start = first_map(shards, overweight)
        start.save(spark, folder)
    else:
        start = start.with_splits(overweight, shards)
    if start.split:
        own = records.where(F.col("base").isin(list(start.split)))
        loads = {s: n for s, n in loads.items() if s not in start.split}
        loads |= {r[0]: r[1] for r in own.groupBy(start.slot(F.col("base"), F.col("place"))).agg(F.sum("size")).collect()}
    balanced = rebalanced(start, loads, shards)
    balanced.save(spark, folder)
    return balanced


def _records(documents: DataFrame) -> DataFrame:
    return stored(documents.select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        base_slot().alias("base"), shuffled_place(documents).alias("place")))


def assign_positions(documents: DataFrame, shards: int = SHARDS, folder: str | None = None) -> DataFrame:
    """For every row: ``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard``,
    ``position`` (0, 1, 2, ... in its shard, in a shuffled order),
    ``virtual_slot`` and ``map_version``.  A null text counts as empty.  ``folder`` keeps
    the maps; without one every run starts anew."""
    spark = documents.sparkSession
    records = _records(documents)
    plan = plan_shards(records, shards, folder or shared_folder(spark, "shard-map"))
    placed = records.withColumn("slot", plan.slot(F.col("base"), F.col("place"))).join(
        F.broadcast(plan.table(spark)), "slot")
    rows = records.count()
    numbered = running_aggregate(placed, ["shard"], ["place"], {"number": ("count", F.lit(1))},
                                 place_slice(F.col("place"), rows))
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("number") - 1).cast("bigint").alias("position"),
                           F.col("slot").alias("virtual_slot"), F.col("version").alias("map_version"))


def with_shard(documents: DataFrame, shards: int = SHARDS, column: str = "shard", folder: str | None = None) -> DataFrame:
    """All columns of ``documents`` and the shard of each row; a column already
    named so is replaced.  Null texts count as empty, repeated rows stay.  Texts are not
    shuffled.  ``folder`` keeps the maps, as in ``assign_positions``."""
    spark = documents.sparkSession
    plan = plan_shards(_records(documents), shards, folder or shared_folder(spark, "shard-map"))
    slot, shard = free_name(documents, "slot"), free_name(documents, "shard_of_slot")
    table = plan.table(spark).select(F.col("slot").alias(slot), F.col("shard").alias(shard))
    placed = documents.withColumn(slot, plan.slot(base_slot(), shuffled_place(documents)))
    return placed.join(F.broadcast(table), slot).withColumn(column, F.col(shard)).drop(slot, shard)
