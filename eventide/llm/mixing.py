"""Mixing sources to target weights by weighted fair queueing.

Each source gets a target in words.  Its documents queue in a shuffled order,
as many times over as repeats are allowed; a document's virtual finish time is
the number of words queued up to its end, divided by the source's target.  All
queues are merged by finish time and cut where the total budget is spent, so
every source stops near its target.

Running word counts are taken slice by slice, never source by source, so one
source may hold most of the rows.  Within a source finish times follow the
shuffled order, so the result is one cut place per source and repeat: documents
are compared with it where they are, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.llm.tables import free_name, place_slice, shuffled_place, stored
from eventide.operators.scan import running_aggregate

WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """Adds ``target`` to ``source`` and ``source_size`` (one row per source).

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` of all words by them.  No target exceeds ``repeats`` times its
    source; what is cut off goes to the others by weight, until none exceeds.

    The level at which all targets meet (words per unit of weight) is found at
    once: with sources ordered by the level at which they are full, it is the
    highest of the levels that result from filling the first 0, 1, 2, ... of
    them."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    full = F.col("source_size") * repeats
    by_level = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    levels = weighted.withColumn("level", (budget - filled) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(full.cast("double"), level * F.col("weight")).alias("target"))


def _measured(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "source", word_count("text").alias("size"),
                                   shuffled_place(documents).alias("place")))


def _cuts(measured: DataFrame, targets: DataFrame, share: float, repeats: int) -> DataFrame:
    """Per source: the last place taken in each pass over it, as ``cuts``."""
    rows, words = measured.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    queued = running_aggregate(measured.where("size > 0").select("source", "size", "place"), ["source"], ["place"],
                               {"served": ("sum", F.col("size"))}, place_slice(F.col("place"), rows))
    finish = (F.col("served") + F.col("pass") * F.col("source_size")) / F.col("target")
    entries = stored(queued.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                     .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
                     .select("source", "size", "place", "pass", finish.alias("finish")))
    slices = max(64, rows // 20_000)
    merged = running_aggregate(entries, [], ["finish", "place", "pass"], {"spent": ("sum", F.col("size"))},
                               F.floor(F.col("finish") * slices))
    taken = merged.where(F.col("spent") <= words * share)
    per_pass = taken.groupBy("source", "pass").agg(F.max("place").alias("cut"))
    return per_pass.groupBy(F.col("source").alias("of")).agg(F.collect_list("cut").alias("cuts"))


def _copies(place: Column) -> Column:
    """In how many passes the row is taken."""
    return F.coalesce(F.size(F.filter("cuts", lambda cut: place <= cut)), F.lit(0))


def mixed_sizes(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                repeats: int = REPEATS) -> DataFrame:
    """For every row: ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target`` (its source's) and ``taken`` (words in the mix, repeats counted).
    Documents are taken whole."""
    measured = _measured(documents)
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, repeats))
    cuts = stored(_cuts(measured, targets, share, repeats))
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "of")
    return (measured.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * _copies(F.col("place"))).alias("taken")))


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        repeats: int = REPEATS) -> DataFrame:
    """The mix itself: rows of ``documents`` with all their columns, each as
    often as it is taken.  Rows without words follow the place of their hash in
    their source's queue."""
    measured = _measured(documents)
    totals = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = stored(_cuts(measured, stored(source_targets(totals, weights, share, repeats)), share, repeats))
    of, found, copy = (free_name(documents, n) for n in ("of", "cuts", "copy"))
    cuts = cuts.select(F.col("of").alias(of), F.col("cuts").alias(found))
    copies = F.size(F.filter(F.col(found), lambda cut: shuffled_place(documents) <= cut))
    return (documents.join(cuts, F.col("source").eqNullSafe(F.col(of)))
            .withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies))).select(*documents.columns))
