"""One-to-one pairing of two event streams by key with a timeout.

Per key, events are taken in (time, tie) order.  One event at most waits
at any moment.  An arriving event first expires a waiting event older than
the timeout; then it pairs with a waiting event of the other side (both are
consumed), replaces a waiting event of its own side, or starts waiting.
Events still waiting at the end expire.

That sequential rule has a closed form, so it runs as relational steps and
needs no per-key state:

* ``link``: the event's predecessor is of the other side and within the
  timeout.  A run of consecutive links is an *island*; it starts at an
  event without a link.
* Within an island, pairing alternates: the 1st, 3rd, ... linked events
  pair with their predecessor, because each pairing empties the slot.
* An unpaired event was *replaced* when its successor is of the same side
  and within the timeout; otherwise it expired (left or right only).

Predecessor, successor and the island numbering are bucketed scans
(``eventide.operators.scan``), so one hot key does not become one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import neighbour_rows, running_aggregate


def annotate_pairs(events: DataFrame, key: str, time: str, tie: str, side: str,
                   left: str, timeout_ms: int, bucket: Column | None,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Add ``_prev`` (struct of side, time, tie and ``carry``), ``paired``
    (the event pairs with its predecessor) and ``status`` for events that
    end unpaired: 'replaced', 'left_only' (side == ``left``) or 'right_only'.
    """
    cols = [side, time, tie, *carry]
    n = neighbour_rows(events, [key], [time, tie], cols, bucket, previous=True, following=True)
    link = (F.col("_prev").isNotNull() & (F.col(f"_prev.{side}") != F.col(side))
            & (F.col(time) - F.col(f"_prev.{time}") <= F.lit(timeout_ms)))
    n = n.withColumn("_link", F.coalesce(link, F.lit(False)))
    n = running_aggregate(n, [key], [time, tie],
                          {"_island": ("sum", F.when(F.col("_link"), 0).otherwise(1))}, bucket)
    n = running_aggregate(n, [key, "_island"], [time, tie], {"_pos": ("count", F.lit(1))}, bucket)
    # _pos is 1 for the island's first event; linked events have _pos >= 2.
    paired = F.col("_link") & (F.col("_pos") % 2 == 0)
    next_links = (F.col("_next").isNotNull() & (F.col(f"_next.{side}") != F.col(side))
                  & (F.col(f"_next.{time}") - F.col(time) <= F.lit(timeout_ms)))
    consumed_by_next = F.coalesce(next_links, F.lit(False)) & (F.col("_pos") % 2 == 1)
    replaced = (F.col("_next").isNotNull() & (F.col(f"_next.{side}") == F.col(side))
                & (F.col(f"_next.{time}") - F.col(time) <= F.lit(timeout_ms)))
    status = (F.when(paired | consumed_by_next, F.lit(None))
              .when(F.coalesce(replaced, F.lit(False)), "replaced")
              .when(F.col(side) == left, "left_only").otherwise("right_only"))
    return (n.withColumn("paired", paired).withColumn("status", status)
            .drop("_link", "_island", "_pos", "_next"))


def pairs(annotated: DataFrame, key: str, time: str, tie: str, side: str, left: str,
          carry: Sequence[str] = ()) -> DataFrame:
    """One row per pair: key, left/right tie ids and times, and ``carry`` of
    the left event (prefixed ``left_``)."""
    p = annotated.filter("paired")
    me_left = F.col(side) == left
    out = [F.col(key),
           F.when(me_left, F.col(tie)).otherwise(F.col(f"_prev.{tie}")).alias("left_id"),
           F.when(me_left, F.col(f"_prev.{tie}")).otherwise(F.col(tie)).alias("right_id"),
           F.when(me_left, F.col(time)).otherwise(F.col(f"_prev.{time}")).alias("left_time"),
           F.when(me_left, F.col(f"_prev.{time}")).otherwise(F.col(time)).alias("right_time")]
    out += [F.when(me_left, F.col(c)).otherwise(F.col(f"_prev.{c}")).alias(f"left_{c}") for c in carry]
    return p.select(*out)
