"""One-to-one pairing of two event streams as a stream.

The same rule as ``eventide.operators.pairing`` (one waiting event per key;
an arriving event expires a waiting one older than the timeout, then pairs
with the other side, replaces its own side, or starts waiting), applied as
micro-batches arrive.  For each key the state holds events until the watermark passes
them, so they are taken in event-time order however they arrive, and the one
that waits for a partner.  Keys are dealt into a fixed number of groups that share
one state each, as a call per key would cost far more than its few events.  An
event-time timer wakes a group for its next held event, or to expire a waiting
one, so state never outlives the timeout.

Output rows: ``kind`` = 'pair' (left_id, right_id, left_time, right_time) or
a status for an unpaired event ('left_only', 'right_only', 'replaced') with
its id and time in the left or right columns.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package_code

OUTPUT_SCHEMA = ("key string, kind string, left_id long, right_id long, left_time long, right_time long")
# [key, waiting event, held events] for each key, an event being [time, id, side], as JSON.
STATE_SCHEMA = "events string"


def pair_stream(events: DataFrame, key: str, time: str, tie: str, side: str, left: str,
                timeout_ms: int, delay: str, groups: int = 1024) -> DataFrame:
    """Pair a stream of (key, time ms, tie id, side) events; ``delay`` is the
    watermark's allowed disorder.  Append-mode output (see module doc).  ``groups``
    must stay the same while a checkpoint is in use."""
    ev = events.select(F.col(key).cast("string").alias("key"), F.col(time).alias("time"),
                       F.col(tie).alias("id"), F.col(side).alias("side"),
                       F.timestamp_millis(F.col(time)).alias("_event_ts")).withWatermark("_event_ts", delay)

    def out_row(kind, ev_side, ev_id, ev_time, k):
        is_left = ev_side == left
        return (k, kind, ev_id if is_left else None, None if is_left else ev_id,
                ev_time if is_left else None, None if is_left else ev_time)

    def expired_kind(ev_side):
        return "left_only" if ev_side == left else "right_only"

    def take(k, waiting, held, watermark: int, out: list) -> tuple:
        """Take the events of one key that the watermark has passed; returns what still waits and is held."""
        held.sort()
        passed = sum(e[0] < watermark for e in held)
        for time, event, ev_side in held[:passed]:
            if waiting is not None and time - waiting[0] > timeout_ms:
                out.append(out_row(expired_kind(waiting[2]), waiting[2], waiting[1], waiting[0], k))
                waiting = None
            if waiting is not None and waiting[2] != ev_side:
                (lt, li), (rt, ri) = ((time, event), waiting[:2]) if ev_side == left else (waiting[:2], (time, event))
                out.append((k, "pair", li, ri, lt, rt))
                waiting = None
                continue
            if waiting is not None:
                out.append(out_row("replaced", waiting[2], waiting[1], waiting[0], k))
            waiting = [time, event, ev_side]
        if waiting is not None and waiting[0] + timeout_ms < watermark:
            out.append(out_row(expired_kind(waiting[2]), waiting[2], waiting[1], waiting[0], k))
            waiting = None
        return waiting, held[passed:]

    def step(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = {k: (waiting, held) for k, waiting, held in json.loads(state.get[0])} if state.exists else {}
        if not state.hasTimedOut:
            for rows in batches:
                for k, t, i, s in zip(rows["key"], rows["time"], rows["id"], rows["side"]):
                    events.setdefault(k, (None, []))[1].append([int(t), int(i), s])
        watermark, out, kept, due = state.getCurrentWatermarkMs(), [], [], []
        for k, (waiting, held) in events.items():
            waiting, held = take(k, waiting, held, watermark, out)
            if waiting is not None or held:
                kept.append([k, waiting, held])
                due.append(held[0][0] if held else waiting[0] + timeout_ms)
        if kept:
            state.update((json.dumps(kept),))
            # A timer cannot be set in the past.
            state.setTimeoutTimestamp(max(min(due), watermark + 1))
        elif state.exists:
            state.remove()
        if out:
            # Nullable integers: ids stay exact beside nulls.
            yield pd.DataFrame.from_records(out, columns=OUTPUT_SCHEMA_NAMES).astype(
                dict.fromkeys(OUTPUT_SCHEMA_NAMES[2:], "Int64"))

    ship_package_code()
    return ev.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups))).groupBy("group").applyInPandasWithState(
        step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


OUTPUT_SCHEMA_NAMES = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]
