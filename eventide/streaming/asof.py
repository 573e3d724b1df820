"""Event-time as-of join of a fact stream to a version stream.

Each fact gets the version of its key with the greatest (valid_ms, tie)
among those with valid_ms <= the fact's time.  Versions may arrive after the
facts they apply to, up to the watermark delay, so a fact waits in per-key
state until the watermark passes its time; an event-time timer at the
earliest waiting fact releases it.  State keeps the waiting facts and only
the versions that can still apply: those after the watermark and the newest
one at or before it.  Facts arriving behind the watermark are dropped by
Spark, as in any watermarked stream.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package_code

OUTPUT_SCHEMA = "fact_id long, key string, time long, version_id long, value string"
OUTPUT_COLUMNS = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]
STATE_SCHEMA = "versions string, facts string"


def tagged_union(facts: DataFrame, versions: DataFrame, fact_key: str, fact_time: str, fact_id: str,
                 key: str, valid_ms: str, tie: str, value: str) -> DataFrame:
    """Both streams in one shape: key, time, side (0 version, 1 fact), id, value."""
    f = facts.select(F.col(fact_key).cast("string").alias("key"), F.col(fact_time).alias("time"),
                     F.lit(1).alias("side"), F.col(fact_id).alias("id"), F.lit(None).cast("string").alias("value"))
    v = versions.select(F.col(key).cast("string").alias("key"), F.col(valid_ms).alias("time"),
                        F.lit(0).alias("side"), F.col(tie).alias("id"), F.col(value).cast("string").alias("value"))
    return f.unionByName(v)


def asof_stream(tagged: DataFrame, delay: str) -> DataFrame:
    """Append-mode as-of join over ``tagged_union`` rows (see module doc).
    Facts without a version are emitted with null version_id and value."""
    ev = tagged.withColumn("_event_ts", F.timestamp_millis("time")).withWatermark("_event_ts", delay)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        k = key[0]
        versions, facts = ([], [])
        if state.exists:
            versions, facts = json.loads(state.get[0]), json.loads(state.get[1])
        if not state.hasTimedOut:
            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    if r.side == 0:
                        versions.append([int(r.time), int(r.id), None if pd.isna(r.value) else r.value])
                    else:
                        facts.append([int(r.time), int(r.id)])
        watermark = state.getCurrentWatermarkMs()
        versions.sort()
        out, waiting = [], []
        for t, fid in facts:
            if t <= watermark:
                current = None
                for v in versions:
                    if v[0] <= t:
                        current = v
                    else:
                        break
                out.append((fid, k, t, current[1] if current else None, current[2] if current else None))
            else:
                waiting.append([t, fid])
        settled = [v for v in versions if v[0] <= watermark]
        versions = settled[-1:] + [v for v in versions if v[0] > watermark]
        if waiting or versions:
            state.update((json.dumps(versions), json.dumps(waiting)))
            if waiting:
                state.setTimeoutTimestamp(max(min(t for t, _ in waiting), watermark + 1))
        else:
            state.remove()
        yield pd.DataFrame.from_records(out, columns=OUTPUT_COLUMNS)

    ship_package_code()
    return ev.groupBy("key").applyInPandasWithState(
        step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
