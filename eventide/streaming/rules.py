"""Dynamic rule matching on the user-action stream.

Per user, each message after the first forms a pair (previous action,
action).  The previous action lives in per-user state, so pairs span
micro-batches.  Each micro-batch of pairs is matched against the rule table
as it is then (re-read every batch), with the same rule as the batch job:
the active rule is the greatest rule_id published at or before the
message's broker time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans.actions import match_active_rules
from eventide.session import ship_package_code
from eventide.streaming.sinks import write_batch

PAIR_SCHEMA = ("user_id long, topic_partition int, msg_offset long, broker_ts timestamp, "
               "action string, prev_action string")
PAIR_COLUMNS = [c.split()[0] for c in PAIR_SCHEMA.split(", ")]
STATE_SCHEMA = "action string"


def action_pairs(actions: DataFrame) -> DataFrame:
    """(previous action, action) per user from a stream of decoded actions
    with topic_partition, msg_offset, broker_ts, user_id and action.  Within a
    micro-batch a user's messages are taken in arrival order."""

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(
            ["broker_ts", "topic_partition", "msg_offset"])
        prev = state.get[0] if state.exists else None
        out = []
        for r in rows.itertuples(index=False):
            if prev is not None:
                out.append((int(key[0]), int(r.topic_partition), int(r.msg_offset), r.broker_ts, r.action, prev))
            prev = r.action
        state.update((prev,))
        yield pd.DataFrame.from_records(out, columns=PAIR_COLUMNS)

    ship_package_code()
    cols = actions.select("user_id", "topic_partition", "msg_offset", "broker_ts", "action")
    return cols.groupBy("user_id").applyInPandasWithState(
        step, PAIR_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_rule_matches(pairs: DataFrame, load_rules: Callable[[], DataFrame], table_dir: str,
                       checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Append each micro-batch's rule matches (topic_partition, msg_offset,
    user_id, rule_id) to ``table_dir``; rules are re-read every batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The matcher reads the batch twice; keep it so the stateful step
        # producing it runs once per micro-batch.
        batch = batch.persist()
        write_batch(match_active_rules(batch, load_rules()), table_dir, batch_id)
        batch.unpersist()

    w = pairs.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.foreachBatch(each_batch).start()
