"""User-defined aggregates with partial states that merge in any order.

An aggregate is four functions: ``create`` an empty state, ``add`` rows to it,
``merge`` two states, and ``result``.  Every task folds its own rows into one state
per group, so only states are shuffled, and a group that holds most of the table
stays as parallel as the scan.  States then meet in a tree, a bounded number at a
time, so no task holds the states of all tasks.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_package_code


@dataclass(frozen=True)
class MergeableAggregate:
    """``add`` takes the state and one array per input column, in row order of the
    task; ``result`` returns the fields of ``schema``.  States must survive pickling.  ``merge``
    has to be associative and commutative, and ``create()`` its neutral element."""

    create: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]
    schema: str


# States merged at once, and groups a task holds before it passes their states on.
FAN_IN = 32
GROUPS_HELD = 100_000


def aggregate_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str], how: MergeableAggregate,
                 fan_in: int = FAN_IN, groups_held: int = GROUPS_HELD) -> DataFrame:
    """One row per distinct ``keys`` with the aggregate of ``columns``.  Null keys form
    groups like others; nulls in ``columns`` reach ``add`` as NaN or None."""
    keys, columns = list(keys), list(columns)
    ship_package_code()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, states = TaskContext.get().partitionId(), {}

        def passed_on(types: list[pa.DataType]) -> pa.RecordBatch:
            of_key = list(zip(*states)) or [()] * len(keys)
            arrays = [pa.array(v, t) for v, t in zip(of_key, types)]
            arrays += [pa.array([task] * len(states), pa.int32()), pa.array(map(pickle.dumps, states.values()), pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names=[*keys, "_task", "_state"])

        types = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own_keys = batch.select(keys)
            types = own_keys.schema.types
            group = own_keys.to_pandas().groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            values = [batch.column(c).to_pandas().to_numpy()[order] for c in columns]
            named = own_keys.take(pa.array(order[starts])).to_pylist()
            for first, end, key in zip(starts, [*starts[1:], len(order)], named):
                key = tuple(key.values())
                state = states[key] if key in states else how.create()
                states[key] = how.add(state, *(v[first:end] for v in values))
            if len(states) >= groups_held:
                yield passed_on(types)
                states = {}
        if states:
            yield passed_on(types)

    merged = lambda states: functools.reduce(how.merge, map(pickle.loads, states), how.create())

    @F.pandas_udf("binary")
    def merge(states: pd.Series) -> pd.Series:
        return pd.Series([pickle.dumps(merged(s)) for s in states], dtype="object")

    result = T.StructType.fromDDL(how.schema)

    @F.pandas_udf(result)
    def finish(states: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([how.result(merged(s)) for s in states], columns=result.names)

    own = T.StructType([df.schema[k] for k in keys] + [T.StructField("_task", T.IntegerType()), T.StructField("_state", T.BinaryType())])
    states, tasks = df.select(*dict.fromkeys([*keys, *columns])).mapInArrow(partial, own), df.rdd.getNumPartitions()
    while tasks > fan_in:
        states = (states.groupBy(*keys, F.floor(F.col("_task") / fan_in).cast("int").alias("_task"))
                  .agg(F.collect_list("_state").alias("_states")).select(*keys, "_task", merge("_states").alias("_state")))
        tasks = -(-tasks // fan_in)
    last = states.groupBy(*keys).agg(F.collect_list("_state").alias("_states"))
    return last.select(*keys, finish("_states").alias("_r")).select(*keys, "_r.*")
