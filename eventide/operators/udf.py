"""User functions over whole groups (the Python path).

Used only where a caller-supplied function must see every row of a group
at once.  Rows are hash-partitioned on (keys, window) -- so one busy key's
windows spread over many tasks -- and sorted within each partition.  Arrow
batches then stream through one Python call per task; a group cut by a
batch boundary is carried into the next batch, so the function always sees
whole groups and per-group serialisation costs nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import ship_package_code


def _group_starts(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """Row positions where a new group begins in a frame sorted by ``cols``."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for c in cols:
        v = pdf[c]
        nulls = v.isna().to_numpy()
        vals = v.to_numpy()
        diff = np.empty(n, dtype=bool)
        diff[0] = True
        diff[1:] = (vals[1:] != vals[:-1]) | (nulls[1:] != nulls[:-1])
        diff[1:] &= ~(nulls[1:] & nulls[:-1])
        change |= diff
    return np.flatnonzero(change)


def apply_sorted_groups(df: DataFrame, group_cols: Sequence[str],
                        fn: Callable[[dict], Iterable[tuple]],
                        schema: T.StructType | str) -> DataFrame:
    """Call ``fn`` once per distinct ``group_cols`` value with all its rows.

    ``fn`` receives the group as a mapping of column name to a NumPy array
    and returns output rows as tuples in ``schema`` order; the rows of a
    batch become one pandas frame, so a group costs one Python call and no
    serialisation of its own."""
    cols = list(group_cols)
    parted = df.repartition(*cols).sortWithinPartitions(*cols)
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.names

    def frame(rows: list) -> pd.DataFrame:
        return pd.DataFrame.from_records(rows, columns=names)

    def groups(pdf: pd.DataFrame, starts: np.ndarray, stop: int):
        arrays = {c: pdf[c].to_numpy() for c in pdf.columns}
        bounds = list(starts) + [stop]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield {c: v[a:b] for c, v in arrays.items()}

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            starts = _group_starts(pdf, cols)
            last = int(starts[-1])
            carry = pdf.iloc[last:].reset_index(drop=True)
            rows = [r for g in groups(pdf, starts[:-1], last) for r in fn(g)]
            if rows:
                yield frame(rows)
        if carry is not None and len(carry):
            yield frame([r for g in groups(carry, np.array([0]), len(carry)) for r in fn(g)])

    ship_package_code()
    return parted.mapInPandas(run, out_schema)


def apply_per_window(df: DataFrame, keys: Sequence[str], time: Column, size: str,
                     fn: Callable[[dict], Iterable[tuple]],
                     schema: T.StructType | str) -> DataFrame:
    """Call ``fn`` once per (keys, tumbling window) with all of its rows.

    ``fn`` receives the window's columns (with ``window_start`` and
    ``window_end`` added) as NumPy arrays and returns row tuples of
    ``schema``."""
    win = F.window(time, size)
    framed = df.withColumn("_w", win).withColumn("window_start", F.col("_w.start")) \
        .withColumn("window_end", F.col("_w.end")).drop("_w")
    return apply_sorted_groups(framed, [*keys, "window_start"], fn, schema)
