"""Weighted samples from which sums over any part of the data can be estimated.

Priority sampling: a row of weight ``w`` and a random ``u`` from 0 to 1 has priority
``w / u``; the ``n`` rows of highest priority are kept, and the next priority is the
threshold ``t``.  A kept row stands for ``max(w, t)``, which makes the estimated sum of
every subset unbiased.  The random numbers are hashes of row ids, so the same rows
give the same sample however they are stored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.aggregates import MergeableAggregate, aggregate_by


def hashed_unit(row_id: str | Column) -> Column:
    """A number above 0 and up to 1 for each id, evenly spread."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(41), row_id), 11) + 1) / F.lit(2.0 ** 53)


def priority_sample(n: int) -> MergeableAggregate:
    """Aggregate over (id, weight, priority).  A state holds the count and sum of all
    rows and the ``n`` + 1 highest priorities; equal ones go by id."""

    def highest(ids, weights, priorities):
        kept = np.lexsort((ids, -priorities))[:n + 1]
        return ids[kept], weights[kept], priorities[kept]

    def merge(a, b):
        return a[0] + b[0], a[1] + b[1], highest(*map(np.concatenate, zip(a[2], b[2])))

    def result(state):
        rows, total, (ids, weights, priorities) = state
        threshold = float(priorities[n]) if len(ids) > n else 0.0
        sample = sorted(zip(ids[:n].tolist(), weights[:n].tolist()))
        return rows, total, [(i, w, max(float(w), threshold)) for i, w in sample]

    return MergeableAggregate(
        create=lambda: (0, 0, (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))),
        add=lambda state, ids, weights, priorities: merge(
            state, (len(ids), int(weights.sum()), highest(ids, weights, priorities))),
        merge=merge, result=result,
        schema="rows bigint, total bigint, sample array<struct<id: bigint, weight: bigint, estimate: double>>")


def sample_by(df: DataFrame, keys: list[str], row_id: str, weight: str, n: int) -> DataFrame:
    """Per ``keys``: ``rows``, ``total`` weight and a ``sample`` of at most ``n`` rows by
    id.  ``weight`` is an integer above zero."""
    rows = df.select(*keys, F.col(row_id).cast("bigint").alias("_id"), F.col(weight).cast("bigint").alias("_weight"),
                     (F.col(weight) / hashed_unit(row_id)).alias("_priority"))
    return aggregate_by(rows, keys, ["_id", "_weight", "_priority"], priority_sample(n))
