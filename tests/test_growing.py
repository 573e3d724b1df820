"""The growing-log source: slices, growth in every form, stops and restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from eventide.sources.growing import slices
from tests.tables import at


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=6), st.data())
def test_slices_hold_each_row_once(groups, data):
    total = sum(groups)
    first = data.draw(st.integers(0, total))
    end = data.draw(st.integers(first, total))
    size = data.draw(st.integers(1, 12))
    starts = [sum(groups[:i]) for i in range(len(groups))]
    rows = []
    for s in slices("f", groups, first, end, size):
        assert s.groups == list(range(s.groups[0], s.groups[-1] + 1)) and 0 < s.take <= size
        rows += range(starts[s.groups[0]] + s.skip, starts[s.groups[0]] + s.skip + s.take)
    assert rows == list(range(first, end))


def lines(first, end):
    """Made-up log lines, some empty, blank or broken."""
    text = ["", " ", "a,b\nc", "x" * 300, "same"]
    return pa.table({"line_id": range(first, end), "edge_host": ["edge"] * (end - first),
                     "ingest_ts": pa.array([at(i) for i in range(first, end)], pa.timestamp("us", "UTC")),
                     "line": [text[i % 5] for i in range(first, end)]})


def taken(df):
    rows = df.collect()
    assert [tuple(r)[3] for r in sorted(rows)] == lines(0, len(rows))["line"].to_pylist()
    return sorted(r["line_id"] for r in rows)
