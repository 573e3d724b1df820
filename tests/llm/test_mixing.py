import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import mixing


def _targets(sizes):
    """Water filling step by step."""
    names = sorted([s for s in sizes if s is not None]) + [s for s in sizes if s is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    made = [(i, " ".join(["w"] * rng.randrange(1, 40)), "en", rng.choice(["a", "a", "a", "B", "é", "z", "c"]))
            for i in range(3000)]
    return made + [(5000, None, "en", "a"), (5001, " \t", None, "solo"), (5002, "one two", None, None)]


def test_sources_come_near_their_targets(documents, rows):
    got = mixing.mixed_sizes(documents(rows)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, _, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = _targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 40 for s in sizes), (taken, want)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_sizes(documents(reversed(rows))).collect()))


def test_mix_repeats_whole_rows(documents, rows):
    table = documents(rows).withColumn("cuts", F.lit("own"))
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    times = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    want = {r["doc_id"]: r["taken"] // r["size"] for r in mixing.mixed_sizes(table).where("taken > 0").collect()}
    assert {k: v for k, v in times.items() if k not in (5000, 5001)} == want


def test_empty_table(documents):
    assert mixing.mixed_sizes(documents([])).count() == 0
    assert mixing.mix(documents([])).count() == 0
    assert mixing.mixed_sizes(documents([(1, None), (2, "")])).agg(F.sum("taken")).first()[0] == 0
