import random
import zlib

from pyspark.sql import functions as F

from eventide.llm import sharding


def _rows():
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcé ", k=rng.randrange(0, 300)))) for i in range(3000)]
    return rows + [(10_000 + i, "copy " * 40) for i in range(1500)] + [(-1, None), (-1, None), (None, "no id")]


def test_shards_are_balanced_and_positions_have_no_gaps(documents):
    rows = _rows()
    got = sharding.assign_positions(documents(rows), 6).collect()
    assert len(got) == len(rows)
    text = {}
    for doc_id, t in rows:
        text[doc_id] = (t or "").encode()
    shards = {}
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 8, zlib.crc32(text[r["doc_id"]]))
        shards.setdefault(r["shard"], []).append(r)
    assert sorted(shards) == list(range(6))
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 6
    for own in shards.values():
        assert sorted(r["position"] for r in own) == list(range(len(own)))


def test_rebalancing_moves_little_and_keeps_versions(spark, tmp_path):
    rng = random.Random(1)
    loads = {s: rng.randrange(1, 100) for s in range(sharding.SLOTS)}
    start = sharding.rebalanced(sharding.first_map(10), loads, 10)
    grown = sharding.rebalanced(start, loads, 11)
    moved = [s for s in loads if start.shard_of[s] != grown.shard_of[s]]
    assert all(grown.shard_of[s] == 10 for s in moved) or len(moved) < 0.12 * len(loads)
    per_shard = [sum(n for s, n in loads.items() if grown.shard_of[s] == k) for k in range(11)]
    assert max(per_shard) - min(per_shard) <= 100
    shrunk = sharding.rebalanced(grown, loads, range(1, 11))
    assert set(shrunk.shard_of.values()) == set(range(1, 11))
    folder = str(tmp_path / "maps")
    for version in (start, grown):
        version.save(spark, folder)
    assert sharding.load_map(spark, folder) == grown
    assert sharding.load_map(spark, folder, start.version) == start


def test_equal_texts_share_a_shard_and_columns_stay(documents):
    table = documents([(i, f"text {i % 50} " * 3) for i in range(400)]).withColumn("slot", F.lit("own"))
    placed = sharding.with_shard(table, 4)
    assert placed.columns == [*table.columns, "shard"] and placed.count() == 400
    assert placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_empty_table(documents):
    assert sharding.assign_positions(documents([])).count() == 0
    assert sharding.with_shard(documents([])).count() == 0


def test_one_text_reaches_any_number_of_shards(documents):
    table = documents([(i, "the same text") for i in range(6000)])
    sizes = [r["count"] for r in sharding.with_shard(table, 150).groupBy("shard").count().collect()]
    assert len(sizes) == 150 and max(sizes) < 2 * 6000 / 150


def test_a_stored_map_is_edited_when_data_grows(documents, tmp_path):
    folder, rows = str(tmp_path / "maps"), _rows()
    before = {r["doc_id"]: r for r in sharding.assign_positions(documents(rows[:3000]), 6, folder).collect()}
    # More documents, among them a text that outweighs a shard.
    after = sharding.assign_positions(documents(rows), 6, folder).collect()
    assert {r["map_version"] for r in before.values()} == {2} and {r["map_version"] for r in after} == {3}
    moved = sum(before[r["doc_id"]]["shard"] != r["shard"] for r in after if r["doc_id"] in before)
    assert moved < 0.2 * len(before)
    sizes = {}
    for r in after:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert max(sizes.values()) - min(sizes.values()) < 0.03 * sum(sizes.values()) / 6
