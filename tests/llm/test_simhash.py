import itertools
import random

from pyspark.sql import functions as F

from eventide.llm import simhash


def _brute_components(prints: dict[int, int], most_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(prints, 2):
        if ((prints[i] ^ prints[j]) & (2 ** 64 - 1)).bit_count() <= most_bits:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in prints}


def test_fingerprint_counts_bits_of_shingle_hashes(spark):
    text = "A b\tc  A B C d \n e"
    words = ["a", "b", "c", "a", "b", "c", "d", "e"]
    shingles = [" ".join(words[i:i + 3]) for i in range(6)]
    hashes = [r[0] & (2 ** 64 - 1) for r in
              spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint(text.encode(), 3) & (2 ** 64 - 1) == want


def test_fingerprint_of_short_texts(spark):
    assert simhash.fingerprint(b"", 3) == simhash.fingerprint(b" \n", 3) == 0
    whole = spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0]
    assert simhash.fingerprint(b" One  two", 3) == whole


def test_links_match_brute_force_also_when_sets_are_split(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {i: rng.choice(centres) for i in range(260)}
    for i in prints:
        for _ in range(rng.randrange(0, 5)):
            prints[i] ^= 1 << rng.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v for v in prints.values()}
    want = _brute_components({i: v for i, v in enumerate(sorted(signed))}, 3)
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    for limits in ({}, {"split_above": 1, "sample_one_in": 1}):
        roots = {r["fingerprint"]: r["root"] for r in simhash._rooted(table, 3, **limits).collect()}
        order = sorted(signed)
        assert roots == {order[i]: order[j] for i, j in want.items()}


def test_components_of_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(4, text), (2, text.upper()), (9, None), (8, ""), (7, "short text"), (7, "short text"), (None, text),
            (1, "another text altogether here")]
    got = {(r["doc_id"], r["component_id"]) for r in
           simhash.near_duplicate_groups(documents(rows), 3).collect()}
    assert got == {(4, 2), (2, 2), (None, 2), (9, 8), (8, 8), (7, 7), (1, 1)}


def test_one_row_of_each_group_stays_with_its_columns(documents):
    text = " ".join(f"word{i}" for i in range(300))
    table = documents([(4, text), (2, text.upper()), (9, None), (8, ""), (7, "short text"), (7, "short text"),
                       (None, text), (None, "no id")]).withColumn("row", F.lit("own")).withColumn("fingerprint", F.lit(1))
    kept = simhash.keep_one_per_group(table, 3)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] or 0, r["row"]) for r in kept.collect()) == [(0, "own"), (2, "own"), (7, "own"), (8, "own")]


def test_empty_table(documents):
    assert simhash.near_duplicate_groups(documents([]), 3).count() == 0
    assert simhash.keep_one_per_group(documents([]), 3).count() == 0
