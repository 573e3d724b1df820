import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination as dec


def _words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _brute(text, items, size):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        w = _words(item_text)
        for window in [w[i:i + size] for i in range(max(1, len(w) - size + 1))] if w else []:
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted({str(i) for i in found if i is not None})


@pytest.fixture(scope="module")
def case():
    rng = random.Random(3)
    some = ["the", "of", "Käse", "a1", "b", "c", "d", "e"]
    items = [(i, " ".join(rng.choices(some, k=rng.choice([2, 3, 5, 9, 14])))) for i in range(14)]
    items += [(3, "b b b b"), (None, "of of of c"), (50, ""), (51, None), (52, "..."), (100, "tail end")]
    texts = [", ".join(rng.choices(some + ["x", "y"], k=rng.choice([0, 1, 4, 40, 90]))) for _ in range(60)]
    texts += [None, "", "The-OF_the", "Tail END", texts[5], items[2][1] * 3]
    return items, texts


@pytest.mark.parametrize("options", [{}, {"block_bytes": 60, "shard_bytes": 100}])
def test_overlaps_match_brute_force(spark, documents, case, options):
    items, texts = case
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = dec.find_overlaps(documents(enumerate(texts)), benchmark, window_words=4, **options)
    rows = found.select("doc_id", "found.n_words", dec.hit_words(F.col("found")), "found.items").collect()
    assert len(rows) == len(texts)
    for doc_id, n_words, n_hit, ids in rows:
        assert (n_words, n_hit, list(ids)) == _brute(texts[doc_id], items, 4), texts[doc_id]


def test_contaminated_documents_go_and_columns_stay(spark, documents):
    item = " ".join(f"w{i}" for i in range(20))
    long_text = " ".join(f"v{i}" for i in range(500))
    table = documents([(1, item), (2, long_text), (3, f"{long_text} {item}"), (4, None),
                       (5, " ".join(f"w{i}" for i in range(12)))]).withColumn("found", F.lit(1))
    benchmark = spark.createDataFrame([(9, item)], "item_id bigint, text string")
    kept = dec.remove_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5]


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert dec.remove_contaminated(documents([(1, "some text")]), nothing).count() == 1
    assert dec.find_overlaps(documents([]), nothing).count() == 0
