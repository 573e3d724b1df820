import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import quality_classifier as quality

LABELS = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def made_up():
    """Invented words; every fourth text is poor: shouted, padded with symbols, or repetitive."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9)))
    spoil = [lambda w: [x.upper() + "!!" for x in w], lambda w: [x + rng.choice("#$%") * 3 for x in w],
             lambda w: [x for x in w for _ in range(4)]]
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randrange(8, 90))]
        rows.append((i, " ".join(spoil[i // 4 % 3](words) if i % 4 == 0 else words), "en"))
        labels.append((i, int(i % 4 != 0), 0))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark, documents, made_up):
    rows, labels = made_up
    table = spark.createDataFrame([*labels[:400], (None, 0, 1), (5, None, None), (9, 1, 0)], LABELS)
    return quality.fit(documents(rows), table)


def test_held_out_accuracy_on_words_never_seen(documents, made_up, model):
    rows, labels = made_up
    good = {i: g for i, g, _ in labels}
    got = quality.score_documents(documents(rows[400:]), model).collect()
    assert len(got) == 200
    assert sum((r["score"] >= 0.5) == good[r["doc_id"]] for r in got) >= 190


def test_odd_rows(documents, made_up, model):
    long_text = " ".join(t for i, t, _ in made_up[0] if i % 4) * 20
    table = documents([(1, None), (2, ""), (2, ""), (None, "a b c"), (3, long_text), (4, " \n\t")])
    got = quality.score_documents(table.withColumn("score", F.lit("own")), model).collect()
    scores = [r["score"] for r in got if r["doc_id"] in (1, 2, 4)]
    assert len(got) == 6 and len(set(scores)) == 1 and all(0 <= r["score"] <= 1 for r in got)
    assert next(r["score"] for r in got if r["doc_id"] == 3) > 0.5
    assert quality.score_documents(documents([]), model).count() == 0


@pytest.mark.parametrize("label, low, high", [(None, 0.5, 0.5), (0, 0.0, 0.2), (1, 0.8, 1.0)])
def test_labels_of_one_class(spark, documents, label, low, high):
    labels = spark.createDataFrame([(i, label, 0) for i in range(8)], LABELS)
    few = quality.fit(documents([(i, "a b") for i in range(8)]), labels)
    assert low <= quality.score_documents(documents([(1, "a")]), few).first()["score"] <= high


def test_ngrams_equal_those_counted_one_by_one():
    def plainly(text):
        words = text.split()
        codes = [(quality.zlib.crc32(w.lower()), quality.zlib.crc32(quality.shape(w), 1)) for w in words]
        shapes = [ord("=") if i and codes[i - 1][0] == c[0] else c[1] for i, c in enumerate(codes)]
        found = set()
        for first, seq, longest in ((0, [c[0] for c in codes], quality.WORD_GRAMS),
                                    (quality.HALF, shapes, quality.SHAPE_GRAMS)):
            for n in range(1, longest + 1):
                for i in range(len(seq) - n + 1):
                    h = 0
                    for k in range(n):
                        h = (h + seq[i + k] + k + 1) * 0x9E3779B97F4A7C15 % 2 ** 64
                        h ^= h >> 29
                    found.add(first + h % quality.HALF)
        return sorted(found)

    for text in (b"", b"One", b"one One two, TWO! 3 3 3 four", b"a b c d e f g a b c " * 7):
        for block in (2, 5, 50_000):
            assert quality.grams(text, quality.WordCodes(), block).tolist() == plainly(text)


def test_descent_reaches_the_least_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 4))
    labels = np.where(points @ [1.0, -2.0, 0.5, 0.0] + 0.4 * rng.normal(size=60) > 0, 1, -1)
    rows = [(np.arange(4), p) for p in points]
    weights, offset, dual = quality.descend(rows, labels, 4, passes=2000)
    primal = (weights @ weights + offset ** 2) / 2 + np.maximum(0, 1 - labels * (points @ weights + offset)).sum()
    # At the optimum the dual objective meets the primal one.
    assert primal == pytest.approx(dual.sum() - (weights @ weights + offset ** 2) / 2, rel=1e-2)
