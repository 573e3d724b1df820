import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import toxicity


@pytest.fixture(scope="module")
def made_up():
    """Invented words; texts with a word that starts with "grumb" count as toxic."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 8)))
    common = [word() for _ in range(300)]
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(common, k=rng.randrange(5, 120))
        toxic = i % 4 == 0
        if toxic:
            for _ in range(2):
                words.insert(rng.randrange(len(words)), "Grumb" + rng.choice(["", "el", "ig!", word()]))
        rows.append((i, " ".join(words), rng.choice(["en", "de"])))
        labels.append((i, 1, int(toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark, documents, made_up):
    rows, labels = made_up
    table = spark.createDataFrame([*labels[:600], (None, 1, 1), (5, None, None), (8, 1, 0)],
                                  "doc_id bigint, quality int, toxic int")
    return toxicity.fit(documents(rows), table)


def test_held_out_accuracy(documents, made_up, model):
    rows, labels = made_up
    toxic = {i: t for i, _, t in labels}
    got = toxicity.score_documents(documents(rows[600:]), model).collect()
    right = sum((r["score"] >= 0.5) == toxic[r["doc_id"]] for r in got)
    assert len(got) == 300 and right >= 0.95 * len(got)
    assert sum(r["rejected"] == toxic[r["doc_id"]] for r in got) >= 0.95 * len(got)


def test_one_toxic_word_in_a_very_long_text_counts(documents, made_up, model):
    clean = " ".join(t for i, t, _ in made_up[0] if i % 4)
    long_text = f"{clean} {clean} grumbel grumb {clean}"
    scores = {r["doc_id"]: r["score"] for r in
              toxicity.score_documents(documents([(1, clean), (2, long_text), (3, None), (4, "")]), model).collect()}
    assert scores[1] < 0.5 < scores[2]
    assert scores[3] == scores[4] < 0.5


def test_toxic_documents_go_and_columns_stay(documents, made_up, model):
    table = documents([*made_up[0], *made_up[0][:1], (None, "no id", None)]).withColumn("score", F.lit("own"))
    kept = toxicity.remove_toxic(table, model)
    assert kept.columns == table.columns
    left = [r["doc_id"] for r in kept.collect()]
    assert None in left and 640 <= len(left) <= 700
    assert toxicity.remove_toxic(documents([]), model).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1, 0)], 0.1), ([(1, 1, 1)], 0.9)])
def test_too_few_labels(spark, documents, labels, score):
    table = documents([(i, "a b") for i in range(8)])
    few = toxicity.fit(table, spark.createDataFrame([(i, 1, t) for _, _, t in labels for i in range(8)],
                                                    "doc_id bigint, quality int, toxic int"))
    got = toxicity.score_documents(table, few).first()["score"]
    assert got == 0.5 if score == 0.5 else abs(got - score) < 0.1


def test_threshold_separates_the_classes():
    import numpy as np
    assert toxicity.best_threshold(np.array([0.1, 0.2, 0.3, 0.9]), np.array([0, 0, 1, 1])) == pytest.approx(0.25)


def test_rare_languages_get_thresholds_from_all_labels(spark, documents, made_up):
    rows, labels = made_up
    rare = [(i, text, "fi" if i % 20 < 2 else "en") for i, text, _ in rows]
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    model = toxicity.fit(documents(rare), table, sample_documents=120)
    assert set(model.thresholds) == {"en", "fi"}
    # Long texts cannot train here, but they calibrate.
    assert set(toxicity.fit(documents(rare), table, sample_text_bytes=1).thresholds) == {"en", "fi"}


def test_counted_scores_weigh_as_documents():
    import numpy as np
    scores, labels = np.array([0.1, 0.3, 0.3, 0.7]), np.array([0, 0, 1, 1])
    assert toxicity.best_threshold(scores, labels, np.array([1, 1, 5, 1])) == pytest.approx(0.2)
    assert toxicity.best_threshold(scores, labels, np.array([1, 5, 1, 1])) == pytest.approx(0.5)
