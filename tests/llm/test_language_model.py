import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from eventide.llm import language_model as lm


def _model(rng, rows=5, states=lm.STATES):
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    return lm.HiddenMarkov(norm(rng.random(states)), norm(rng.random((states, states))), norm(rng.random((states, rows))).T)


def _paths(model, text):
    """Probability of every sequence of states together with the text."""
    for path in itertools.product(range(model.start.size), repeat=len(text)):
        p = model.start[path[0]]
        for t, (k, row) in enumerate(zip(path, text)):
            p *= model.emit[row, k] * (model.move[path[t - 1], k] if t else 1)
        yield path, p


def test_likelihood_and_expected_counts_match_all_paths():
    rng = np.random.default_rng(1)
    model = _model(rng)
    texts = [np.array(t) for t in ([1, 0, 4], [2], [3, 3], [0, 1, 2])]
    want = lm.Expected.none(5, lm.STATES)
    for text, got in zip(texts, lm.log10_likelihoods(model, texts)):
        paths = list(_paths(model, text))
        total = sum(p for _, p in paths)
        assert got == pytest.approx(math.log10(total))
        for path, p in paths:
            want.start[path[0]] += p / total
            for t, (k, row) in enumerate(zip(path, text)):
                want.emit[row, k] += p / total
                if t:
                    want.move[path[t - 1], k] += p / total
    counts = lm.Expected.none(5, lm.STATES)
    counts.add(model, texts)
    for name in ("start", "move", "emit"):
        assert np.allclose(getattr(counts, name), getattr(want, name)), name


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(8)
    tongues = [[f"{c}{i}" for i in range(60)] for c in "aéx"]
    rows = [(i, " ".join(rng.choices(rng.choice(tongues), k=rng.randrange(0, 60)))) for i in range(400)]
    return rows + [(900, None), (901, " "), (902, "A1 a1"), (902, "A1 a1"), (None, "new words only")]


@pytest.mark.parametrize("frequent", [20, 50_000])
def test_scores(documents, corpus, frequent):
    table = documents(corpus)
    model = lm.fit(table.where("doc_id < 300"), frequent_words=frequent)
    count = Counter(w for i, t in corpus if i is not None and i < 300 for w in lm.tokens((t or "").encode()))
    total, distinct = sum(count.values()), len(count)
    assert (model.train_tokens, model.distinct) == (total, distinct)
    got = lm.score_documents(table, model).collect()
    want = Counter()
    for i, text in corpus:
        words = lm.tokens((text or "").encode())
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in words)
        want[i, len(words), sum(count[w] > 0 for w in words), round(base, 6)] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == want
    held_out = [r for r in got if r["doc_id"] is not None and 300 <= r["doc_id"] < 900]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_texts_of_one_token_have_probability_one_in_all(documents, corpus):
    """All words of the training text, and one unseen word per class, add up to one
    when each is scored as the first token."""
    model = lm.fit(documents(corpus), frequent_words=20, passes=1)
    count = {bytes(r["word"]): r["n"] for r in model.counts.collect()}
    first = model.markov.emit @ model.markov.start
    own = {w: i for i, w in enumerate(model.frequent)}
    total = sum(first[own[w]] if w in own else
                first[len(own) + lm.class_of(w)] * (n + 1) / model.class_mass[lm.class_of(w)] for w, n in count.items())
    total += (first[len(own):] / model.class_mass).sum()
    assert total == pytest.approx(1)


def test_nothing_to_learn_from(documents):
    model = lm.fit(documents([]))
    rows = lm.score_documents(documents([(1, "a b"), (2, None)]), model).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"]) for r in rows) == [(1, 3, 0), (2, 1, 0)]
