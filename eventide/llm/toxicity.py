"""Toxicity: a convolutional text classifier over hashed word embeddings.

A word's vector is the sum of the embeddings of its hashed spelling and of a
few of its hashed beginnings, so unseen forms of a known stem still carry
meaning.  Filters of several widths slide over the word vectors, the largest
response of each filter over the whole text is kept, and a logistic layer turns
those into a score from 0 to 1.  The network is trained with numpy on a
bounded sample of labelled documents; scoring runs where the documents are.

A filter is linear in the word vectors, so each hashed feature's response at
each filter position is a constant of the trained model: scoring looks up and
adds rows of one table instead of multiplying matrices.

The score sees nothing but the text.  A decision threshold per language is
calibrated on all labelled documents that the network was not trained on;
languages with too few of them share one threshold.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import free_name, hashed_sample, utf8
from eventide.session import ship_package_code

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
BUCKETS = 1 << 16
# Lengths in bytes of the beginnings that are hashed beside the whole word.
BEGINNINGS = (5, 7)
# Labelled documents the network is fitted on, and the longest text among them.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_TEXT_BYTES = 50_000
# One in so many sampled documents is held back from training, so that small tables
# can calibrate too; a threshold needs CALIBRATION_LEAST documents.
CALIBRATION_SHARE = 6
CALIBRATION_LEAST = 20
# Thresholds are chosen on scores counted in this many equal steps.
SCORE_STEPS = 1000

_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_FEATURES = 1 + len(BEGINNINGS)
_OFFSETS = [(w, o) for w in range(len(WIDTHS)) for o in range(WIDTHS[w])]


def word_features(word: bytes) -> tuple[int, ...]:
    """Buckets of the word and of its beginnings; bucket 0 is for padding."""
    return (1 + zlib.crc32(word) % (BUCKETS - 1),
            *[1 + zlib.crc32(word[:n], n) % (BUCKETS - 1) for n in BEGINNINGS])


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(None, _PUNCTUATION).split()


class Responses(dict):
    """Word -> row of ``rows``, which holds the filters' responses to the word.
    Each distinct word is worked out once; row 0 is padding."""

    LIMIT = 200_000

    def __init__(self, table: np.ndarray):
        super().__init__()
        self.table = table
        self.new: list[bytes] = []
        self.rows = np.zeros((1024, table.shape[1]), np.float32)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        found = self[word] = len(self) + 1
        return found

    def of(self, words: list[bytes], pad: int) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        known = len(self)
        ids = np.zeros(len(words) + 2 * pad, np.int64)
        ids[pad:pad + len(words)] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            features = np.array([word_features(w) for w in self.new])
            self.new = []
            if len(self) >= len(self.rows):
                self.rows = np.resize(self.rows, (2 * len(self) + 1, self.rows.shape[1]))
                self.rows[0] = 0
            self.rows[known + 1:len(self) + 1] = self.table[features].sum(axis=1)
        return ids


@dataclass
class ToxicityModel:
    """Trained weights, and the decision threshold of each language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]      # per width: (width, DIMENSIONS, FILTERS)
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.5

    def scorer(self) -> tuple:
        """What scoring needs: each feature's response at each position of each
        filter, and the weights after the pooling."""
        table = np.concatenate([self.embeddings @ self.filters[w][o] for w, o in _OFFSETS], axis=1)
        return table.astype(np.float32), self.filter_bias, self.output, self.output_bias


def score_text(scorer: tuple, text: bytes, known: Responses, block: int = 20_000) -> float:
    """Score of one whole text, read in blocks so that memory stays bounded."""
    _, filter_bias, output, output_bias = scorer
    overlap = max(WIDTHS) - 1
    ids = known.of(words_of(text), overlap)
    best = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32)
    for start in range(0, len(ids) - overlap, block):
        response = known.rows[ids[start:start + block + overlap]]
        first = 0
        for w, width in enumerate(WIDTHS):
            n = len(response) - width + 1
            total = response[:n, first:first + FILTERS]
            for o in range(1, width):
                total = total + response[o:o + n, first + o * FILTERS:first + (o + 1) * FILTERS]
            first += width * FILTERS
            here = slice(w * FILTERS, (w + 1) * FILTERS)
            best[here] = np.maximum(best[here], total.max(axis=0))
    pooled = np.maximum(best + filter_bias, 0)
    return float(1 / (1 + np.exp(-np.clip(pooled @ output + output_bias, -30, 30))))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32,
          rate: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fit the network by AdaGrad on the log loss.  Only the window that gave a
    filter's largest response receives its gradient, so a step touches few
    embeddings.  The rarer class weighs more, up to the point of balance."""
    rng = np.random.default_rng(seed)
    pad, cached = max(WIDTHS) - 1, functools.lru_cache(200_000)(word_features)
    nothing = [(0,) * _FEATURES] * pad
    rows = [np.array([*nothing, *map(cached, words_of(t)), *nothing], np.int32) for t in texts]
    labels = np.asarray(labels, np.float64)
    model = ToxicityModel(
        embeddings=rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)),
        filters=[rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)) for w in WIDTHS],
        filter_bias=np.zeros(len(WIDTHS) * FILTERS),
        output=rng.normal(0, 0.3, len(WIDTHS) * FILTERS), output_bias=0.0)
    model.embeddings[0] = 0
    if not 0 < labels.sum() < len(labels):
        model.output[:] = 0
        model.output_bias = 0.0 if not len(labels) else (4.0 if labels.all() else -4.0)
        return model
    weight = np.where(labels > 0, min(4.0, (len(labels) - labels.sum()) / labels.sum()), 1.0)
    squares = {"e": np.full(BUCKETS, 1e-3), "f": [np.full(f.shape, 1e-2) for f in model.filters],
               "b": np.full(model.filter_bias.shape, 1e-2), "o": np.full(model.output.shape, 1e-2), "c": 1e-2}
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            _step(model, [rows[i] for i in order[at:at + batch]], labels[order[at:at + batch]],
                  weight[order[at:at + batch]], squares, rate)
    return model


def _step(model: ToxicityModel, docs: list[np.ndarray], labels: np.ndarray, weight: np.ndarray,
          squares: dict, rate: float) -> None:
    tokens = np.concatenate(docs)
    ends = np.cumsum([len(d) for d in docs])
    vectors = model.embeddings[tokens[:, 0]]
    for f in range(1, _FEATURES):
        vectors += model.embeddings[tokens[:, f]]
    pooled = np.empty((len(docs), len(WIDTHS) * FILTERS))
    at = np.empty(pooled.shape, np.int64)
    for w, width in enumerate(WIDTHS):
        n = len(tokens) - width + 1
        response = sum(vectors[o:o + n] @ model.filters[w][o] for o in range(width))
        for d, end in enumerate(ends):
            start = end - len(docs[d])
            own = response[start:end - width + 1]
            best = own.argmax(axis=0)
            pooled[d, w * FILTERS:(w + 1) * FILTERS] = own[best, np.arange(FILTERS)]
            at[d, w * FILTERS:(w + 1) * FILTERS] = start + best
    active = pooled + model.filter_bias
    hidden = np.maximum(active, 0)
    score = 1 / (1 + np.exp(-np.clip(hidden @ model.output + model.output_bias, -30, 30)))
    error = (score - labels) * weight / len(docs)
    to_filter = error[:, None] * model.output * (active > 0)

    def moved(value, squared, gradient):
        squared += gradient ** 2
        value -= rate * gradient / np.sqrt(squared)

    rows_hit, gradients = [], []
    for w, width in enumerate(WIDTHS):
        here = slice(w * FILTERS, (w + 1) * FILTERS)
        change = np.zeros_like(model.filters[w])
        for o in range(width):
            place = at[:, here] + o
            change[o] = np.einsum("dfk,df->kf", vectors[place], to_filter[:, here])
            rows_hit.append(tokens[place].reshape(-1, _FEATURES))
            gradients.append((to_filter[:, here, None] * model.filters[w][o].T[None]).reshape(-1, DIMENSIONS))
        moved(model.filters[w], squares["f"][w], change)
    moved(model.filter_bias, squares["b"], to_filter.sum(axis=0))
    moved(model.output, squares["o"], hidden.T @ error)
    squares["c"] += error.sum() ** 2
    model.output_bias -= rate * error.sum() / np.sqrt(squares["c"])

    hit, gradient = np.concatenate(rows_hit), np.concatenate(gradients)
    used = np.abs(gradient).sum(axis=1) > 0
    hit, gradient = hit[used], gradient[used]
    for f in range(_FEATURES):
        buckets, inverse = np.unique(hit[:, f], return_inverse=True)
        total = np.zeros((len(buckets), DIMENSIONS))
        np.add.at(total, inverse, gradient)
        squares["e"][buckets] += (total ** 2).mean(axis=1)
        model.embeddings[buckets] -= rate * total / np.sqrt(squares["e"][buckets])[:, None]
    model.embeddings[0] = 0


def best_threshold(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1) -> float:
    """The cut between two neighbouring scores with the fewest errors; among
    equals the one nearest to 0.5.  Each score stands for ``counts`` documents."""
    order = np.argsort(scores)
    s, y, n = scores[order], labels[order], np.broadcast_to(counts, scores.shape)[order]
    cuts = np.concatenate([[0.0], (s[1:] + s[:-1]) / 2, [1.0]])
    missed = np.concatenate([[0], np.cumsum(n * y)])
    wrongly = (n * (1 - y)).sum() - np.concatenate([[0], np.cumsum(n * (1 - y))])
    errors = missed + wrongly
    valid = np.concatenate([[True], s[1:] > s[:-1], [True]])
    best = np.flatnonzero(valid & (errors == errors[valid].min()))
    return float(cuts[best[np.abs(cuts[best] - 0.5).argmin()]])


def fit(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
        sample_text_bytes: int = SAMPLE_TEXT_BYTES) -> ToxicityModel:
    """Train on at most ``sample_documents`` labelled documents, chosen by a
    hash of their id, and calibrate a threshold per language on all other labelled
    documents and the share of the sample held back.  Rows without an id or a label teach nothing; if labels repeat for an
    id, one toxic label is enough.  Texts above ``sample_text_bytes`` are left
    out of the sample (they are scored and calibrate like all others)."""
    labelled = (labels.where("doc_id is not null and toxic is not null")
                .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = hashed_sample(labelled, labelled.count(), sample_documents, "doc_id")
    sample = (documents.select("doc_id", utf8("text").alias("text"))
              .where(F.length("text") <= sample_text_bytes)
              .join(F.broadcast(chosen), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).limit(sample_documents).toPandas())
    texts, toxic = [bytes(t) for t in sample["text"]], sample["toxic"].to_numpy(np.float64)
    back = np.arange(len(sample)) % CALIBRATION_SHARE == 0
    model = train([t for t, b in zip(texts, back) if not b], toxic[~back])
    trained = documents.sparkSession.createDataFrame(
        [(i,) for i in sorted(set(sample["doc_id"][~back].tolist()))], documents.select("doc_id").schema)
    calibrate(model, documents.join(F.broadcast(trained), "doc_id", "left_anti"), labelled)
    return model


def calibrate(model: ToxicityModel, documents: DataFrame, labelled: DataFrame) -> None:
    """Set the thresholds from the scores of all ``documents`` with a row in
    ``labelled``.  Texts are scored where they lie; only counts per language, label
    and score step are collected."""
    step = F.least(F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1))
    scored = documents.where("doc_id is not null").select(
        "doc_id", "lang", score(documents, model, F.col("text")).alias("score"))
    counted = (scored.join(labelled, "doc_id").groupBy("lang", "toxic", step.alias("step"))
               .agg(F.count(F.lit(1)).alias("n")).toPandas())
    scores = (counted["step"].to_numpy(np.float64) + 0.5) / SCORE_STEPS
    toxic, n = counted["toxic"].to_numpy(np.float64), counted["n"].to_numpy(np.int64)
    if n.sum() >= CALIBRATION_LEAST:
        model.default_threshold = best_threshold(scores, toxic, n)
    for language in {x for x in counted["lang"] if isinstance(x, str)}:
        own = (counted["lang"] == language).to_numpy()
        if n[own].sum() >= CALIBRATION_LEAST and 0 < (n * toxic)[own].sum() < n[own].sum():
            model.thresholds[language] = best_threshold(scores[own], toxic[own], n[own])


def score(documents: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """Toxicity of a text column, from 0 to 1; a null text counts as empty."""
    ship_package_code()
    shared = documents.sparkSession.sparkContext.broadcast(model.scorer())

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = shared.value
        known = Responses(scorer[0])
        for texts in batches:
            yield pd.Series([score_text(scorer, t, known) for t in texts], dtype="float64")

    return scored(utf8(text))


def threshold(model: ToxicityModel, language: Column) -> Column:
    """The calibrated threshold of each row's language."""
    found = F.lit(model.default_threshold)
    for name, value in sorted(model.thresholds.items()):
        found = F.when(language == name, F.lit(value)).otherwise(found)
    return found


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``rejected`` (the score reaches the threshold
    of the row's language) for every row."""
    scored = documents.select("doc_id", "lang", score(documents, model, F.col("text")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold(model, F.col("lang"))).alias("rejected"))


def remove_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows whose score stays below their language's threshold, with all
    their columns."""
    name = free_name(documents, "score")
    return (documents.withColumn(name, score(documents, model, F.col("text")))
            .where(F.col(name) < threshold(model, F.col("lang"))).drop(name))
