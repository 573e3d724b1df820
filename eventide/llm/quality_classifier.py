"""Quality: a linear support vector machine over naive Bayes features.

A text is described by which n-grams it holds, in two views: its lower-cased
words, and the words' shapes ("Ab,": an upper-case letter, letters, a comma; "="
for a word that repeats the one before).  Words tell what a text is about, shapes
how it is written, also in words never seen before.  Each n-gram's indicator is
scaled by how much more often it stands in good documents than in poor ones (the
log ratio of smoothed class counts), and dual coordinate descent fits a linear
model with hinge loss to the scaled indicators.  A logistic curve, fitted to
documents kept apart, turns the distance from the plane into a score from 0 to 1.

The score sees nothing but the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import hashed_sample, utf8
from eventide.session import ship_package_code

# The first half of the buckets is for words, the second for shapes.
BUCKETS = 1 << 18
HALF = BUCKETS // 2
WORD_GRAMS = 2
SHAPE_GRAMS = 3
# Labelled documents the model is fitted on, and the most n-grams each of them shows
# in either view: of longer ones an even selection, picked by hash from the whole text.
SAMPLE_DOCUMENTS = 12_000
SAMPLE_GRAMS = 2048
# One in so many sampled documents fits the logistic curve instead of the plane.
CURVE_SHARE = 5

_KINDS = bytes(97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b
               for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def shape(word: bytes) -> bytes:
    """``word`` with its letters and digits replaced by their kind and runs of
    equal characters written once."""
    return _RUN.sub(rb"\1", word.translate(_KINDS))


class WordCodes(dict):
    """Word -> number of its row in ``codes``: hashes of the word and of its shape."""

    LIMIT = 500_000

    def __init__(self):
        super().__init__()
        self.codes: list[tuple[int, int]] = []

    def __missing__(self, word: bytes) -> int:
        self.codes.append((zlib.crc32(word.lower()), zlib.crc32(shape(word), 1)))
        found = self[word] = len(self.codes) - 1
        return found

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > self.LIMIT:
            self.clear()
            self.codes = []
        rows = [self.codes[i] for i in map(self.__getitem__, words)]
        both = np.array(rows, np.uint64).reshape(-1, 2)
        return both[:, 0], both[:, 1]


def grams(text: bytes, known: WordCodes, block: int = 50_000) -> np.ndarray:
    """The distinct n-grams of a whole text, as sorted bucket numbers."""
    words, shapes = known.of(text.split())
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    shapes = shapes.copy()
    shapes[again] = ord("=")
    found = [np.zeros(0, np.uint64)]
    for first, codes, longest in ((0, words, WORD_GRAMS), (HALF, shapes, SHAPE_GRAMS)):
        for start in range(0, len(codes), block):
            part = codes[start:start + block + longest - 1]
            hashed = np.zeros(len(part), np.uint64)
            for n in range(longest):
                # Multiplying by an odd constant and folding spreads the hash over all bits.
                hashed = (hashed[:len(part) - n] + part[n:] + np.uint64(n + 1)) * np.uint64(0x9E3779B97F4A7C15)
                hashed ^= hashed >> np.uint64(29)
                found.append(np.unique(hashed % np.uint64(HALF)) + np.uint64(first))
    return np.unique(np.concatenate(found)).astype(np.int64)


def thinned(found: np.ndarray) -> np.ndarray:
    """At most SAMPLE_GRAMS of each view.  Buckets are hashes, so even steps through
    them pick at random."""
    cut = np.searchsorted(found, HALF)
    return np.concatenate([v if len(v) <= SAMPLE_GRAMS else v[np.linspace(0, len(v) - 1, SAMPLE_GRAMS).astype(np.int64)]
                           for v in (found[:cut], found[cut:])])


def scales(found: np.ndarray) -> np.ndarray:
    """What each n-gram counts for: both views have length one, however long the text."""
    cut = np.searchsorted(found, HALF)
    sizes = np.array([max(1, cut), max(1, len(found) - cut)])
    return np.repeat(1 / np.sqrt(sizes), [cut, len(found) - cut])


@dataclass
class QualityModel:
    """Weight of every n-gram (the plane times the class ratio), the plane's
    offset, and the logistic curve."""

    weights: np.ndarray
    offset: float = 0.0
    slope: float = 0.0
    middle: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found] @ scales(found) + self.offset)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.middle, -30, 30))))


def class_ratios(documents: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per n-gram, the log of its share among the n-grams of good documents over
    that among poor ones."""
    shares = []
    for side in (True, False):
        of_side = [d for d, g in zip(documents, good) if bool(g) is side]
        counts = np.bincount(np.concatenate(of_side), minlength=BUCKETS) + smoothing
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def descend(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int, cost: float = 1.0,
            passes: int = 20, seed: int = 3) -> tuple[np.ndarray, float, np.ndarray]:
    """Dual coordinate descent for a linear model with hinge loss.

    ``rows`` are sparse vectors (places, values), ``labels`` -1 or 1.  Each step
    solves one row's dual variable exactly within 0 and ``cost`` and moves the
    weights along.  Returns the weights, the offset and the dual variables."""
    rng = np.random.default_rng(seed)
    weights, offset, dual = np.zeros(width), 0.0, np.zeros(len(rows))
    size = np.array([v @ v + 1.0 for _, v in rows])
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            places, values = rows[i]
            slope = labels[i] * (weights[places] @ values + offset) - 1.0
            step = min(max(dual[i] - slope / size[i], 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[places] += step * labels[i] * values
                offset += step * labels[i]
                moved = max(moved, abs(step))
        if moved < 1e-3 * cost:
            break
    return weights, offset, dual


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that best tells ``good`` from the
    margins, by Newton's method.  Targets keep off 0 and 1, so that classes that
    separate perfectly give a finite curve."""
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    found = np.array([1.0, 0.0])
    loss = lambda c: float(np.sum(np.logaddexp(0, inputs @ c) - target * (inputs @ c)))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        gradient = inputs.T @ (p - target)
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        step, scale = np.linalg.solve(bend, gradient), 1.0
        while scale > 1e-4 and loss(found - scale * step) > loss(found):
            scale /= 2
        found = found - scale * step
        if np.abs(scale * step).max() < 1e-6:
            break
    return max(0.0, float(found[0])), float(found[1])


def train(documents: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model to documents given by their n-grams.  With documents of one
    class only, every text gets the same score."""
    good = np.asarray(good, np.float64)
    if not 0 < good.sum() < len(good):
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS, np.float32), middle=float(np.log(share / (1 - share))))
    apart = np.arange(len(good)) % CURVE_SHARE == 0
    if not 0 < good[~apart].sum() < (~apart).sum() or not 0 < good[apart].sum() < apart.sum():
        apart[:] = False
    fitted = [d for d, a in zip(documents, apart) if not a]
    ratios = class_ratios(fitted, good[~apart])
    rows = [(d, ratios[d] * scales(d)) for d in fitted]
    weights, offset, _ = descend(rows, 2 * good[~apart] - 1, BUCKETS)
    model = QualityModel((weights * ratios).astype(np.float32), offset)
    curve = apart if apart.any() else ~apart
    margins = np.array([model.margin(d) for d, a in zip(documents, curve) if a])
    model.slope, model.middle = fit_curve(margins, good[curve])
    return model


def fit(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit to at most ``sample_documents`` documents with a label in ``quality``,
    chosen by a hash of their id.  Rows without an id or a label teach nothing;
    if labels repeat for an id, the lowest counts.  A null text is an empty one."""
    labelled = (labels.where("doc_id is not null and quality is not null")
                .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    chosen = hashed_sample(labelled, labelled.count(), sample_documents, "doc_id")
    texts = documents.select("doc_id", utf8("text").alias("text")).join(F.broadcast(chosen), "doc_id")

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordCodes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "grams": [thinned(grams(t, known)).astype(np.int32).tobytes() for t in batch["text"]]})

    ship_package_code()
    sample = (texts.mapInPandas(described, f"doc_id {dict(texts.dtypes)['doc_id']}, quality int, grams binary")
              .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("grams")).limit(sample_documents).toPandas())
    return train([np.frombuffer(g, np.int32) for g in sample["grams"]], sample["quality"].to_numpy(np.float64))


def score(documents: DataFrame, model: QualityModel, text: Column) -> Column:
    """How likely a text is good, from 0 to 1; a null text counts as empty."""
    ship_package_code()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordCodes()
        for texts in batches:
            yield pd.Series([shared.value.score(grams(t, known)) for t in texts], dtype="float64")

    return scored(utf8(text))


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row, repeated rows and rows without an id
    included."""
    return documents.select("doc_id", score(documents, model, F.col("text")).alias("score"))
