"""A hidden Markov language model trained over the whole corpus.

Every token of a text, a closing end token included, is emitted by a hidden
state.  Frequent words have their own emission probabilities.  All other words,
unseen ones too, share classes by their ending: a state emits the class, and the
class emits the word in proportion to its count plus one, with one place for
words never seen.  So the model is a proper distribution over texts, its tables
have a fixed size, and the counts of rare words are joined where they lie.

Training is Baum-Welch.  A bounded sample gives the starting point; then each
pass runs forward and backward over all training texts, partition by partition,
and adds up the expected counts.  Scoring is the forward recursion over a whole
text, scaled at every token, which gives its exact likelihood.

The same pass yields the score of a unigram model with add-one smoothing as a
base line.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import hashed_sample, stored, utf8
from eventide.session import ship_package_code

STATES = 8
FREQUENT_WORDS = 50_000
CLASSES = 1024
# Passes of Baum-Welch over the whole corpus.
PASSES = 2
# Texts for the starting point, their longest length, and the passes over them.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_TEXT_BYTES = 50_000
SAMPLE_PASSES = 12

# No word holds white space, so this stands for the end of a text.
END = b"\n"
# While training, texts are cut into stretches of this many tokens at most.
STRETCH = 4096
_TOKENS_AT_ONCE = 300_000
# Texts scored together.
_TEXTS_AT_ONCE = 1000
_STATE_COLUMNS = [f"s{k}" for k in range(STATES)]


def class_of(word: bytes) -> int:
    """Class of a word without its own probabilities: by its last two bytes."""
    return zlib.crc32(word[-2:]) % CLASSES


class Vocabulary(dict):
    """Word -> emission row.  The first rows are the frequent words, then come
    the classes, which are worked out for each word anew."""

    def __init__(self, words: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(words))
        self.frequent = len(words)

    def __missing__(self, word: bytes) -> int:
        return self.frequent + class_of(word)

    def rows(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class HiddenMarkov:
    """``start`` (state), ``move`` (state, next state), ``emit`` (row, state)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _time_major(texts: list[np.ndarray]) -> tuple[np.ndarray, list[int]]:
    """Emission rows of the first tokens, then of the second ones, and so on,
    longest text first; and how many texts are left at each time."""
    texts = sorted(texts, key=len, reverse=True)
    lengths = np.array([len(t) for t in texts])
    left = np.cumsum(np.bincount(lengths, minlength=lengths[0] + 1)[::-1])[::-1][1:]
    time = np.concatenate([np.arange(n) for n in lengths])
    text = np.repeat(np.arange(len(texts)), lengths)
    rows = np.empty(len(time), np.int64)
    rows[(np.cumsum(left) - left)[time] + text] = np.concatenate(texts)
    return rows, left.tolist()


def log10_likelihoods(model: HiddenMarkov, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each text's emission rows."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    rows, left = _time_major([texts[i] for i in order])
    total = np.zeros(len(texts))
    state, at = np.tile(model.start, (len(texts), 1)), 0
    for n in left:
        state = state[:n] * model.emit[rows[at:at + n]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state = (state / scale[:, None]) @ model.move
        at += n
    out = np.empty(len(texts))
    out[order] = total
    return out


@dataclass
class Expected:
    """Expected counts of Baum-Welch, which add up over texts."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def none(cls, rows: int, states: int) -> Expected:
        return cls(np.zeros(states), np.zeros((states, states)), np.zeros((rows, states)))

    def add(self, model: HiddenMarkov, texts: list[np.ndarray]) -> None:
        """One forward and one backward run over texts of similar total size."""
        rows, left = _time_major(texts)
        seen = model.emit[rows]
        ahead = np.empty_like(seen)
        scales, at = [], 0
        state = np.tile(model.start, (len(texts), 1))
        for n in left:
            state = state[:n] * seen[at:at + n]
            scales.append(state.sum(axis=1, keepdims=True))
            state /= scales[-1]
            ahead[at:at + n] = state
            state = state @ model.move
            at += n
        back, held = np.ones((left[-1], model.start.size)), left[-1]
        moves = np.zeros_like(self.move)
        for t in range(len(left) - 1, -1, -1):
            n = left[t]
            at -= n
            if n > held:
                back = np.concatenate([back, np.ones((n - held, back.shape[1]))])
            held = n
            ahead[at:at + n] *= back
            if t:
                come = seen[at:at + n] * back / scales[t]
                before = ahead[at - left[t - 1]:at - left[t - 1] + n]
                moves += before.T @ come
                back = come @ model.move.T
        self.start += ahead[:left[0]].sum(axis=0)
        self.move += moves * model.move
        for k in range(self.start.size):
            self.emit[:, k] += np.bincount(rows, ahead[:, k], minlength=len(self.emit))


def maximised(counts: Expected, overall: np.ndarray, weight: float = 20.0) -> HiddenMarkov:
    """Probabilities from expected counts.  Each state's emissions lean on the
    ``overall`` distribution of rows with the given weight, so none is zero."""
    norm = lambda x: x / x.sum(axis=-1, keepdims=True)
    emit = counts.emit + weight * overall[:, None]
    return HiddenMarkov(norm(counts.start + 0.1), norm(counts.move + 0.1), emit / emit.sum(axis=0))


def _stretches(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Stretches of the texts, in groups of bounded size."""
    group, size = [], 0
    for text in texts:
        for at in range(0, len(text), STRETCH):
            group.append(text[at:at + STRETCH])
            size += len(group[-1])
            if size >= _TOKENS_AT_ONCE:
                yield group
                group, size = [], 0
    if group:
        yield group


def starting_model(texts: list[np.ndarray], overall: np.ndarray, passes: int = SAMPLE_PASSES,
                   seed: int = 3) -> HiddenMarkov:
    """Baum-Welch on a sample.  At first each state takes the words of a few random
    texts, and states tend to last."""
    rng = np.random.default_rng(seed)
    counts = Expected.none(len(overall), STATES)
    counts.start += 1
    counts.move += 1 + 200 * np.eye(STATES)
    for i in rng.permutation(len(texts))[:40 * STATES]:
        counts.emit[:, i % STATES] += np.bincount(texts[i], minlength=len(overall))
    model = maximised(counts, overall, 500.0)
    for _ in range(passes if texts else 0):
        counts = Expected.none(len(overall), STATES)
        for group in _stretches(texts):
            counts.add(model, group)
        model = maximised(counts, overall)
    return model


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def count_tokens(texts: DataFrame, most_at_once: int = 300_000) -> DataFrame:
    """``word`` and ``n`` over a column ``text`` of bytes.  Partitions count
    first, so frequent words cost one row each."""
    ship_package_code()

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(text.lower().split())
                found[END] += 1
                if len(found) > most_at_once:
                    yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})
                    found = Counter()
        if found:
            yield pd.DataFrame({"word": list(found.keys()), "n": list(found.values())})

    return texts.select("text").mapInPandas(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """The trained model, and the counts it rests on: ``counts`` is the table of all
    training words, ``frequent`` the words with their own emission row."""

    markov: HiddenMarkov
    frequent: list[bytes]
    frequent_counts: np.ndarray
    class_mass: np.ndarray      # per class: counts plus one of its words, plus one
    counts: DataFrame
    train_tokens: int
    distinct: int


def _expected_counts(texts: DataFrame, frequent: list[bytes], model: HiddenMarkov) -> Expected:
    """Expected counts over all texts.  Partitions add up their own, then rows are
    summed by place in the tables; only those tables reach the driver."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, model.start, model.move, model.emit))
    size = len(model.emit)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, *weights = shared.value
        vocabulary, markov = Vocabulary(words), HiddenMarkov(*weights)
        counts = Expected.none(size, STATES)
        for batch in batches:
            for group in _stretches(vocabulary.rows(tokens(t)) for t in batch["text"]):
                counts.add(markov, group)
        table = np.concatenate([counts.emit, counts.move, counts.start[None]])
        used = np.flatnonzero(table.any(axis=1))
        yield pd.DataFrame(table[used], columns=_STATE_COLUMNS).assign(place=used)

    schema = ", ".join(f"{c} double" for c in _STATE_COLUMNS) + ", place bigint"
    sums = texts.select("text").mapInPandas(counted, schema).groupBy("place").agg(
        *[F.sum(c).alias(c) for c in _STATE_COLUMNS]).toPandas()
    table = np.zeros((size + STATES + 1, STATES))
    table[sums["place"]] = sums[_STATE_COLUMNS]
    return Expected(table[-1], table[size:-1], table[:size])


def _most_frequent(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """Up to ``most`` words with their counts: the end token, then the most frequent
    ones.  Counts are first tallied on a logarithmic scale; words from the highest
    steps that fit are read, so no more than those reach the driver."""
    step = F.floor(F.log2("n") * 16)
    tally = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    least, total = None, 1
    for r in tally:
        total += r["count"]
        if total > most:
            break
        least = r["step"]
    wanted = F.col("word") == F.lit(END)
    rows = counts.where(wanted if least is None else wanted | (step >= least)).collect()
    return sorted(((bytes(r["word"]), r["n"]) for r in rows), key=lambda r: (r[0] != END, -r[1], r[0]))


def fit(documents: DataFrame, frequent_words: int = FREQUENT_WORDS, passes: int = PASSES) -> LanguageModel:
    """Train on every row of ``documents``; a null text counts as empty."""
    ship_package_code()
    texts = documents.select("doc_id", utf8("text").alias("text"))
    counts = stored(count_tokens(texts))
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = _most_frequent(counts, frequent_words)
    frequent, frequent_counts = [w for w, _ in top], np.array([n for _, n in top], np.float64)
    mass = np.zeros(CLASSES)
    ending = F.pmod(F.crc32(F.expr("substring(word, -2)")), F.lit(CLASSES))
    for r in counts.groupBy(ending.alias("c")).agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[r["c"]] = r["mass"]
    for word, n in zip(frequent, frequent_counts):
        mass[class_of(word)] -= n + 1
    mass = np.rint(mass) + 1
    overall = np.concatenate([frequent_counts, mass])
    overall /= overall.sum()

    texts_in_all = int(frequent_counts[0]) if frequent else 0
    sample = hashed_sample(texts.where(F.length("text") <= SAMPLE_TEXT_BYTES), texts_in_all, SAMPLE_DOCUMENTS,
                           "doc_id", "text").toPandas()["text"]
    vocabulary = Vocabulary(frequent)
    model = starting_model([vocabulary.rows(tokens(t)) for t in sample], overall)
    for _ in range(passes if train_tokens else 0):
        model = maximised(_expected_counts(texts, frequent, model), overall)
    return LanguageModel(model, frequent, frequent_counts, mass, counts, train_tokens, distinct)


_SCORED = ("n_tokens bigint, n_frequent bigint, base double, score double, n_rare bigint, "
           "rare array<binary>, times array<int>")


def _scored(texts: DataFrame, model: LanguageModel) -> Column:
    """Per text: what its frequent words contribute, and its other words."""
    markov = model.markov
    shared = texts.sparkSession.sparkContext.broadcast(
        (model.frequent, markov.start, markov.move, markov.emit, np.log10(model.frequent_counts + 1),
         np.log10(model.class_mass)))

    @F.pandas_udf(_SCORED)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, start, move, emit, log_count, log_mass = shared.value
        vocabulary, markov = Vocabulary(words), HiddenMarkov(start, move, emit)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                yield scored_part(batch[at:at + _TEXTS_AT_ONCE], vocabulary, markov, log_count, log_mass)

    def scored_part(texts: pd.Series, vocabulary: Vocabulary, markov: HiddenMarkov, log_count: np.ndarray,
                    log_mass: np.ndarray) -> pd.DataFrame:
        own, out, waiting = vocabulary.frequent, [], []
        for text in texts:
            split = tokens(text)
            rows = vocabulary.rows(split)
            places = np.flatnonzero(rows >= own)
            rare = Counter([split[i] for i in places.tolist()])
            frequent = rows[rows < own]
            out.append((len(rows), len(frequent), log_count[frequent].sum(), -log_mass[rows[places] - own].sum(),
                        len(places), list(rare.keys()), list(rare.values())))
            waiting.append(rows)
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in _SCORED.split(", ")])
        frame["score"] += log10_likelihoods(markov, waiting)
        return frame

    return scored(F.col("text"))


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """For every row: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training),
    ``base_score`` (log10 probability under the unigram model) and ``score`` (under
    the hidden Markov model).  An empty or null text is its end token."""
    ship_package_code()
    texts = documents.select("doc_id", utf8("text").alias("text"))
    scored = stored(texts.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                 _scored(texts, model).alias("s")).select("doc_id", "row", "s.*"))
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times")))
    found = (rare.join(model.counts, "word").groupBy("row")
             .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")))
    logs, known = F.coalesce("logs", F.lit(0.0)), F.coalesce("known", F.lit(0))
    whole = float(np.log10(model.train_tokens + model.distinct + 1))
    return scored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + known).alias("n_known"),
        (F.col("base") + logs - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + logs).alias("score"))
