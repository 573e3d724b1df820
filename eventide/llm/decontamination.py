"""Benchmark decontamination with suffix arrays over the training text.

Documents are taken in shards of bounded size.  Each shard's words become one
sequence whose suffixes are sorted; every suffix of every benchmark item is then
binary-searched in it, word by word, all suffixes at once.  That gives its
longest verbatim match and all its places.  A match as long as the window marks
the words it covers.

A word is a run of ASCII letters, digits and non-ASCII characters; case is
ignored for A-Z.  A window is ``window_words`` consecutive words of an item; an
item with fewer words is one window, an item without words has none.

Only suffixes that start with enough known words to hold a window are sorted.
A benchmark of any size works: it is searched in blocks of bounded size, with
what was found so far carried from block to block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import free_name, stored, utf8
from eventide.session import ship_package_code

WINDOW_WORDS = 13
# Benchmark text searched in one pass over the documents.
BLOCK_BYTES = 8 << 20
# Training text whose suffixes are sorted together.
SHARD_BYTES = 4 << 20

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes(32 if b in _SEPARATORS else b for b in range(256)).lower()

FOUND = "n_words bigint, longest int, starts array<int>, ends array<int>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


@dataclass
class Suffixes:
    """The suffixes of a block of items that begin a window, equal windows once."""

    vocabulary: dict[bytes, int]    # word -> number from 1
    windows: np.ndarray             # (window, place) -> word number, 0 beyond the end
    lengths: np.ndarray
    items: list[list[str]]          # window -> ids of the items that hold it

    @classmethod
    def of(cls, rows: list[tuple[str | None, bytes]], window_words: int) -> Suffixes:
        vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set] = {}
        for item, text in rows:
            words = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text))
            for at in range(max(1, len(words) - window_words + 1) if words else 0):
                ids = found.setdefault(words[at:at + window_words], set())
                if item is not None:
                    ids.add(item)
        windows = np.zeros((len(found), window_words), np.int32)
        for row, words in zip(windows, found):
            row[:len(words)] = words
        return cls(vocabulary, windows, (windows > 0).sum(axis=1), [sorted(ids) for ids in found.values()])


def suffix_array(text: np.ndarray, starts: np.ndarray, depth: int, largest: int) -> np.ndarray:
    """``starts`` in the order of the first ``depth`` words of their suffixes;
    ``text`` ends with that many zeros.  Several words fit one sort key."""
    bits = max(1, int(largest).bit_length())
    each = max(1, 63 // bits)
    keys = []
    for first in range(0, depth, each):
        key = np.zeros(len(starts), np.int64)
        for k in range(first, min(first + each, depth)):
            key = (key << bits) | text[starts + k]
        keys.append(key)
    return starts[np.lexsort(keys[::-1])]


def _bound(column: np.ndarray, low: np.ndarray, high: np.ndarray, value: np.ndarray, after: bool) -> np.ndarray:
    """First place in [low, high) whose value is not below ``value`` (``after``:
    above it), for many searches at once."""
    low, high = low.copy(), high.copy()
    for _ in range(int(len(column)).bit_length() + 1):
        middle = (low + high) // 2
        here = column[np.minimum(middle, len(column) - 1)]
        open_, below = low < high, (here <= value) if after else (here < value)
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def search(text: np.ndarray, order: np.ndarray, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window: the range of ``order`` that starts with its longest
    match, and that match's length in words."""
    count = len(suffixes.lengths)
    low, high = np.zeros(count, np.int64), np.full(count, len(order), np.int64)
    longest = np.zeros(count, np.int64)
    going = np.flatnonzero(high > 0)
    for depth in range(suffixes.windows.shape[1]):
        going = going[suffixes.lengths[going] > depth]
        if not len(going):
            break
        column, value = text[order + depth], suffixes.windows[going, depth]
        first = _bound(column, low[going], high[going], value, False)
        last = _bound(column, first, high[going], value, True)
        on = last > first
        going = going[on]
        low[going], high[going] = first[on], last[on]
        longest[going] = depth + 1
    return low, high, longest


def match_shard(texts: list[bytes], suffixes: Suffixes) -> Iterator[tuple]:
    """For each text: number of words, longest stretch of words that items
    cover, ranges of the covered words and ids of the items found."""
    known = suffixes.vocabulary.get
    depth = suffixes.windows.shape[1]
    parts, sizes = [], []
    for text in texts:
        words = words_of(text)
        part = np.zeros(len(words) + 1, np.int32)
        part[:-1] = np.fromiter((known(w, 0) for w in words), np.int32, len(words))
        parts.append(part)
        sizes.append(len(words))
    whole = np.concatenate([*parts, np.zeros(depth, np.int32)])
    firsts = np.concatenate([[0], np.cumsum([n + 1 for n in sizes])])
    stops = np.flatnonzero(whole == 0)
    run = stops[np.searchsorted(stops, np.arange(len(whole) - depth))] - np.arange(len(whole) - depth)
    starts = np.flatnonzero(run >= suffixes.lengths.min()) if len(suffixes.lengths) else run[:0]
    order = suffix_array(whole, starts, depth, len(suffixes.vocabulary))
    low, high, longest = search(whole, order, suffixes)
    hit = np.flatnonzero((longest == suffixes.lengths) & (high > low))
    counts = (high - low)[hit]
    window = np.repeat(hit, counts)
    place = order[np.repeat(low[hit], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)]
    cover = np.zeros(len(whole) + 1, np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + suffixes.lengths[window], -1)
    edges = np.diff(np.concatenate([[0], np.cumsum(cover) > 0]).astype(np.int8))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    document = np.searchsorted(firsts, place, side="right") - 1
    pairs = np.unique(np.stack([document, window], axis=1), axis=0) if len(place) else np.zeros((0, 2), np.int64)
    for d, size in enumerate(sizes):
        own = slice(*np.searchsorted(begins, firsts[d:d + 2]))
        if own.start == own.stop:
            yield size, 0, [], [], []
            continue
        b, e = begins[own] - firsts[d], ends[own] - firsts[d]
        windows = pairs[slice(*np.searchsorted(pairs[:, 0], [d, d + 1])), 1]
        yield size, int((e - b).max()), b.tolist(), e.tolist(), sorted({i for w in windows for i in suffixes.items[w]})


def _merged(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """The union of ranges, in order and apart from each other."""
    out: list[list[int]] = []
    for s, e in sorted(zip(starts, ends)):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [s for s, _ in out], [e for _, e in out]


def _found(documents: DataFrame, text: Column, suffixes: Suffixes, earlier: Column, shard_bytes: int) -> Column:
    shared = documents.sparkSession.sparkContext.broadcast(
        (suffixes.vocabulary, suffixes.windows, suffixes.lengths, suffixes.items))
    names = ["n_words", "longest", "starts", "ends", "items"]

    @F.pandas_udf(FOUND)
    def matched(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        block = Suffixes(*shared.value)
        for texts, before in batches:
            rows, shard, size = [], [], 0
            for text in texts:
                shard.append(text)
                size += len(text)
                if size >= shard_bytes:
                    rows.extend(match_shard(shard, block))
                    shard, size = [], 0
            if shard:
                rows.extend(match_shard(shard, block))
            for at, old in enumerate(before["starts"]):
                if old is not None and len(old):
                    n, longest, starts, ends, items = rows[at]
                    rows[at] = (n, max(longest, before["longest"].iat[at]),
                                *_merged([*starts, *old], [*ends, *before["ends"].iat[at]]),
                                sorted({*items, *before["items"].iat[at]}))
            yield pd.DataFrame(rows, columns=names)

    return matched(text, earlier)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), utf8("text")).toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_overlaps(documents: DataFrame, benchmark: DataFrame, name: str = "found",
                  window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``documents`` with a struct column ``name``: ``n_words``, ``longest``
    (words in the longest stretch that items cover), ``starts`` and ``ends`` of the
    covered ranges (word places from 0, end excluded) and the ids of the
    ``items`` found, as text.

    A null text has no words.  Items with equal ids count as one; an item
    without an id covers words but is not listed."""
    ship_package_code()
    nothing = F.from_json(F.lit("{}"), FOUND)
    out = None
    for block in _blocks(benchmark, block_bytes):
        out = documents.withColumn(name, nothing) if out is None else stored(out)
        suffixes = Suffixes.of(block, window_words)
        out = out.withColumn(name, _found(out, utf8("text"), suffixes, F.col(name), shard_bytes))
    return out


def hit_words(found: Column) -> Column:
    """Number of words that items cover."""
    return F.coalesce(F.aggregate(F.zip_with(found["ends"], found["starts"], lambda e, s: (e - s).cast("bigint")),
                                  F.lit(0).cast("bigint"), lambda a, b: a + b), F.lit(0).cast("bigint"))


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """At least one word in ``one_in`` is covered."""
    return (hit_words(found) > 0) & (hit_words(found) * one_in >= found["n_words"])


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, one_in: int = 20, **options: int) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    name = free_name(documents, "found")
    return find_overlaps(documents, benchmark, name, **options).where(
        ~is_contaminated(F.col(name), one_in)).drop(name)
