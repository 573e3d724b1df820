"""Removal of passages that repeat across documents, in chunks and runs of lines.

A text is cut into chunks at places that its own lines choose: a rolling hash
over the hashes of the last lines ends a chunk where it hits a given remainder,
and a long line is a chunk of its own.  So the same passage is cut the same way
wherever it stands.  Short lines may leave the ends of a passage in chunks shared
with its neighbours, so runs of lines are compared too: the shortest ones with enough words
that begin or end at each line.  Those inside a passage cover it, whatever stands
around it.  So every repeated passage of whole lines with ``passage_words`` words
goes, and nothing shorter.  Lines in chunks or runs found more than once stay
only where they come first: in the document with the smallest id, at the first place.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import free_name, stored
from eventide.session import ship_package_code

# Lines whose hashes decide on a boundary, and one in how many places is one.
ROLLING_LINES = 2
ONE_IN = 3
# A line with this many words stands alone.
LONG_LINE_WORDS = 25
# Fewest words of a repeated passage; shorter ones are common phrases and stay.
PASSAGE_WORDS = 12

_PRIME, _MASK = 0x9E3779B185EBCA87, (1 << 64) - 1
_OUT = pow(_PRIME, ROLLING_LINES, 1 << 64)


def chunk_ends(lines: list[str]) -> Iterator[tuple[int, int]]:
    """For each chunk: the number of the line after it, and its words."""
    recent: deque[int] = deque()
    rolling = words = begun = 0
    for at, line in enumerate(lines):
        own = len(line.split())
        if own >= LONG_LINE_WORDS:
            if begun:
                yield at, words
            yield at + 1, own
            recent.clear()
            rolling = words = begun = 0
            continue
        hashed = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"))
        rolling = (rolling * _PRIME + hashed) & _MASK
        recent.append(hashed)
        if len(recent) > ROLLING_LINES:
            rolling = (rolling - recent.popleft() * _OUT) & _MASK
        words, begun = words + own, begun + 1
        if (rolling >> 32) % ONE_IN == 0:
            yield at + 1, words
            words = begun = 0
    if begun:
        yield len(lines), words


def chunks(text: str) -> list[str]:
    """Consecutive chunks; joined with line breaks they are the text."""
    lines, start, out = text.split("\n"), 0, []
    for end, _ in chunk_ends(lines):
        out.append("\n".join(lines[start:end]))
        start = end
    return out


def _record(documents: DataFrame) -> Column:
    """Identity and order of a document; rows equal in id and text are one."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                    F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))


def runs(words: list[int], passage_words: int = PASSAGE_WORDS) -> Iterator[tuple[int, int]]:
    """First line and line after the last of the shortest runs with ``passage_words``
    words that begin or end at each line; ``words`` counts those of every line."""
    start = total = 0
    for at, own in enumerate(words):
        if not own:
            continue
        total, before = total + own, start
        while total >= passage_words:
            if words[start]:
                yield start, at + 1
            total, start = total - words[start], start + 1
        if start and start == before:
            yield start - 1, at + 1


class _Lines:
    """The bytes of a text by line numbers."""

    def __init__(self, text: str):
        raw = text.encode("utf-8", "surrogatepass")
        self.bytes = memoryview(raw)
        self.begins = [0, *accumulate(len(line) + 1 for line in raw.split(b"\n"))]

    def between(self, start: int, end: int) -> memoryview:
        return self.bytes[self.begins[start]:self.begins[end] - 1]


def _pieces(text: str | None, passage_words: int) -> list[dict[str, int]]:
    """The chunks and runs that may be removed, with their hashes."""
    lines, start, found = (text or "").split("\n"), 0, set()
    for end, words in chunk_ends(lines):
        if words >= passage_words:
            found.add((start, end))
        start = end
    found.update(runs([len(line.split()) for line in lines], passage_words))
    if not found:
        return []
    own = _Lines(text)
    return [{"start": a, "end": b, "hash": xxhash.xxh64_intdigest(own.between(a, b), 1) - (1 << 63)} for a, b in found]


@dataclass
class Repeats:
    """``documents`` carries for each row the ``pieces`` that stand more than once,
    with their lines, their hash and whether they stand earlier (``again``);
    ``clashing`` lists hashes that different texts share."""

    documents: DataFrame
    pieces: str
    clashing: list[int]


def find_repeats(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> Repeats:
    """Repeats are found on 64-bit hashes alone; then the SHA-256 digests of all
    pieces with equal hashes are compared: the smallest and largest must be the same.
    Only pieces whose hash repeats take part, one per partition and hash."""
    ship_package_code()
    record, pieces = (free_name(documents, n) for n in ("record", "pieces"))

    @F.pandas_udf("array<struct<start: int, end: int, hash: bigint>>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_pieces(t, passage_words) for t in texts], dtype="object")

    @F.pandas_udf("array<binary>")
    def digests(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([[hashlib.sha256(own.between(a, b)).digest() for a, b in zip(s, e)]
                          for own, s, e in zip(map(_Lines, texts), starts, ends)], dtype="object")

    seen = stored(documents.select(_record(documents).alias("record"), F.explode(hashed("text")).alias("c"))
                  .select("record", "c.*"))
    place = F.struct("record", "start", "end")
    first = seen.groupBy("hash").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # The earliest one is listed too: its digest counts as well.  What overlaps it,
    # as in a line written many times, is not a second copy.
    again = (F.col("record") != F.col("first.record")) | (F.col("start") >= F.col("first.end"))
    found = (seen.join(first, "hash").select("record", "start", "end", "hash", again.alias("again")).distinct()
             .groupBy(F.col("record").alias(record))
             .agg(F.collect_list(F.struct("start", "end", "hash", "again")).alias(pieces)))
    marked = stored(documents.withColumn(record, _record(documents)).join(found, record, "left").drop(record))
    listed = F.col(pieces)
    clashing = (marked.where(listed.isNotNull())
                .select(F.explode(F.arrays_zip(listed["hash"].alias("hash"), digests(
                    "text", listed["start"], listed["end"]).alias("digest"))).alias("c"))
                .groupBy("c.hash").agg(F.min("c.digest").alias("low"), F.max("c.digest").alias("high"))
                .where("low != high"))
    return Repeats(marked, pieces, [r["hash"] for r in clashing.select("hash").toLocalIterator()])


def _without(text: str, lost: set[int]) -> tuple[str, int]:
    """The text without the lines numbered in ``lost``, and how many chunks they touch."""
    lines, start, touched = text.split("\n"), 0, 0
    for end, _ in chunk_ends(lines):
        touched += not lost.isdisjoint(range(start, end))
        start = end
    return "\n".join(line for at, line in enumerate(lines) if at not in lost), touched


def remove_repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """All rows and columns of ``documents``; ``text`` lacks the passages of whole
    lines with ``passage_words`` words or more that stand earlier in the table, and ``removed_chunks`` counts the chunks
    that lost lines.

    Documents are ordered by id, those without one last.  A null text stays null.
    Rows equal in id and text count as one document and keep the same text.  Pieces
    whose hash belongs to different texts stay everywhere."""
    repeats = find_repeats(documents, passage_words)
    removed = free_name(documents, "removed_chunks")
    clashing = frozenset(repeats.clashing)

    @F.pandas_udf("struct<text: string, removed: int>")
    def without(texts: pd.Series, starts: pd.Series, ends: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *pieces in zip(texts, starts, ends, hashes):
            lost = set() if pieces[0] is None else {
                at for start, end, h in zip(*pieces) if h not in clashing for at in range(start, end)}
            rows.append(_without(text, lost) if lost else (text, 0))
        return pd.DataFrame(rows, columns=["text", "removed"])

    edited, again = free_name(repeats.documents, "edited"), F.filter(repeats.pieces, lambda p: p["again"])
    return (repeats.documents.withColumn(edited, without("text", again["start"], again["end"], again["hash"]))
            .withColumn("text", F.col(edited)["text"]).withColumn(removed, F.col(edited)["removed"])
            .select(*documents.columns, removed))
