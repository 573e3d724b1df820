"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes, so their tokens can be laid over each other:
two tokens are linked where their byte ranges overlap.  How often two ids are
linked over the whole corpus tells which of them stand for the same text.

The counts come from an inverted index.  Documents are numbered within blocks; for
every pair of linked ids a block holds compressed bitmaps of its documents: one
for each binary digit of the number of links a document has.  A bitmap is the
sorted list of its set bits.  The bitmaps of a task's batches are OR-merged into
blocks, set bits are counted per pair and summed over all blocks, and the same
postings carry the counts back to the documents that hold the pair.  So texts are
encoded once, and neither texts nor tokens are shuffled.

Texts that are null or empty, or that a tokenizer changes, have no tokens.
Repeated rows count each time.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored
from eventide.session import ship_package_code

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level tokenizers of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A block of the index ends after so many documents, or pairs summed over documents.
BLOCK_DOCUMENTS = 16_384
BLOCK_POSTINGS = 2_000_000
# Documents encoded together, by their characters.
GROUP_CHARS = 1_000_000

OWN = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
BLOCK = ("block bigint, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
         "n_links array<bigint>, groups_sha256 array<string>, pairs array<bigint>, documents array<bigint>, "
         "links array<bigint>, planes array<binary>, plane_ends array<binary>")
AGREEMENT = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
             "count_sum bigint, groups_sha256 string")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: printable
    bytes as themselves, the others, in order, from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers of a folder, and the bytes of every token.

    The byte-level one is read from its JSON vocabulary, whose ids are merge
    ranks, and run by a library several times faster than the file's own."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken
        with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"] for t in described.get("added_tokens", [])}
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i
                 for token, i in described["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.size_a, self.size_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        # Ids with what follows them in a written group, as tables for fast joining.
        self.written = np.array([f"{i}{mark}" for mark in (",", "|", ";") for i in range(self.span)], object)

    @property
    def span(self) -> int:
        return max(len(self.bytes_a), len(self.bytes_b))

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of both tokenizers per text, for the text with a space before it.
        Texts that either tokenizer changes have none."""
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            a, whole = self.a.encode_ordinary(" " + text), (" " + text).encode()
            same = (b"".join(map(self.bytes_a.__getitem__, a)) == whole
                    and b"".join(map(self.bytes_b.__getitem__, b)) == whole)
            found.append((a, b) if text and same else ([], []))
        return found


@functools.lru_cache(1)
def tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def align(known: Tokenizers, encoded: list[tuple[list[int], list[int]]]) -> tuple:
    """Lay the tokens of many documents over each other.  Returns per document the
    numbers of tokens, groups and links and the written groups, and the links
    as (document, id of a, id of b).  Documents are put one after another: where
    one ends both its last tokens end, so links never reach into the next."""
    n_a, n_b = (np.array([len(e[side]) for e in encoded], np.int64) for side in (0, 1))
    a, b = (np.fromiter((i for e in encoded for i in e[side]), np.int64) for side in (0, 1))
    end_a, end_b = np.cumsum(known.size_a[a]), np.cumsum(known.size_b[b])
    doc_a, doc_b = np.repeat(np.arange(len(encoded)), n_a), np.repeat(np.arange(len(encoded)), n_b)
    # Tokens of b that overlap each token of a: from the first that ends after its
    # start to the first that reaches its end.
    first = np.searchsorted(end_b, end_a - known.size_a[a], "right")
    many = np.searchsorted(end_b, end_a, "left") - first + 1
    from_a = np.repeat(np.arange(len(a)), many)
    to_b = np.arange(len(from_a)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
    doc = doc_a[from_a]
    n_links = np.bincount(doc, minlength=len(encoded))

    common = np.intersect1d(end_a, end_b, assume_unique=True)
    n_groups = np.bincount(doc_a[np.searchsorted(end_a, common)], minlength=len(encoded)) if len(a) else np.zeros(len(encoded), np.int64)
    # In writing order: by group, tokens of a before those of b.
    group = np.concatenate([2 * np.searchsorted(common, end_a), 2 * np.searchsorted(common, end_b) + 1])
    order = np.argsort(group, kind="stable")
    last = np.append(group[order][1:] != group[order][:-1], True) if len(order) else np.zeros(0, bool)
    mark = np.where(last, 1 + group[order] % 2, 0)
    pieces = known.written[np.concatenate([a, b])[order] + mark * known.span]
    ends = np.cumsum(n_a + n_b)
    written = ["".join(pieces[e - n:e])[:-1] for e, n in zip(ends.tolist(), (n_a + n_b).tolist())]
    return n_a, n_b, n_groups, n_links, written, (doc, a[from_a], b[to_b])


def index_block(doc: np.ndarray, pair: np.ndarray, times: np.ndarray) -> dict:
    """The inverted index of a block from its distinct (document, pair) and how
    often each is linked.  Bitmap k of a pair has the documents whose number of links has
    binary digit k set; a pair's bits stand together, pairs in order."""
    order = np.lexsort((doc, pair))
    doc, pair, times = doc[order], pair[order], times[order]
    pairs, starts, documents = np.unique(pair, return_index=True, return_counts=True)
    links = np.add.reduceat(times, starts) if len(pair) else times
    planes, ends = [], []
    for digit in range(int(times.max(initial=0)).bit_length()):
        set_bits = (times >> digit) & 1 > 0
        planes.append(doc[set_bits].astype("<u2").tobytes())
        ends.append(np.cumsum(np.add.reduceat(set_bits, starts, dtype=np.int64)).astype("<u4").tobytes())
    return {"pairs": pairs, "documents": documents, "links": links, "planes": planes, "plane_ends": ends}


def carried_back(counts: np.ndarray, best: np.ndarray, planes: list[bytes], ends: list[bytes],
                 documents: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document of a block, the links whose pair is ``best`` and the sum of
    ``counts`` over all links, read off the bitmaps of each pair."""
    n_best, total = np.zeros(documents, np.int64), np.zeros(documents, np.int64)
    for digit, (plane, end) in enumerate(zip(planes, ends)):
        bits = np.frombuffer(plane, "<u2").astype(np.int64)
        of_pair = np.repeat(np.arange(len(counts)), np.diff(np.frombuffer(end, "<u4").astype(np.int64), prepend=0))
        n_best += np.bincount(bits[best[of_pair]], minlength=documents) << digit
        np.add.at(total, bits, counts[of_pair] << digit)
    return n_best, total


def build_index(documents: DataFrame, tokenizer_dir: str, block_documents: int = BLOCK_DOCUMENTS,
                block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """One row per block: its documents with their own figures, and the index."""
    ship_package_code()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, number = tokenizers(tokenizer_dir), TaskContext.get().partitionId() << 32
        rows, merged, size = [], [], 0

        def finished() -> pd.DataFrame:
            own = dict(zip(OWN, map(list, zip(*rows))))
            return pd.DataFrame([{"block": number} | own | index_block(*map(np.concatenate, zip(*merged)))])

        for batch in batches:
            for ids, texts in _groups(batch):
                *figures, written, (doc, a, b) = align(known, known.encode(texts))
                key, times = np.unique(doc << 40 | a << 20 | b, return_counts=True)
                merged.append(((key >> 40) + len(rows), key & (1 << 40) - 1, times))
                digests = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
                rows += zip(ids, *(f.tolist() for f in figures), digests)
                size += len(key)
                if size >= block_postings or len(rows) >= block_documents:
                    yield finished()
                    rows, merged, size, number = [], [], 0, number + 1
        if rows:
            yield finished()

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(blocks, BLOCK)


def linked_pairs(index: DataFrame) -> DataFrame:
    """Every pair of ids that is linked anywhere: ``a``, ``b``, the ``documents``
    it is linked in, its ``links``, and whether no other ``a`` has more with this
    ``b`` (``best``)."""
    found = (index.select(F.inline(F.arrays_zip("pairs", "documents", "links"))).groupBy("pairs")
             .agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")))
    pairs = found.select(F.shiftright("pairs", 20).alias("a"), F.col("pairs").bitwiseAND((1 << 20) - 1).alias("b"),
                         "documents", "links")
    # At most one row per id of the vocabulary.
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(F.broadcast(most), "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def agreement(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Per document: the numbers of tokens of both tokenizers, of groups between
    common token ends and of links, how many links are the best for their id
    of the second tokenizer (``n_best``), the corpus-wide counts of all its links added
    up (``count_sum``), and a digest of the groups."""
    index = stored(build_index(documents, tokenizer_dir))
    counts = stored(linked_pairs(index)).select(
        F.shiftleft("a", 20).bitwiseOR(F.col("b")).alias("pair"), F.col("links").alias("count"), "best")
    of_block = (index.select("block", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").groupBy("block")
                .agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("c"))
                .select("block", F.col("c.count").alias("counts"), F.col("c.best").alias("best")))

    def returned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                counts, best = (np.zeros(0, t) if v is None else np.asarray(v, t)
                                for v, t in ((row.counts, np.int64), (row.best, bool)))
                n_best, total = carried_back(counts, best, row.planes, row.plane_ends, len(row.n_a))
                own = {c: getattr(row, c) for c in OWN}
                yield pd.DataFrame(own | {"n_best": n_best, "count_sum": total}).astype({"doc_id": "Int64"})

    ship_package_code()
    joined = index.join(of_block, "block", "left").select(*OWN, "planes", "plane_ends", "counts", "best")
    return joined.mapInPandas(returned, AGREEMENT)


def aligned_groups(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id`` and ``groups``: the ids of both tokenizers between common ends,
    as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
    ship_package_code()

    @F.pandas_udf("string")
    def written(texts: pd.Series) -> pd.Series:
        known = tokenizers(tokenizer_dir)
        groups = _groups(pd.DataFrame({"doc_id": 0, "text": texts}))
        return pd.Series([w for _, some in groups for w in align(known, known.encode(some))[4]], dtype="object")

    return documents.select("doc_id", written("text").alias("groups"))


def _groups(batch: pd.DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The rows of a batch in groups of about GROUP_CHARS characters."""
    ids, texts, chars = [], [], 0
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        ids.append(None if pd.isna(doc_id) else int(doc_id))
        texts.append(text or "")
        chars += len(texts[-1])
        if chars >= GROUP_CHARS or len(texts) >= 4096:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if texts:
        yield ids, texts
