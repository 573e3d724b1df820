import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.llm import token_alignment as alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no tokenizers")


def plainly(texts):
    """The agreement of every text, token by token, with the tokenizers' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_tokens = Tokenizer.from_file(os.path.join(FOLDER, alignment.BYTE_TOKENIZER))
    a_tokens.encode_special_tokens = True
    b_tokens = SentencePieceProcessor(model_file=os.path.join(FOLDER, alignment.PIECE_TOKENIZER))
    symbols = alignment._byte_of_symbol()

    def ranges(ids, sizes):
        at, found = 0, []
        for i, size in zip(ids, sizes):
            found.append((i, at, at + size))
            at += size
        return found

    def tokens(text):
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids
        a_bytes = [bytes(symbols[c] for c in a_tokens.id_to_token(i)) for i in a]
        b = b_tokens.encode(text)
        b_bytes = [bytes.fromhex(p[3:-1]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_tokens.id_to_piece, b))]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            return [], []
        return ranges(a, map(len, a_bytes)), ranges(b, map(len, b_bytes))

    aligned = [tokens(t or "") for t in texts]
    links = [[(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e] for a, b in aligned]
    counts = Counter(pair for of_text in links for pair in of_text)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    rows = []
    for (a, b), own in zip(aligned, links):
        cuts, groups, last = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if last < e <= cut) for side in (a, b)))
            last = cut
        text = ";".join(groups)
        rows.append((len(a), len(b), len(groups), len(own), sum(counts[p] == most[p[1]] for p in own),
                     sum(counts[p] for p in own), hashlib.sha256(text.encode()).hexdigest() if text else "", text))
    return rows


def invented(rng):
    parts = ["the", " of", "\n\n", "  ", "é", "naïve", " 1234", "don't", "▁", "<s>", "<|endoftext|>", "<unk>", "日本語",
             "🙂", "\x00", "\t", "!!", "ing", " and", "A", "\r\n", "​"]
    return "".join(rng.choices(parts, k=rng.randrange(0, 30)))


def test_equals_token_by_token_alignment(documents):
    rng = random.Random(3)
    texts = [invented(rng) for _ in range(120)] + ["", None, " ", "same words", "same words", "a" * 3000]
    table = documents(list(enumerate(texts))).repartition(3).withColumn("n_a", F.lit("own"))
    want = {i: row for i, row in enumerate(plainly(texts))}
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.agreement(table, FOLDER).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()}
    assert got == {i: row[:-1] for i, row in want.items()}
    assert any(row[0] for row in want.values())
    groups = {r["doc_id"]: r["groups"] for r in alignment.aligned_groups(table, FOLDER).collect()}
    assert groups == {i: row[-1] for i, row in want.items()}


def test_small_blocks_give_the_same_counts(documents):
    rng = random.Random(4)
    table = documents([(None if i % 9 == 0 else i, invented(rng)) for i in range(60)]).coalesce(1)
    pairs = [sorted(map(tuple, alignment.linked_pairs(alignment.build_index(table, FOLDER, **sizes)).collect()))
             for sizes in ({}, {"block_postings": 1})]
    assert pairs[0] == pairs[1] and pairs[0]


def test_no_documents(documents):
    assert alignment.agreement(documents([]), FOLDER).count() == 0
    assert [tuple(r) for r in alignment.agreement(documents([(5, None)]), FOLDER).collect()] == [(5, 0, 0, 0, 0, 0, 0, "")]
