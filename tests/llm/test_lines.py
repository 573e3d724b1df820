import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.llm import lines


@given(st.lists(st.sampled_from(["a", "", "b c", "word " * 30, "é\r", " "]), max_size=40).map("\n".join))
def test_chunks_join_to_the_text(text):
    assert "\n".join(lines.chunks(text)) == text


def _line(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def test_boundaries_resist_shifts():
    rng = random.Random(3)
    body = [_line(rng, 6) for _ in range(60)]
    alone = lines.chunks("\n".join(body))
    shifted = lines.chunks("\n".join([_line(rng, 6), *body]))
    assert len(set(alone) & set(shifted)) >= len(alone) - 2


def _first_stay(rows):
    """Walk through all chunks and all passages of whole lines in order, and drop
    the lines of those seen before."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        own, start, pieces = text.split("\n"), 0, set()
        for chunk in lines.chunks(text):
            end = start + chunk.count("\n") + 1
            if len(chunk.split()) >= lines.PASSAGE_WORDS:
                pieces.add((start, end))
            start = end
        pieces |= {(a, b) for a in range(len(own)) for b in range(a + 1, len(own) + 1)
                   if len(" ".join(own[a:b]).split()) >= lines.PASSAGE_WORDS}
        lost = set()
        for a, b in sorted(pieces):
            if seen.setdefault("\n".join(own[a:b]), (doc_id, a)) != (doc_id, a):
                lost.update(range(a, b))
        out[doc_id] = "\n".join(line for at, line in enumerate(own) if at not in lost)
    return out


def test_passages_of_short_lines_go_whatever_their_neighbours(documents):
    rng = random.Random(5)
    passages = [[_line(rng, -(-words // n)) for _ in range(n)]
                for words in (12, 20, 47, 60) for n in (1, 2, 3, 4, 6, 12) for _ in range(4)]
    around = lambda: [_line(rng, rng.randrange(1, 9)) for _ in range(3)]
    rows, want = [], {}
    for i, passage in enumerate(passages):
        for doc_id in (i, 1000 + i):
            before, after = around(), around()
            rows.append((doc_id, "\n".join([*before, *passage, *after])))
            want[doc_id] = "\n".join([*before, *(passage if doc_id < 1000 else []), *after])
    assert {r["doc_id"]: r["text"] for r in lines.remove_repeated_passages(documents(rows)).collect()} == want


def test_a_line_written_many_times_keeps_its_first_passage(documents):
    verse = "\n".join(["la li lu le lo"] * 40)
    for least in (50, 12):
        cleaned = lines.remove_repeated_passages(documents([(1, verse), (2, verse)]), least)
        got = {r["doc_id"]: r["text"] for r in cleaned.collect()}
        assert len(got[1].split()) >= least and got[2] == ""


def test_shorter_passages_stay(documents):
    rng = random.Random(4)
    phrase = "\n".join([_line(rng, 5), _line(rng, 6)])
    rows = [(i, "\n".join([_line(rng, 3), phrase, _line(rng, 3)])) for i in range(20)]
    assert {r["doc_id"]: r["text"] for r in lines.remove_repeated_passages(documents(rows)).collect()} == dict(rows)


def test_repeated_passages_stay_only_where_they_come_first(documents):
    rng = random.Random(9)
    long_passage = _line(rng, 60)
    short_lines = "\n".join(_line(rng, 7) for _ in range(12))
    rows = []
    for i in range(80):
        parts = [_line(rng, rng.randrange(3, 40)) for _ in range(rng.randrange(1, 6))]
        if i % 3 == 0:
            parts.insert(rng.randrange(len(parts)), long_passage)
        if i % 5 == 0:
            parts.insert(rng.randrange(len(parts)), short_lines)
        rows.append((i, "\n".join(parts)))
    rows += [(100, rows[7][1]), (None, long_passage), (101, "")]
    table = documents(rows).withColumn("record", F.lit("own"))
    got = lines.remove_repeated_passages(table)
    assert got.columns == [*table.columns, "removed_chunks"]
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts == _first_stay(rows)
    assert sum(long_passage in t for t in texts.values()) == 1
    assert sum(short_lines in t for t in texts.values()) == 1


def test_odd_rows(documents):
    passage = "word " * 40
    table = documents([(1, passage), (1, passage), (2, None), (3, passage), (None, None), (4, "short"), (5, "short")])
    got = sorted(((r["doc_id"] or 0, r["text"] or "", r["removed_chunks"]) for r in
                  lines.remove_repeated_passages(table).collect()))
    assert got == [(0, "", 0), (1, passage, 0), (1, passage, 0), (2, "", 0), (3, "", 1), (4, "short", 0), (5, "short", 0)]
    assert lines.remove_repeated_passages(documents([])).count() == 0
