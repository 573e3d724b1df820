"""Repairing the turn structure of conversations at the least cost.

A sound conversation may open with a system turn and then alternates between user
and assistant, ending with an assistant.  Turns are kept, given another role, deleted
or inserted; of the cheapest ways to get there the one whose letters (``K``, ``R``,
``D``, ``I``, in order) come first is taken.

Turns are aligned to the alternating string by a Wagner-Fischer table whose columns
stand for the string's feasible lengths, within Ukkonen's band: no cell that costs
more than a repair already known.  The table runs from the last turn to the first,
so a backtrace reads the edits in order and can take the least letter at every step;
the backtraced edits of all lengths are compared.

A conversation of any length is cut into blocks of turns, aligned in parallel for
each state the alternation can be in at the block's start and end.  One pass over the
blocks' costs joins them.  Only marks of the turns are shuffled for this; texts move
when the repaired turns are put together.

Turns come in the order of ``turn``, those without a number first; among equal numbers by
role and a hash of the text.  Null roles and texts count as empty.  Rows without
``conv_id`` form one conversation.  Texts are compared by 128-bit hashes.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.llm.tables import stored
from eventide.session import ship_package_code

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
# An unfinished turn that stays costs this much more.
UNFINISHED = 5
BLOCK_TURNS = 64
ROLES = {"u": "user", "a": "assistant"}

_SPACE = " \t\n\x0b\f\r"
_NEVER = 1 << 60
# States of the alternation: nothing written yet, after the system turn, after a
# user turn, after an assistant turn; and what ends a conversation from there.
START, SYSTEM, USER, ASSISTANT = range(4)
_CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

Turn = tuple[str, str]      # initial of the role; fault: "", "truncated", "blank" or "duplicate"


def _stay(turn: Turn) -> int:
    """What a turn costs beyond its edit if it is not deleted."""
    return {"": 0, "truncated": UNFINISHED}.get(turn[1], _NEVER)


@functools.lru_cache(100_000)
def alignments(turns: tuple[Turn, ...], starts: tuple[int, ...] = (START, SYSTEM, USER, ASSISTANT)) -> list[tuple]:
    """The cheapest edits of a block as (start, end, cost, letters), for every state
    before and after it that can be reached.  The last letter always belongs to a turn."""
    n, found = len(turns), []
    gone = [DELETE * (n - i) for i in range(n + 1)]
    for end in (START, SYSTEM, USER, ASSISTANT):
        last, other = ("u", "a") if end == USER else ("a", "u")
        # Two known repairs bound the cost: deleting all turns, and giving all that may
        # stay a new role; either may need two more turns.
        known = min(gone[0], sum(min(DELETE, _stay(t)) if _stay(t) == _NEVER else REROLE + _stay(t) for t in turns)) + 2 * INSERT
        longest = 0 if end in (START, SYSTEM) else n + known // INSERT
        # cost[i][m]: turns from i on against the last m letters of the string;
        # opened[i][m]: the same with a system turn before those letters.
        cost = [[_NEVER] * (longest + 1) for _ in range(n + 1)]
        opened = [[_NEVER] * (longest + 1) for _ in range(n + 1)]
        cost[n][0] = 0

        def written(i: int, m: int) -> int:
            fits = turns[i][0] == (last if m % 2 else other)
            return cost[i + 1][m - 1] + (KEEP if fits else REROLE) + _stay(turns[i])

        for i in range(n - 1, -1, -1):
            left = n - i
            for m in range(max(0, left - known // DELETE), min(longest, left + known // INSERT) + 1):
                best = cost[i + 1][m] + DELETE
                if m:
                    best = min(best, written(i, m), cost[i][m - 1] + INSERT)
                cost[i][m] = best
                opened[i][m] = min(opened[i + 1][m] + DELETE,
                                   cost[i + 1][m] + _stay(turns[i]) if turns[i][0] == "s" else _NEVER)

        def backtrace(m: int, system: bool) -> str:
            letters, i = [], 0
            while i < n:
                here = opened[i][m] if system else cost[i][m]
                if (opened if system else cost)[i + 1][m] + DELETE == here:
                    letters.append("D")
                elif system:
                    letters.append("K")
                    system = False
                elif m and cost[i][m - 1] + INSERT == here:
                    letters.append("I")
                    m -= 1
                    continue
                else:
                    letters.append("K" if turns[i][0] == (last if m % 2 else other) else "R")
                    m -= 1
                i += 1
            return "".join(letters)

        for start in starts:
            wanted = "a" if start == USER else "u"
            options = [(cost[0][0], 0, False)] if start == end else []
            if end in (USER, ASSISTANT):
                fitting = [m for m in range(1, longest + 1) if (last if m % 2 else other) == wanted]
                options += [(cost[0][m], m, False) for m in fitting]
                options += [(opened[0][m], m, True) for m in fitting if start == START]
            elif end == SYSTEM and start == START:
                options.append((opened[0][0], 0, True))
            least = min((c for c, *_ in options), default=_NEVER)
            if least < _NEVER:
                found.append((start, end, least, min(backtrace(m, s) for c, m, s in options if c == least)))
    return found


def joined(blocks: list[list[tuple]]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the cheapest edits over consecutive blocks, and each block's state
    at its start and letters.  Paths that meet in a state keep the first letters."""
    paths = {START: (0, "", None)}
    for moves in blocks:
        reached = {}
        for start, end, cost, letters in moves:
            if start in paths:
                path = (paths[start][0] + cost, paths[start][1] + letters, (start, letters, paths[start][2]))
                if end not in reached or path[:2] < reached[end][:2]:
                    reached[end] = path
        paths = reached
    total, _, state = min((c + INSERT * len(_CLOSING[s]), letters + _CLOSING[s], s) for s, (c, letters, _) in paths.items())
    found, trail = [], paths[state][2]
    while trail:
        found.append(trail[:2])
        trail = trail[2]
    found.reverse()
    if found:
        found[-1] = (found[-1][0], found[-1][1] + _CLOSING[state])
    return total, found


def edited(start: int, letters: str, roles: list[str]) -> list[tuple[int | None, str]]:
    """What a block's edits leave: the number of the turn (None: inserted) and its role."""
    state, at, left = start, 0, []
    for letter in letters:
        wanted = "a" if state == USER else "u"
        if letter == "K" and state == START and roles[at][:1] == "s":
            wanted = "s"
        if letter != "D":
            left.append((None if letter == "I" else at, roles[at] if letter == "K" else ROLES[wanted]))
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[wanted]
        at += letter != "I"
    return left


def _key() -> Column:
    text = F.coalesce("text", F.lit(""))
    return F.struct("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(7), text).alias("h2")).alias("key")


def _marked(turns: DataFrame) -> DataFrame:
    """Distinct rows by key, with their number of copies, how the text ends, and
    whether the same role and text came in an earlier turn."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    ends = F.when(text == "", "blank").when(F.right(text, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated")
    rows = turns.select(_key(), ends.alias("ends")).groupBy("key", "ends").agg(F.count(F.lit(1)).alias("copies"))
    said = F.struct("key.conv_id", "key.role", "key.h1", "key.h2")
    rows = rows.select("key", "ends", "copies", said.alias("said"), F.struct("key.turn").alias("at"))
    first = rows.groupBy("said").agg(F.min("at").alias("first"))
    return rows.join(first, "said").select("key.*", "ends", "copies", (F.col("at") > F.col("first")).alias("again"))


_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def _block(rows: list[tuple]) -> dict:
    """A block's alignments, and what the counts of its conversation need."""
    turn, role, h1, h2, fault = map(list, zip(*rows))
    initials, numbers = [r[:1] for r in role], [t for t in turn if t is not None]
    return {
        "turns": turn, "roles": role, "h1": h1, "h2": h2, "initials": [initials[0], initials[-1]],
        "moves": [dict(zip(("start", "end", "cost", "letters"), m)) for m in alignments(tuple(zip(initials, fault)))],
        "numbers": {"low": min(numbers, default=None), "high": max(numbers, default=None), "n": len(set(numbers))},
        "illegal": _illegal(zip(initials, initials[1:])), **{f: fault.count(f) for f in _COUNTS[:3]}}


def _illegal(neighbours: Iterable[tuple[str, str]]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in neighbours)


def _conversation(conv_id, blocks: list[dict]) -> dict:
    blocks.sort(key=lambda b: (b["part"], b["number"]))
    cost, edits = joined([[tuple(m.values()) for m in b["moves"]] for b in blocks])
    numbered = [b["numbers"] for b in blocks if b["numbers"]["n"]]
    # A number that goes on in the next block counts once.
    distinct = sum(b["n"] for b in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
    found = {c: sum(b[c] for b in blocks) for c in _COUNTS}
    found["illegal"] += _illegal((a["initials"][1], b["initials"][0]) for a, b in zip(blocks, blocks[1:]))
    return found | {
        "conv_id": conv_id, "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - distinct if numbered else 0,
        "cost": cost, "audit": "".join(letters for _, letters in edits),
        "chosen": [{"part": b["part"], "number": b["number"], "start": start, "letters": letters}
                   for b, (start, letters) in zip(blocks, edits)]}


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of consecutive turns.  Rows are put in order over all tasks, so a
    conversation of any size is spread over several."""
    types = dict(turns.dtypes)
    number = types["turn"]
    schema = (f"conv_id {types['conv_id']}, part int, number bigint, turns array<{number}>, roles array<string>, "
              "h1 array<bigint>, h2 array<bigint>, initials array<string>, "
              "moves array<struct<start: int, end: int, cost: bigint, letters: string>>, "
              f"numbers struct<low: {number}, high: {number}, n: bigint>, " + ", ".join(f"{c} bigint" for c in _COUNTS))
    order = ["conv_id", "turn", "role", "h1", "h2"]
    rows = stored(_marked(turns)).repartitionByRange(*order).sortWithinPartitions(*order)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part, number, current, waiting = TaskContext.get().partitionId(), 0, None, []
        for batch in batches:
            for conv_id, turn, role, h1, h2, ends, copies, again in zip(*(c.to_pylist() for c in batch.columns)):
                for copy in range(copies):
                    if waiting and (conv_id != current or len(waiting) == BLOCK_TURNS):
                        yield {"conv_id": current, "part": part, "number": number} | _block(waiting)
                        waiting, number = [], number + 1
                    current = conv_id
                    waiting.append((turn, role, h1, h2,
                                    "blank" if ends == "blank" else "duplicate" if again or copy else ends))
        if waiting:
            yield {"conv_id": current, "part": part, "number": number} | _block(waiting)

    return _mapped(rows, cut, schema)


def _mapped(df: DataFrame, each: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """``df`` through a function from Arrow batches to rows, which leave in small batches."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = each(batches)
        while some := list(itertools.islice(rows, 2000)):
            yield pa.RecordBatch.from_pylist(some, target)

    ship_package_code()
    return df.mapInArrow(run, schema)


def plan_repairs(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables.  Per conversation: missing turn numbers (``gaps``), turns that are
    ``blank``, ``duplicate`` or ``truncated`` (the first that applies), neighbours whose
    roles may not follow each other (``illegal``), ``cost`` and ``audit``.
    Per turn of the repaired conversations: its place (``part``, ``number``, ``at``),
    its role, and the ``key`` of the row that it comes from, null if it is added."""
    types = dict(turns.dtypes)
    blocks = stored(_blocks(turns))
    gathered = blocks.groupBy("conv_id").agg(F.collect_list(F.struct(
        "part", "number", "initials", "moves", "numbers", *_COUNTS)).alias("blocks"))
    plans = stored(_mapped(
        gathered, lambda batches: (_conversation(r["conv_id"], r["blocks"]) for b in batches for r in b.to_pylist()),
        f"conv_id {types['conv_id']}, gaps bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS)
        + ", cost bigint, audit string, chosen array<struct<part: int, number: bigint, start: int, letters: string>>"))

    def rows_left(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for r in batch.to_pylist():
                for place, (at, role) in enumerate(edited(r["start"], r["letters"], r["roles"])):
                    source = None if at is None else {
                        "conv_id": r["conv_id"], "turn": r["turns"][at], "role": r["roles"][at], "h1": r["h1"][at], "h2": r["h2"][at]}
                    yield {"conv_id": r["conv_id"], "part": r["part"], "number": r["number"], "at": place,
                           "role": role, "key": source}

    edits = blocks.select("conv_id", "part", "number", "turns", "roles", "h1", "h2").join(
        plans.select(F.inline("chosen")), ["part", "number"])
    kept = _mapped(edits, rows_left, f"conv_id {types['conv_id']}, part int, number bigint, at int, role string, "
                   f"key struct<conv_id: {types['conv_id']}, turn: {types['turn']}, role: string, h1: bigint, h2: bigint>")
    return plans.drop("chosen"), kept


def repaired_turns(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``part``, ``number`` and ``at``, in whose
    order the turns come, ``role`` and ``text``.  Added turns have an empty text."""
    texts = turns.select(_key(), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["key"])
    return kept.join(texts, "key", "left").select(
        "conv_id", "part", "number", "at", "role", F.coalesce("text", F.lit("")).alias("text"))


def digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and SHA-256 of its turns as ``role:text``, one per line.  A
    conversation's turns pass through one task, but only one turn is held at a time."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        current, digest = None, None
        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != current:
                    if digest is not None:
                        yield {"conv_id": current, "repaired_sha256": digest.hexdigest()}
                    current, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
        if digest is not None:
            yield {"conv_id": current, "repaired_sha256": digest.hexdigest()}

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number", "at")
    return _mapped(ordered.select("conv_id", "role", "text"), digested,
                   f"conv_id {dict(repaired.dtypes)['conv_id']}, repaired_sha256 string")
