import hashlib
import heapq
import random
import re

from eventide.llm import conversation_repair as repair
from eventide.llm.queries import conversation_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPACE = " \t\n\x0b\f\r"


def plainly(rows):
    """The row of one conversation by a search over all edits, cheapest and first letters first."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else
                      "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, letters, at, made = heapq.heappop(queue)
        roles = "".join(r[:1] or "?" for r, _ in made)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles) in done or len(made) > len(rows) + 3:
            continue
        done.add((at, roles))
        if roles and not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, letters + "I", at, (*made, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, letters + "D", at + 1, made))
            if faults[at] in ("", "truncated"):
                more = 5 if faults[at] else 0
                heapq.heappush(queue, (cost + more, letters + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, letters + "R", at + 1, (*made, (other, text))))
    numbers = [t for t, *_ in rows if t is not None]
    initials = [r[:1] for _, r, _ in rows]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


def invented(rng, turns):
    """Made-up turns with every kind of fault, each with a number of its own."""
    rows = []
    for turn in sorted(rng.sample(range(turns + 3), turns)):
        row = (turn, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
               rng.choice(["Yes.", "No!", f"Text {turn}?", f"Text {turn}.", f"cut {turn}", " \t", "", "Done. \n"]))
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def results(df):
    found = {r["conv_id"]: tuple(r)[1:] for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_equals_a_search_over_all_edits(spark, monkeypatch):
    rng = random.Random(2)
    made = {i: invented(rng, rng.randrange(1, 7)) for i in range(150)}
    table = spark.createDataFrame([(i, *row) for i, rows in made.items() for row in rows], SCHEMA).repartition(5)
    want = {i: plainly(rows) for i, rows in made.items()}
    assert results(conversation_repairs(table, table)) == want
    # Cut into blocks of two turns, the result is the same.
    monkeypatch.setattr(repair, "BLOCK_TURNS", 2)
    assert results(conversation_repairs(table, table)) == want


def test_blocks_join_to_what_one_block_gives():
    rng = random.Random(8)
    for _ in range(200):
        turns = tuple((rng.choice("uuaasx"), rng.choice(["", "", "", "truncated", "blank"])) for _ in range(rng.randrange(1, 20)))
        whole = repair.joined([repair.alignments(turns)])
        cut = repair.joined([repair.alignments(turns[i:i + 3]) for i in range(0, len(turns), 3)])
        assert (whole[0], "".join(x for _, x in whole[1])) == (cut[0], "".join(x for _, x in cut[1]))


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (None, 0, "user", "Hi."),
            (None, 1, "assistant", "Oh."), (2, 0, "user", "Again.")] + [(2, 0, "user", "Again.")] * 200
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' as key", "1 as part")
    got = results(conversation_repairs(table, spark.createDataFrame([(1,), (2,), (None,), (9,)], "conv_id bigint")))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Oh."))
    assert got[1] == (0, 1, 0, 0, 1, 2, "DKK", sha("user:Hi.\nassistant:Yes."))
    assert got[2] == (0, 0, 200, 0, 200, 402, "D" * 201, sha(""))
    assert got[9] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert conversation_repairs(table.limit(0), table.limit(0)).count() == 0
