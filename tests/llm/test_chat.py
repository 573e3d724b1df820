import random

from hypothesis import given
from hypothesis import strategies as st

from eventide.llm import chat

# Texts made up to contain the template's own control strings.
pieces = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "s>", "INST]", "/", "é", "\n", "a"]),
                  max_size=9).map("".join)


@given(st.lists(st.tuples(pieces, pieces), max_size=5))
def test_turns_come_back_and_texts_stay_inside_their_spans(turns):
    formatted, spans, rewrites = chat.turn_spans(turns)
    assert not rewrites and chat.read_back(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for _, _, a, b in spans] == [text for _, text in turns]
    assert "".join(formatted[a:b] for a, b, _, _ in spans) == formatted


def test_other_templates_are_located_and_rewriting_is_noticed():
    plain = lambda turns: "Chat\n" + "".join(f"{r}: {t.strip()}\n" for r, t in turns)
    turns = [("user", " Hi "), ("assistant", "Hello you")]
    formatted, spans, rewrites = chat.turn_spans(turns, plain)
    assert not rewrites and [formatted[a:b] for _, _, a, b in spans] == ["Hi", "Hello you"]
    # Keeps only the newest assistant text, as templates that drop old reasoning do.
    forgets = lambda turns: "".join(f"{r}:{t if r == 'user' or i == len(turns) - 1 else '...'};"
                                    for i, (r, t) in enumerate(turns))
    assert chat.turn_spans([*turns, ("user", "more")], forgets)[2]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, None, None, None), (1, 2, "assistant", "b"),
            (2, 5, "user", ""), (None, 1, "user", "lost")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: chat.read_back(r["formatted"]) for r in chat.format_conversations(table).collect()}
    assert got == {1: [("", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")], 2: [("user", "")],
                   None: [("user", "lost")]}
    assert chat.format_conversations(table.where("false")).count() == 0
