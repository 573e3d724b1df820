"""Chat formatting around templates that are black boxes.

A template is any function from turns to one string.  It is called on longer and
longer beginnings of a conversation: what a call adds at the end of the previous
output is the span of the newest turn.  If the previous output is not a
beginning of the new one, the template rewrites history and spans cannot be
trusted.  Where a turn's text lies inside its span is found by rendering
the turn once more with a single unusual character as its text.

The texts of assistant turns make up the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import ship_package_code

Turn = tuple[str, str]      # role, text

# Control strings of the built-in template.
BEGIN, END, OPEN, CLOSE = "<s>", "</s>", "[INST]", "[/INST]"

_CONTROL = re.compile(r"<(?=/?s>)|\[(?=/?INST\])|\\")
_BROKEN = re.compile(r"\\\\|<\\|\[\\")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)
_PROBE = "\ue000"


def escape(text: str) -> str:
    """A backslash inside each control string breaks it; backslashes double."""
    return _CONTROL.sub(lambda m: m[0] + "\\" if m[0] != "\\" else "\\\\", text)


def unescape(text: str) -> str:
    return _BROKEN.sub(lambda m: m[0][:-1] if m[0] != "\\\\" else "\\", text)


def render(turns: Sequence[Turn]) -> str:
    """The built-in template: role and text of each turn between markers."""
    return "".join(f"{BEGIN}{escape(role)}{OPEN}{escape(text)}{CLOSE}{END}" for role, text in turns)


def read_back(formatted: str) -> list[Turn]:
    """The turns of a string made by ``render``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def turn_spans(turns: Sequence[Turn], template: Callable[[Sequence[Turn]], str] = render) -> tuple:
    """The formatted conversation, per turn where its span and its text start and
    end, and whether the template rewrites history."""
    before, rewrites = template([]), False
    spans = []
    for at in range(len(turns)):
        after = template(turns[:at + 1])
        rewrites |= not after.startswith(before)
        probe = template([*turns[:at], (turns[at][0], _PROBE)])
        text = probe.find(_PROBE, len(before))
        tail = len(probe) - text - 1
        spans.append((len(before), len(after), text, max(text, len(after) - tail)) if text >= 0
                     else (len(before), len(after), len(after), len(after)))
        before = after
    return before, spans, rewrites


FORMATTED = ("formatted string, roles array<string>, span_starts array<int>, span_ends array<int>, "
             "text_starts array<int>, text_ends array<int>, rewrites_history boolean")


def format_conversations(conversations: DataFrame, template: Callable[[Sequence[Turn]], str] = render) -> DataFrame:
    """One row per ``conv_id``: the formatted string, the roles, the spans of turns
    and of their texts (in code points) and whether the template rewrites history.

    Turns come in the order of ``turn``, those without a number first; turns with
    equal numbers are ordered by role and text, and repeated rows stay.  Null
    roles and texts count as empty.  Rows without ``conv_id`` form one
    conversation."""
    ship_package_code()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf(FORMATTED)
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for role, text in zip(roles, texts):
            whole, spans, rewrites = turn_spans(list(zip(role, text)), template)
            rows.append((whole, list(role), *([s[i] for s in spans] for i in range(4)), rewrites))
        return pd.DataFrame(rows, columns=[f.split()[0] for f in FORMATTED.split(", ")])

    made = grouped.select("conv_id", formatted(F.col("turns.role"), F.col("turns.text")).alias("f"))
    return made.select("conv_id", "f.*")
