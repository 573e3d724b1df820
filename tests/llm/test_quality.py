import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm import quality


def _brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {p for i, w in enumerate(windows) if seen[w] > 1 for p in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_brute_force(documents):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "x " * 9, "x " * 8, "\n\na\r\na\n \na\nb", "é<&> 𝄞 x y"]
    for _ in range(60):
        part = " ".join(rng.choices("abcdef", k=rng.randrange(1, 14)))
        rest = " ".join(rng.choices(["g", "h", "i\n", "j", "k#"], k=rng.randrange(0, 30)))
        texts.append(rng.choice([" ", "\n", "  "]).join([part, rest, part, rest[:20], part][:rng.randrange(1, 6)]))
    got = quality.measures(documents(enumerate(texts))).collect()
    for r in got:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == \
            _brute(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_thresholds_follow_language_and_source(documents):
    rng = random.Random(7)

    def prose(k, mark=""):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) + mark for _ in range(k))

    rows = [(i, prose(60), "en", "web") for i in range(300)]
    rows += [(1000 + i, prose(60, "|"), "en", "tables") for i in range(300)]
    rows += [(2000, prose(60, "|"), "en", "web"), (2001, prose(60), None, None), (2002, prose(5), "en", "web"),
             (2003, None, "en", "web"), (2004, prose(10) + " " + "word " * 50, "en", "web")]
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judged(documents(rows)).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (False, True) for i in [*range(300), *range(1000, 1300), 2001])
    assert got[2000] == (False, False)
    assert all(got[i] == (True, False) for i in (2002, 2003, 2004))


def test_limits_follow_groups_where_most_documents_measure_zero(documents):
    rng = random.Random(8)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(6))

    def page(repeated):
        own = [line() for _ in range(10 - repeated)]
        return "\n".join([*own, *own[:repeated]])

    # One page in four of the forum quotes its own lines; in the news hardly any does.
    rows = [(i, page(2 if i % 4 == 0 else 0), "en", "forum") for i in range(400)]
    rows += [(1000 + i, page(2 if i == 0 else 0), "en", "news") for i in range(400)]
    limits = {r["source"]: r["high_dup_line_share"] for r in
              quality.thresholds(quality.measures(documents(rows))).collect()}
    assert limits["news"] < 0.2 < limits["forum"]


def test_empty_table(documents):
    assert quality.judged(documents([])).count() == 0


def test_no_python_in_the_plan(documents):
    plan = quality.judged(documents([(1, "a b")])).withColumn("x", F.lit(1))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
