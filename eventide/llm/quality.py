"""Quality rules with adaptive thresholds, in DataFrame operations only.

Each document is measured: words, characters per word, symbols per word, share
of repeated lines and share of words in repeated passages.  Quantile sketches of
the measures are built per language and source.  Groups with few documents use
the merged sketches of their language, and small languages those of the whole
table.  A document fails a rule when its measure lies further from its group's
median than several times the distance between the median and the lower tail;
the lower tail is used because junk piles up in the upper one.  Where most
documents have none of what a rule measures there is no lower tail.  There the
limit is a multiple of the group's usual level: a quantile of the values above
zero, times the share of documents that have one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored

WINDOW_WORDS = 8
LEAST_WORDS = 20
# Share of words in repeated windows above which a document always fails.
MOST_REPEATED = 0.30
# A group needs this many documents to set its own thresholds.
LEAST_DOCUMENTS = 200
TAIL = 0.10
TIMES = 4
# A measure that is mostly zero may reach this many times its usual level.
LEVEL_TIMES = 10

_SPACE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """``measure`` may exceed the median by TIMES the spread, and with ``both``
    fall below it by as much.  ``rank`` picks the usual value above zero.
    ``least_room`` only keeps equal documents within limits that coincide."""

    measure: str
    least_room: float
    both: bool = False
    rank: float = 0.5


RULES = (
    Rule("chars_per_word", 0.01, both=True),
    # Values above zero are tables or, far higher, noise; the rank keeps to the first.
    Rule("symbols_per_word", 0.001, rank=0.25),
    Rule("dup_line_share", 0.001),
    Rule("repeat_share", 0.001),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once per row even where ``use``
    refers to it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(hashes: Column, window: int) -> Column:
    """Words that lie in windows of ``window`` words found at least twice."""
    def covered(places: Column) -> Column:
        # Places in order: each adds what the next one does not cover.
        steps = F.transform(places, lambda p, i: F.when(i + 1 < F.size(places),
                                                        F.least(F.lit(window), F.get(places, i + 1) - p))
                            .otherwise(F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def twice(pairs: Column) -> Column:
        same = lambda p, other: F.coalesce(F.get(pairs, other)["h"] == p["h"], F.lit(False))
        kept = F.filter(pairs, lambda p, i: same(p, i + 1) | ((i > 0) & same(p, F.greatest(i - 1, F.lit(0)))))
        return _let(F.array_sort(F.transform(kept, lambda p: p["at"])), covered)

    def of_windows(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(
            _let(pairs, twice))

    def of_hashes(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(h) - (window - 1)), lambda i: F.xxhash64(F.slice(h, i, window)))
        return _let(windows, of_windows)

    return F.when(F.size(hashes) <= window, F.lit(0).cast("bigint")).otherwise(_let(hashes, of_hashes))


def measures(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``lang``, ``source``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` over the whole text,
    and the rates the rules use.  A null text has no words.  Windows are compared
    by 64-bit hashes."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = documents.select(
        "doc_id", "lang", "source", text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    counted = words.select(
        "doc_id", "lang", "source", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("all"),
                                       F.size(F.array_distinct(x)).cast("bigint").alias("distinct"))).alias("lines"),
        _repeated_words(F.transform("words", lambda w: F.xxhash64(w)), WINDOW_WORDS).alias("n_repeat_words"))
    rate = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counted.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols",
        (F.col("lines.all") - F.col("lines.distinct")).alias("n_dup_lines"), "n_repeat_words",
        rate(F.col("word_chars"), F.col("n_words")).alias("chars_per_word"),
        rate(F.col("n_symbols"), F.col("n_words")).alias("symbols_per_word"),
        rate(F.col("lines.all") - F.col("lines.distinct"), F.col("lines.all")).alias("dup_line_share"),
        rate(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_share"))


def thresholds(measured: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``low_*`` and ``high_*`` of every rule for each ``lang`` and ``source``."""
    above = {f"{r.measure}_above_zero": F.when(F.col(r.measure) > 0, F.col(r.measure)) for r in RULES}
    sketched = {r.measure: F.col(r.measure) for r in RULES} | above
    names = list(sketched)
    merged = lambda df, *keys: df.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names])
    groups = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c).alias(m) for m, c in sketched.items()])
    groups = stored(groups)
    languages = merged(groups, "lang").select(F.col("lang").alias("of"), F.struct("n", *names).alias("by_lang"))
    whole = merged(groups).select(F.struct("n", *names).alias("by_all"))
    chosen = (groups.join(languages, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(whole))
             .select("lang", "source", F.when(F.col("n") >= least_documents, F.struct("n", *names))
                     .when(F.col("by_lang.n") >= least_documents, F.col("by_lang"))
                     .otherwise(F.col("by_all")).alias("s")))
    limits = []
    for rule in RULES:
        at = lambda rank, m=rule.measure: F.kll_sketch_get_quantile_double(F.col("s")[m], F.lit(rank))
        positive = F.col("s")[f"{rule.measure}_above_zero"]
        some = F.coalesce(F.kll_sketch_get_n_double(positive), F.lit(0))
        level = F.when(some > 0, F.kll_sketch_get_quantile_double(positive, F.lit(rule.rank)) * some / F.col("s.n"))
        room = F.greatest(F.lit(rule.least_room), F.when(at(0.5) == 0, level * LEVEL_TIMES)
                          .otherwise((at(0.5) - at(TAIL)) * TIMES))
        limits.append((at(0.5) + room).alias(f"high_{rule.measure}"))
        limits.append((at(0.5) - room if rule.both else F.lit(float("-inf"))).alias(f"low_{rule.measure}"))
    return chosen.select("lang", "source", *limits)


def judged(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The measures of every row with ``base_failed`` (too few words, or too many
    in repeated passages) and ``kept``: not failed, and within all thresholds of
    the row's language and source.  Null languages and sources are groups like
    any other."""
    measured = stored(measures(documents))
    limits = thresholds(measured, least_documents).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * MOST_REPEATED))
    within = F.lit(True)
    for rule in RULES:
        within &= F.col(rule.measure).between(F.col(f"low_{rule.measure}"), F.col(f"high_{rule.measure}"))
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                           & F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select(*measured.columns, failed.alias("base_failed"), (~failed & within).alias("kept"))
