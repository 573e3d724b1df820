"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is cut into two halves.  When two fingerprints differ in
at most three bits, one half differs in at most one, so deleting the right bit
from that half makes it equal on both sides.  Every fingerprint is indexed
under its 64 one-wildcard half variants, variants are matched by equality, and
matches are verified on all bits.

Inside a set of fingerprints that share a variant only a spanning tree of the
links is kept, never all pairs: what counts is which documents are connected.
Variants shared by very many fingerprints are split once more, by the
one-wildcard variants of quarters of the other half, which bounds every set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import component_roots
from eventide.llm.tables import free_name, stored, utf8
from eventide.session import ship_package_code

SEED = 42
# A half may differ in one bit, so the whole may differ in three at most.
MOST_BITS = 3
# Variants with more fingerprints than this are split further.
SPLIT_ABOVE = 10_000
# One in so many fingerprints is looked at to find such variants.
SAMPLE_ONE_IN = 64
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles, repeats included, as a signed 64-bit
    number: a bit is set if it is set in over half the shingle hashes.  A text
    shorter than a shingle counts as one; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])],
                          "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str | Column, shingle_words: int) -> Column:
    """Fingerprint of a text column as bigint; null counts as empty."""
    ship_package_code()

    @F.pandas_udf("bigint")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return computed(utf8(text))


def hexadecimal(number: Column) -> Column:
    """The 64 bits as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def _variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 keys: which bit of which half is the
    wildcard, and the half without that bit."""
    return (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("wild"))
            .selectExpr("fingerprint", "wild",
                        "if(wild < 32, fingerprint & 4294967295L, shiftrightunsigned(fingerprint, 32)) as half",
                        "if(wild < 32, shiftrightunsigned(fingerprint, 32), fingerprint & 4294967295L) as rest")
            .selectExpr("fingerprint", "rest",
                        "shiftleft(cast(wild as bigint), 32) | (half & ~shiftleft(1L, wild % 32)) as key"))


def _candidates(prints: DataFrame, split_above: int, sample_one_in: int) -> DataFrame:
    """``key``, ``part`` and ``fingerprint``: sets that hold every linked pair
    at least once.  ``part`` is -1 where the key alone keeps the set small."""
    variants = _variants(prints)
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(sample_one_in)) == 0)
    crowded = stored(_variants(sample).groupBy("key").count()
                     .where(F.col("count") * sample_one_in > split_above).select("key"))
    plain = variants.join(crowded, "key", "left_anti").selectExpr("key", "-1L as part", "fingerprint")
    split = (variants.join(crowded, "key", "left_semi")
             .select("key", "fingerprint", "rest", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("wild"))
             .selectExpr("key", "fingerprint", "wild",
                         "if(wild < 16, rest & 65535L, shiftrightunsigned(rest, 16)) as quarter")
             .selectExpr("key", "shiftleft(cast(wild as bigint), 16) | (quarter & ~shiftleft(1L, wild % 16)) as part",
                         "fingerprint"))
    return plain.unionAll(split)


def spanning_links(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected within ``prints`` (distinct
    fingerprints): one tree per connected set."""
    rest, left, right = prints, [], []
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= most_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(found.size, one))
                right.append(found)
                reached.extend(found)
    if not left:
        return prints[:0], prints[:0]
    return np.concatenate(left), np.concatenate(right)


def _links_in(rows: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    """Links inside each whole (key, part) of rows sorted by them."""
    key, part = rows["key"].to_numpy(), rows["part"].to_numpy()
    prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (part[1:] != part[:-1])]))
    sizes = np.diff(np.concatenate([starts, [len(rows)]]))
    # Fingerprints that agree on the deleted bit have equal halves and meet
    # under every bit of that half; the set under its first bit is enough.
    deleted = (key >> 32).astype(np.uint64)
    ones = np.add.reduceat((prints >> deleted) & np.uint64(1), starts)
    use = (sizes > 1) & (((ones > 0) & (ones < sizes)) | (deleted[starts] % np.uint64(32) == 0))
    starts, sizes = starts[use], sizes[use]
    pairs = starts[sizes == 2]
    near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= most_bits]
    left, right = [prints[near]], [prints[near + 1]]
    for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        a, b = spanning_links(prints[s:s + n], most_bits)
        left.append(a)
        right.append(b)
    return pd.DataFrame({"a": np.concatenate(left).view(np.int64), "b": np.concatenate(right).view(np.int64)})


def _links_of_sets(batches: Iterator[pd.DataFrame], most_bits: int) -> Iterator[pd.DataFrame]:
    """A set may run on over several batches: its rows wait for the rest."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        if len(rows):
            ends = (rows["key"] != rows["key"].iat[-1]) | (rows["part"] != rows["part"].iat[-1])
            whole = int(np.flatnonzero(ends.to_numpy())[-1]) + 1 if ends.any() else 0
            if whole:
                yield _links_in(rows.iloc[:whole], most_bits)
            waiting = rows.iloc[whole:]
    if waiting is not None and len(waiting):
        yield _links_in(waiting, most_bits)


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS, split_above: int = SPLIT_ABOVE,
                      sample_one_in: int = SAMPLE_ONE_IN) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``most_bits``
    apart, enough to connect all that are connected."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    ship_package_code()
    found = (_candidates(prints, split_above, sample_one_in).repartition("key", "part")
             .sortWithinPartitions("key", "part")
             .mapInPandas(lambda batches: _links_of_sets(batches, most_bits), "a bigint, b bigint"))
    return found.distinct()


def _rooted(distinct: DataFrame, most_bits: int, **limits: int) -> DataFrame:
    """Adds to each distinct fingerprint the ``root`` of its component."""
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), most_bits, **limits))
    return (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("root", F.coalesce("root", "fingerprint")))


def near_duplicate_groups(documents: DataFrame, shingle_words: int, most_bits: int = MOST_BITS,
                          **limits: int) -> DataFrame:
    """For every row: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``,
    the smallest id among the documents reachable over links.

    Rows without text have fingerprint zero and are linked like any other.
    Repeated rows share a component.  A row without an id belongs to its
    component but does not name it; if no row has one, the name is null."""
    prints = stored(documents.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    rooted = stored(_rooted(distinct, most_bits, **limits))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int, most_bits: int = MOST_BITS,
                       **limits: int) -> DataFrame:
    """One row of each near-duplicate component, with all its columns: the one
    with the smallest id (rows without an id come last), then the smallest text
    hash.  Rows that repeat both count once."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))
    prints = documents.select(row.alias("row"), fingerprint_column("text", shingle_words).alias("fingerprint"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("row").alias("row")))
    name = free_name(documents, "row")
    kept = _rooted(distinct, most_bits, **limits).groupBy("root").agg(F.min("row").alias(name)).select(name)
    return documents.withColumn(name, row).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)
