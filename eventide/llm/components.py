"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of
    ``links`` (columns ``a``, ``b``, any order and repeats allowed) that is not
    itself a root.

    Each pass hangs every node's neighbours onto the smallest one it knows:
    first the larger neighbours, then the smaller ones.  The links turn into
    stars around the roots in a number of passes that grows with the logarithm
    of the longest chain.  Minima are pre-aggregated, and the joins that follow
    can be split where a node has very many neighbours."""
    links = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _signature(links)
    while seen[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
                       .unionAll(least.select("a", F.col("low").alias("b")))
                       .distinct())
        now = _signature(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
