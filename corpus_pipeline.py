"""From raw documents to shards of training text.

Toxic documents go, one document of each near-duplicate group stays, documents
that repeat benchmark items go, sources are mixed to their target weights, and
the mix is dealt over shards.  Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` holds the tables, and returns a DataFrame; its output is written and
read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, mixing, sharding, simhash, toxicity
from eventide.llm.queries import SHINGLE_WORDS, toxicity_model
from eventide.llm.tables import stored
from eventide.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.remove_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs, SHINGLE_WORDS)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharding.with_shard(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_text),
    ("source_mixing", mixed_by_source),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
