"""Queries that apply the text operators to the tables of a data folder.

Each takes a session and the folder, covers whole tables, and names every row
by its id.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (chat, conversation_repair, decontamination, html, language_model, lines, mixing, quality,
                          quality_classifier, sharding, simhash, token_alignment, toxicity)
from eventide.session import ship_package_code
from eventide.sources.tables import read_table

# SimHash shingles, in words.
SHINGLE_WORDS = 3


def in_fold(folds: int, remainder: int) -> Column:
    """Whether a document's id falls into one of several fixed folds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == remainder


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html.extract_text(read_table(spark, data_dir, "pages"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier, trained without the held-out fifth of the documents."""
    return toxicity.fit(documents, labels.where(~in_fold(5, 0)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was kept from training."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(documents, model).select(
        "doc_id", F.coalesce(in_fold(5, 0), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judged(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model trained without the
    held-out seventh."""
    documents = read_table(spark, data_dir, "documents")
    model = language_model.fit(documents.where(~in_fold(7, 2)))
    return language_model.score_documents(documents, model).select(
        "doc_id", F.coalesce(in_fold(7, 2), F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and digests what the formatted strings hold: the
    turns read back from them, and the assistant texts under the loss mask."""
    ship_package_code()

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def digests(formatted: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for whole, begin, end in zip(formatted, starts, ends):
            turns = chat.read_back(whole)
            loss = "".join(chat.unescape(whole[a:b]) for (role, _), a, b in zip(turns, begin, end) if role == "assistant")
            rows.append((len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss),
                         digest(loss), len(whole)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    made = chat.format_conversations(conversations)
    return made.select("conv_id", digests("formatted", "text_starts", "text_ends").alias("d"),
                       "rewrites_history").select("conv_id", "d.*", "rewrites_history")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat benchmark items, and how much of them."""
    found = decontamination.find_overlaps(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    items = F.array_sort("found.items")
    return found.select("doc_id", "found.n_words", decontamination.hit_words(F.col("found")).alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
                        F.col("found.longest").alias("longest_hit"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in the shard of every document; shards are balanced by bytes."""
    placed = sharding.assign_positions(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot", "map_version")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), SHINGLE_WORDS).select(
        "doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return lines.remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "removed_chunks")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was kept from training."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality_classifier.fit(documents, labels.where(~in_fold(3, 1)))
    return quality_classifier.score_documents(documents, model).select(
        "doc_id", F.coalesce(in_fold(3, 1), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with the turns of each of ``conversations``, the cheapest edits
    that repair them, and a digest of the repaired turns.  Conversations without
    turns need no edits."""
    plans, kept = conversation_repair.plan_repairs(turns)
    digests = conversation_repair.digests(conversation_repair.repaired_turns(turns, kept))
    by_id = lambda df: df.withColumn("c", F.struct("conv_id")).drop("conv_id")
    found = (by_id(conversations.select("conv_id").distinct()).join(by_id(plans), "c", "left")
             .join(by_id(digests), "c", "left"))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("c.conv_id", *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def tokenizer_agreement(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    return token_alignment.agreement(read_table(spark, data_dir, "documents"),
                                     tokenizer_dir or os.environ["TOKENIZER_DIR"])
