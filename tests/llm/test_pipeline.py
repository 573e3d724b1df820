import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import queries


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    """Invented tables with odd rows: no text, no id, repeated rows, short and long texts."""
    folder = str(tmp_path_factory.mktemp("tables"))
    prose = lambda i, n: " ".join(f"w{i * 7919 % 997}x{k * (i + 3) % 101}" for k in range(n))
    rows = [(i, prose(i, 40 + i), "en", f"s{i % 3}") for i in range(60)]
    rows += [(60, prose(1, 41), "en", "s0"), (61, None, None, None), (62, "", "en", "s1"), (61, None, None, None),
             (None, prose(80, 50), "de", None), (63, prose(90, 30_000), "en", "s2")]
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(40)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(5, 45)), (2, None)], "item_id bigint, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_odd_rows(spark, tables, name, stage):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    extra = documents.withColumns({c: F.lit(c) for c in ("score", "row", "found", "place", "size", "slot", "copy")})
    out = stage(spark, extra, tables)
    added = ["shard"] if name == "sharding" else []
    assert out.columns == [*extra.columns, *added]
    assert {r["score"] for r in out.collect()} == {"score"}
    assert stage(spark, extra.where("false"), tables).count() == 0


def test_pipeline_removes_copies_and_benchmark_text(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    unique = corpus_pipeline.without_near_duplicates(spark, documents, tables)
    clean = corpus_pipeline.without_benchmark_text(spark, unique, tables)
    left = {r["doc_id"] for r in clean.collect()}
    assert 60 not in left and 5 not in left and {1, 2, 63} <= left
    assert corpus_pipeline.run(spark, tables).columns == [*documents.columns, "shard"]


def test_columns_of_the_document_queries(spark, tables):
    want = {
        queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
        queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
        queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                                  "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
        queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                       "train_tokens bigint, base_score double, score double",
        queries.benchmark_overlap: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, "
                                   "items_sha256 string, contaminated boolean",
        queries.shard_assignment: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
                                  "grown_shard int",
        queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
        queries.text_without_repeats: "doc_id bigint, text string, removed_chunks int",
    }
    rows = spark.read.parquet(f"{tables}/documents.parquet").count()
    for query, columns in want.items():
        out = query(spark, tables)
        names = columns.count(",") + 1
        assert ", ".join(f"{c} {t}" for c, t in out.dtypes[:names]) == columns
        assert out.count() == rows, query.__name__
