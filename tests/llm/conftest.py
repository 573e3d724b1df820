import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, lang[, source]]) rows."""
    def build(rows):
        full = [(r + (None, None, None))[:4] for r in map(tuple, rows)]
        return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None) for r in full], DOCUMENT)
    return build
