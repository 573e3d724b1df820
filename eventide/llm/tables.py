"""Helpers shared by the text operators: intermediate tables and text columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_root


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, in the folder all executors share."""
    return f"{ensure_checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.  Later steps start
    from the files, so a lost executor costs only its own tasks."""
    path = shared_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes; null becomes the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(bytearray()))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def shuffled_place(documents: DataFrame) -> Column:
    """A row's place in a fixed random order: a hash of its id and text, so
    reruns agree."""
    return F.xxhash64(F.lit(17), "doc_id", F.coalesce("text", F.lit("")))


def place_slice(place: Column, rows: int) -> Column:
    """Equal slices of the 64-bit range of ``place``, in its order, with about
    20,000 of ``rows`` in each and never fewer than 64 slices."""
    bits = max(6, min(30, (rows // 20_000).bit_length()))
    return F.shiftright(place, 64 - bits)


def hashed_sample(df: DataFrame, rows: int, most: int, *key: str) -> DataFrame:
    """About ``most`` of the ``rows`` rows of ``df``, never more, chosen by a hash of
    ``key``.  Other rows are left out where they lie, so what meets in one place
    does not grow with the table."""
    place = F.pmod(F.xxhash64(F.lit(29), *key), F.lit(1 << 40))
    near = df if rows <= most else df.where(place < int((1 << 40) * most / rows))
    return near.orderBy(place, *key).limit(most)
