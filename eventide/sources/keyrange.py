"""A table read split into key ranges across parallel readers.

``scan_by_key_range`` does it for any table that Spark can scan.  ``KeyRangeTable``
is the pattern for sources that Spark has no reader for, in the shape of a
partitioned JDBC read: ``numPartitions`` readers each take one slice of [lowerBound, upperBound] of an integer key; the first
slice also takes keys below the range and null keys, the last keys above
it, so every row is read exactly once whatever the bounds.  Readers run on
executors and pass rows on batch by batch.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from eventide.session import ship_package_code


class KeyRange(InputPartition):
    def __init__(self, index: int, lo: int | None, hi: int | None, with_nulls: bool):
        self.index, self.lo, self.hi, self.with_nulls = index, lo, hi, with_nulls


def key_ranges(lower: int, upper: int, n: int) -> list[KeyRange]:
    """``n`` consecutive ranges [lo, hi) covering all integers."""
    n = max(1, min(n, upper - lower + 1))
    step = (upper - lower + 1) / n
    cuts = [lower + round(i * step) for i in range(1, n)]
    bounds = [None, *cuts, None]
    return [KeyRange(i, bounds[i], bounds[i + 1], i == 0) for i in range(n)]


class KeyRangeReader(DataSourceReader):
    def __init__(self, schema, options):
        self.schema = schema
        self.path = options["path"]
        self.key = options["key"]
        self.lower = int(options["lowerBound"])
        self.upper = int(options["upperBound"])
        self.n = int(options.get("numPartitions", "1"))

    def partitions(self):
        return key_ranges(self.lower, self.upper, self.n)

    def read(self, partition: KeyRange):
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        field = pc.field(self.key)
        cond = None
        if partition.lo is not None:
            cond = field >= partition.lo
        if partition.hi is not None:
            upper = field < partition.hi
            cond = upper if cond is None else cond & upper
        if partition.with_nulls and cond is not None:
            cond = cond | field.is_null()
        names = [f.name for f in self.schema.fields]
        yield from ds.dataset(self.path, format="parquet").to_batches(columns=names, filter=cond)


class KeyRangeTable(DataSource):
    """``spark.read.format("keyrange")`` with options path, key, lowerBound,
    upperBound and numPartitions; the schema must be given."""

    @classmethod
    def name(cls) -> str:
        return "keyrange"

    def schema(self):
        raise ValueError("keyrange needs an explicit schema")

    def reader(self, schema):
        return KeyRangeReader(schema, self.options)


def scan_by_key_range(table: DataFrame, key: str, slices: int) -> DataFrame:
    """``table`` as the union of ``slices`` scans, each filtered to one range of the
    integer ``key``; the filters reach the source.  Null keys are in the first one."""
    low, high = table.agg(F.min(key), F.max(key)).first()
    if low is None:
        return table
    scans = []
    for part in key_ranges(low, high, slices):
        inside = F.lit(True)
        if part.lo is not None:
            inside &= F.col(key) >= part.lo
        if part.hi is not None:
            inside &= F.col(key) < part.hi
        scans.append(table.where(inside | F.col(key).isNull() if part.with_nulls else inside))
    return functools.reduce(DataFrame.unionAll, scans)


def read_by_key_range(spark: SparkSession, path: str, key: str, num_partitions: int,
                      schema=None, lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` with ``num_partitions`` readers,
    each over one range of the integer ``key``.  Missing bounds come from
    the key's minimum and maximum."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    if lower is None or upper is None:
        b = spark.read.parquet(path).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
        lower = b["lo"] if lower is None else lower
        upper = b["hi"] if upper is None else upper
    if lower is None:
        lower = upper = 0
    ship_package_code()
    spark.dataSource.register(KeyRangeTable)
    return (spark.read.format("keyrange").schema(schema).option("path", path).option("key", key)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions)).load())
