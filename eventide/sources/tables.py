"""Loading the event tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder.  Reading through ``spark.read.parquet`` keeps column pruning and
filter push-down in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_single_file(df: DataFrame) -> DataFrame:
    """Deals out the rows of a scan that is one task as a whole (a single file
    that Spark cannot split), so the parse after it uses every core.  Scans of
    two tasks or more are never shuffled."""
    alone = df.rdd.getNumPartitions() == 1
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if alone else df
