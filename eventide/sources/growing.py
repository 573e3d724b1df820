"""A stream source over a log of Parquet files that keeps growing.

Spark's own file stream takes whole new files and keeps a list of all it has seen.
This source keeps one position, however long the log: the last file, by time of
change and name, and the rows taken from it.  So a file that was rewritten with more rows at its
end goes on where it stopped, and a batch is cut into slices of row groups that
several readers take at once.  Files must not change otherwise, nor arrive with
a time of change before that of files already read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.session import shared_path, ship_package_code


class Slice(InputPartition):
    """Rows ``skip`` to ``skip + take`` of some consecutive row groups of a file."""

    def __init__(self, path: str, groups: list[int], skip: int, take: int):
        self.path, self.groups, self.skip, self.take = path, groups, skip, take


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


def slices(path: str, group_rows: list[int], first: int, end: int, rows_per_reader: int) -> list[Slice]:
    """Rows ``first`` to ``end`` of a file in slices of about ``rows_per_reader``,
    cut where row groups end; only a group larger than that is shared."""
    found, start = [], 0
    for group, rows in enumerate(group_rows):
        low, high = max(first, start), min(end, start + rows)
        while low < high:
            room = rows_per_reader - found[-1].take if found and found[-1].groups[-1] == group - 1 else 0
            if room >= high - low and low == start:
                found[-1].groups.append(group)
                found[-1].take += high - low
                low = high
            else:
                take = min(rows_per_reader, high - low)
                found.append(Slice(path, [group], low - start, take))
                low += take
        start += rows
    return found


class GrowingLogReader(DataSourceStreamReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema, self.path = schema, options["path"]
        self.rows_per_reader = int(options.get("rowsPerReader", "1000000"))

    def _files(self) -> list[tuple[int, str]]:
        """(time of change, path) of every file, in that order."""
        system, root = file_system(self.path)
        info = system.get_file_info(root)
        found = [info] if info.is_file else system.get_file_info(pafs.FileSelector(root, recursive=True))
        return sorted((f.mtime_ns or 0, f.path) for f in found if f.is_file and not f.base_name.startswith(("_", ".")))

    def _groups(self, path: str) -> list[int]:
        with file_system(self.path)[0].open_input_file(path) as file:
            about = pq.ParquetFile(file).metadata
            return [about.row_group(i).num_rows for i in range(about.num_row_groups)]

    def initialOffset(self) -> dict:
        return {"time": -1, "file": "", "rows": 0}

    def latestOffset(self) -> dict:
        files = self._files()
        if not files:
            return self.initialOffset()
        time, path = files[-1]
        return {"time": time, "file": path, "rows": sum(self._groups(path))}

    def partitions(self, start: dict, end: dict) -> list[Slice]:
        found = []
        for time, path in self._files():
            last = path == end["file"]
            if path != start["file"] and (time, path) <= (start["time"], start["file"]):
                continue
            if not last and (time, path) > (end["time"], end["file"]):
                continue
            groups = self._groups(path)
            found += slices(path, groups, start["rows"] if path == start["file"] else 0,
                            end["rows"] if last else sum(groups), self.rows_per_reader)
        return found

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        target, skip, take = to_arrow_schema(self.schema), partition.skip, partition.take
        with file_system(self.path)[0].open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(row_groups=partition.groups, columns=target.names):
                rows = batch.slice(skip, take)
                skip, take = max(0, skip - batch.num_rows), take - rows.num_rows
                if rows.num_rows:
                    yield from pa.Table.from_batches([rows]).select(target.names).cast(target).to_batches()
                if not take:
                    return


class GrowingLog(DataSource):
    """``spark.readStream.format("growinglog")`` with the options path and
    rowsPerReader; the schema must be given."""

    @classmethod
    def name(cls) -> str:
        return "growinglog"

    def schema(self):
        raise ValueError("growinglog needs an explicit schema")

    def streamReader(self, schema: StructType) -> GrowingLogReader:
        return GrowingLogReader(schema, self.options)


def follow(spark: SparkSession, path: str, schema: StructType, rows_per_reader: int = 1_000_000) -> DataFrame:
    """The rows of the Parquet file or folder ``path`` as a stream, with those added later."""
    ship_package_code()
    spark.dataSource.register(GrowingLog)
    return (spark.readStream.format("growinglog").schema(schema).option("path", shared_path(spark, path))
            .option("rowsPerReader", str(rows_per_reader)).load())
