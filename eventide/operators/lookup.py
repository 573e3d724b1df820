"""Lookups against an external key-value store from inside tasks.

Used where a dimension cannot be scanned as a table and must be asked key
by key.  A store is opened once per task and closed at its end; requests
go out per batch of distinct keys, never per row.
"""

from __future__ import annotations

import bisect
import itertools
import queue
import threading
import time
from collections import OrderedDict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventide.session import ship_package_code
from eventide.sources.growing import file_system


def write_key_store(df: DataFrame, path: str, key: str, rows_per_group: int = 20_000) -> None:
    """Write ``df`` as a store for lookups by ``key``: sorted, in small row groups, so that a
    request reads little."""
    (df.repartitionByRange(key).sortWithinPartitions(key)
     .write.option("parquet.block.row.count.limit", str(rows_per_group)).parquet(path))


class ParquetKeyStore:
    """A key-value store over a Parquet dataset.  The smallest and largest key of every
    row group are read once; a request then finds the groups that can hold its
    keys by binary search and reads only those.  Of a store that is sorted by key that is
    one group per key at most.  The last few groups stay in memory, so requests in
    the order of the keys read each group once."""

    def __init__(self, path: str, key: str, value: str):
        self.path, self.key, self.value = path, key, value
        self._groups: list[tuple] = []
        self.groups_read = 0

    def open(self) -> None:
        system, root = file_system(self.path)
        info = system.get_file_info(root)
        files = [info] if info.is_file else system.get_file_info(pafs.FileSelector(root, recursive=True))
        for path in sorted(f.path for f in files if f.is_file and not f.base_name.startswith(("_", "."))):
            with system.open_input_file(path) as file:
                about = pq.ParquetFile(file).metadata
            column = about.schema.names.index(self.key)
            for group in range(about.num_row_groups):
                known = about.row_group(group).column(column).statistics
                bounds = (known.min, known.max) if known is not None and known.has_min_max else None
                self._groups.append((path, group, bounds))
        self._unbounded = [n for n, (_, _, bounds) in enumerate(self._groups) if bounds is None]
        self._bounded = sorted((*bounds, n) for n, (_, _, bounds) in enumerate(self._groups) if bounds is not None)
        self._lows = [low for low, _, _ in self._bounded]
        # The largest key of each group and all before it: where the search for a key may end.
        self._highs = list(itertools.accumulate((high for _, high, _ in self._bounded), max))

        self._system, self._held, self._reading = system, {}, threading.Lock()

    def _read(self, number: int) -> dict:
        rows = self._held.get(number)
        if rows is not None:
            return rows
        with self._reading:  # Requests that overlap read a group once.
            if number in self._held:
                return self._held[number]
            self.groups_read += 1
            path, group, _ = self._groups[number]
            with self._system.open_input_file(path) as file:
                table = pq.ParquetFile(file).read_row_group(group, columns=[self.key, self.value])
            rows = dict(zip(table.column(self.key).to_pylist(), table.column(self.value).to_pylist()))
            if len(self._held) == 4:
                del self._held[next(iter(self._held))]
            self._held[number] = rows
        return rows

    def _may_hold(self, key) -> list[int]:
        found, at = list(self._unbounded), bisect.bisect_right(self._lows, key)
        while at and self._highs[at - 1] >= key:
            at -= 1
            _, high, number = self._bounded[at]
            if high >= key:
                found.append(number)
        return found

    def get_many(self, keys: list) -> dict:
        wanted, out = {}, {}
        for key in set(keys):
            for number in self._may_hold(key):
                wanted.setdefault(number, []).append(key)
        for number in sorted(wanted):
            group = self._read(number)
            out |= {k: group[k] for k in wanted[number] if k in group}
        return out

    def close(self) -> None:
        self._groups = []


class ExpiringCache:
    """At most ``capacity`` entries, each dropped ``ttl_s`` seconds after it
    was written; the least recently written entry goes first when full."""

    def __init__(self, capacity: int, ttl_s: float, clock: Callable[[], float] = time.monotonic):
        self.capacity, self.ttl_s, self.clock = capacity, ttl_s, clock
        self._data: OrderedDict = OrderedDict()

    def get(self, key):
        hit = self._data.get(key)
        if hit is None:
            return False, None
        written, value = hit
        if self.clock() - written > self.ttl_s:
            del self._data[key]
            return False, None
        return True, value

    def put(self, key, value) -> None:
        self._data.pop(key, None)
        self._data[key] = (self.clock(), value)
        while len(self._data) > self.capacity:
            self._data.popitem(last=False)

    def __len__(self) -> int:
        return len(self._data)


def _out_schema(df: DataFrame, out_col: str) -> T.StructType:
    return T.StructType(list(df.schema.fields) + [T.StructField(out_col, T.StringType())])


def _with_values(batch: pa.RecordBatch, keys: list, found: dict, out_col: str, default: str) -> pa.RecordBatch:
    """The batch as it came, with the value found for each row's key."""
    values = [found.get(k) for k in keys]
    column = pa.array([default if v is None else v for v in values], pa.string())
    return pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, out_col])


def cached_lookup(df: DataFrame, key_col: str, out_col: str, store_factory: Callable[[], object],
                  capacity: int = 1000, ttl_s: float = 600.0, default: str = "") -> DataFrame:
    """Add ``out_col`` looked up by ``key_col`` through a per-task bounded,
    expiring cache in front of the store.  Misses of a batch go to the store
    in one request.  A null key, a miss or a null value gives ``default``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = store_factory()
        store.open()
        cache = ExpiringCache(capacity, ttl_s)
        try:
            for batch in batches:
                keys = batch.column(key_col).to_pylist()
                found, missing = {}, []
                for k in dict.fromkeys(keys):
                    if k is None:
                        continue
                    hit, v = cache.get(k)
                    if hit:
                        found[k] = v
                    else:
                        missing.append(k)
                fetched = store.get_many(missing)
                for k in missing:
                    found[k] = fetched.get(k)
                    cache.put(k, found[k])
                yield _with_values(batch, keys, found, out_col, default)
        finally:
            store.close()

    ship_package_code()
    return df.mapInArrow(run, _out_schema(df, out_col))


def answers(keys: Iterable, ask: Callable, in_flight: int, timeout_s: float) -> Iterator[tuple]:
    """(key, answer) of every distinct key, as answers come in.  At most ``in_flight``
    requests are under way; as soon as one ends the next starts, so a slow one
    holds up no other.  After ``timeout_s`` a request counts as unanswered (None).

    Each of ``in_flight`` threads asks for one key after the other.  One whose request
    takes too long is given up, and a new thread takes its place."""
    done: queue.SimpleQueue = queue.SimpleQueue()
    waiting, started, lock = iter(keys), {}, threading.Lock()
    ended = object()

    def work() -> None:
        while True:
            with lock:
                key = next(waiting, ended)
                if key is not ended:
                    started[key] = time.monotonic()
            if key is ended:
                done.put((ended, None, None))
                return
            answer = problem = None
            try:
                answer = ask(key)
            except Exception as raised:
                problem = raised
            with lock:
                began = started.pop(key, None)
            if began is None:
                return
            late = time.monotonic() - began > timeout_s
            done.put((key, None, None) if late else (key, answer, problem))

    def start() -> None:
        threading.Thread(target=work, daemon=True).start()

    at_work = in_flight
    for _ in range(in_flight):
        start()
    try:
        while at_work:
            with lock:
                oldest, began = next(iter(started.items()), (ended, time.monotonic()))
                left = began + timeout_s - time.monotonic()
                if left <= 0 and oldest is not ended:
                    del started[oldest]
            if left <= 0 and oldest is not ended:
                start()
                yield oldest, None
                continue
            try:
                key, answer, problem = done.get(timeout=max(left, 0.001))
            except queue.Empty:
                continue
            if key is ended:
                at_work -= 1
                continue
            if problem is not None:
                raise problem
            yield key, answer
    finally:
        with lock:
            waiting = iter(())


def bounded_async_lookup(df: DataFrame, key_col: str, out_col: str,
                         store_factory: Callable[[], object], in_flight: int = 2,
                         timeout_s: float = 1.0, default: str = "") -> DataFrame:
    """Add ``out_col`` with one request per distinct key of a batch, at most
    ``in_flight`` under way at once per task (see ``answers``).  Rows keep their order.  A
    request slower than ``timeout_s``, a miss or a null gives ``default``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = store_factory()
        store.open()
        try:
            for batch in batches:
                rows = batch.column(key_col).to_pylist()
                keys = [k for k in dict.fromkeys(rows) if k is not None]
                found = dict(answers(keys, lambda k: store.get_many([k]).get(k), in_flight, timeout_s))
                yield _with_values(batch, rows, found, out_col, default)
        finally:
            store.close()

    ship_package_code()
    return df.mapInArrow(run, _out_schema(df, out_col))


class HttpReverseGeocoder:
    """Reverse geocoding over HTTP, one request per "lon,lat" key.

    ``url`` is a template with ``{location}`` (and any fixed parameters such
    as an API key); the reply is JSON with
    ``regeocode.addressComponent.{province, city, district}``.  A failed
    request, a non-200 reply or missing fields give None.  Without a URL no
    request is made and every key misses."""

    def __init__(self, url: str | None, timeout_s: float = 1.0):
        self.url, self.timeout_s = url, timeout_s

    def open(self) -> None:
        pass

    def get_many(self, keys: list) -> dict:
        return {k: self._one(k) for k in keys}

    def _one(self, key: str):
        if not self.url:
            return None
        import json
        import urllib.request
        try:
            with urllib.request.urlopen(self.url.format(location=key), timeout=self.timeout_s) as resp:
                if resp.status != 200:
                    return None
                doc = json.loads(resp.read().decode("utf-8"))
        except Exception:
            return None
        comp = ((doc or {}).get("regeocode") or {}).get("addressComponent") or {}
        parts = [comp.get(k) for k in ("province", "city", "district")]
        return json.dumps({k: (v if isinstance(v, str) else "") for k, v in
                           zip(("province", "city", "district"), parts)})

    def close(self) -> None:
        pass
