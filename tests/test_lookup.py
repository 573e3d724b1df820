"""Per-task lookups: bounded expiring cache and bounded concurrent requests."""

import time

from eventide.operators.lookup import ExpiringCache, bounded_async_lookup, cached_lookup


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now


def test_cache_is_bounded_and_expires():
    clock = FakeClock()
    cache = ExpiringCache(capacity=2, ttl_s=10, clock=clock)
    cache.put("a", 1)
    cache.put("b", 2)
    cache.put("c", 3)
    assert len(cache) == 2 and cache.get("a") == (False, None)
    clock.now = 10.5
    assert cache.get("b") == (False, None)
    cache.put("b", 20)
    assert cache.get("b") == (True, 20)


class DictStore:
    def __init__(self, data, delay=0.0):
        self.data, self.delay = data, delay

    def open(self):
        pass

    def get_many(self, keys):
        if self.delay:
            time.sleep(self.delay)
        return {k: self.data[k] for k in keys if k in self.data}

    def close(self):
        pass


def test_cached_lookup_never_changes_values(spark):
    df = spark.createDataFrame([(i, i % 5 if i % 7 else None) for i in range(200)], "id int, k int")
    store = {0: "zero", 1: "one", 2: None}
    out = cached_lookup(df, "k", "name", lambda: DictStore(store), capacity=2, ttl_s=0.001)
    for r in out.collect():
        want = store.get(r["k"]) if r["k"] is not None else None
        assert r["name"] == (want if want is not None else "")


def test_slow_lookups_time_out_to_the_default(spark):
    df = spark.createDataFrame([(1, 1), (2, 2)], "id int, k int").coalesce(1)
    out = bounded_async_lookup(df, "k", "name", lambda: DictStore({1: "a", 2: "b"}, delay=0.5),
                               in_flight=2, timeout_s=0.1)
    assert {r["name"] for r in out.collect()} == {""}
    fast = bounded_async_lookup(df, "k", "name", lambda: DictStore({1: "a", 2: "b"}), in_flight=2, timeout_s=1)
    assert sorted(r["name"] for r in fast.collect()) == ["a", "b"]


class SlowForSome(DictStore):
    """Takes long for keys below ten."""

    def get_many(self, keys):
        time.sleep(0.8 if min(keys) < 10 else 0)
        return super().get_many(keys)


def test_slow_requests_do_not_hold_up_later_ones(spark):
    df = spark.createDataFrame([(k, k) for k in (1, 2, 11, 12, 13, 14)], "id int, k int").coalesce(1)
    out = bounded_async_lookup(df, "k", "name", lambda: SlowForSome({k: "x" for k in range(20)}), in_flight=2,
                               timeout_s=0.3)
    assert {r["id"]: r["name"] for r in out.collect()} == {1: "", 2: "", 11: "x", 12: "x", 13: "x", 14: "x"}


def test_async_lookup_job_keeps_arrival_order(spark, small_dir):
    import os
    from eventide.plans.orders import order_city_async_lookup
    got = [r["event_id"] for r in order_city_async_lookup(spark, small_dir).collect()]
    o = spark.read.parquet(os.path.join(small_dir, "order_events.parquet"))
    want = [r["event_id"] for r in o.orderBy("arrival_ts", "event_id").select("event_id").collect()]
    assert got == want


def test_lookups_keep_large_numbers_next_to_nulls(spark):
    big = 9007199254740993
    df = spark.createDataFrame([(1, big), (2, None)], "id bigint, k bigint").coalesce(1)
    for looked_up in (cached_lookup, bounded_async_lookup):
        got = {r["id"]: (r["k"], r["name"]) for r in looked_up(df, "k", "name", lambda: DictStore({big: "x"})).collect()}
        assert got == {1: (big, "x"), 2: (None, "")}


class FolderClient:
    """Writes what it is sent to a file of its own."""

    def __init__(self, folder):
        self.folder, self.sent = folder, {}

    def hset_many(self, mapping):
        self.sent.update(mapping)

    def close(self):
        import json
        import uuid
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as out:
            json.dump(self.sent, out)


def test_hash_sink_uses_the_callers_client(spark, small_dir, tmp_path):
    import json
    from eventide.plans.traffic import domain_traffic_kv_sink
    folder = str(tmp_path)
    out = domain_traffic_kv_sink(spark, small_dir, client_factory=lambda: FolderClient(folder))
    sent = {}
    for path in tmp_path.iterdir():
        sent |= json.loads(path.read_text())
    assert sent and sent == {r["field"]: r["value"] for r in out.collect()}
