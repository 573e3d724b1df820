"""Requests that overlap, stores read by row group, and the store of places."""

import threading
import time

from eventide.operators.lookup import ParquetKeyStore, answers, write_key_store
from eventide.plans.places import geocode_coordinate_store


def test_a_slow_request_holds_up_no_other():
    under_way, most, lock = 0, 0, threading.Lock()

    def ask(key):
        nonlocal under_way, most
        with lock:
            under_way += 1
            most = max(most, under_way)
        time.sleep(0.4 if key == "slow" else 0.01)
        with lock:
            under_way -= 1
        return key.upper()

    keys = ["slow", *(f"k{i}" for i in range(20))]
    began = time.monotonic()
    got = list(answers(keys, ask, in_flight=3, timeout_s=5))
    assert got[-1] == ("slow", "SLOW") and sorted(got) == sorted((k, k.upper()) for k in keys)
    assert most == 3 and time.monotonic() - began < 0.8
    assert dict(answers(keys, ask, in_flight=3, timeout_s=0.2)) == {k: None if k == "slow" else k.upper() for k in keys}


def test_a_thread_asks_for_many_keys_and_is_replaced_only_when_given_up():
    threads = set()

    def ask(key):
        threads.add(threading.current_thread())
        if key % 100 == 0:
            time.sleep(0.5)
        return key

    got = dict(answers(range(1, 301), ask, in_flight=4, timeout_s=0.2))
    assert got == {k: k if k % 100 else None for k in range(1, 301)}
    assert len(threads) <= 4 + 3


def test_requests_that_overlap_read_a_group_once(spark, scratch):
    write_key_store(spark.range(10_000).selectExpr("format_string('%05d', id) AS k", "id AS v").coalesce(1), f"{scratch}/s", "k", 5000)
    store, ready = ParquetKeyStore(f"{scratch}/s", "k", "v"), threading.Barrier(8)
    store.open()

    def ask(key):
        ready.wait(5)
        return store.get_many([key]).get(key)

    assert dict(answers([f"{k:05d}" for k in range(8)], ask, in_flight=8, timeout_s=10)) == {f"{k:05d}": k for k in range(8)}
    assert store.groups_read == 1


def test_requests_read_only_the_groups_that_can_hold_their_keys(spark, scratch):
    write_key_store(spark.range(10_000).selectExpr("format_string('%05d', id) AS k", "id AS v").repartition(3), f"{scratch}/s", "k", 500)
    store = ParquetKeyStore(f"{scratch}/s", "k", "v")
    store.open()
    assert len(store._groups) >= 20
    assert store.get_many(["00007", "00008", "no"]) == {"00007": 7, "00008": 8} and store.groups_read <= 1
    assert store.get_many(["00009"]) == {"00009": 9} and store.groups_read <= 1
    assert store.get_many(["09999", "05000"]) == {"09999": 9999, "05000": 5000} and store.groups_read <= 3


class Counting:
    """A made-up service that writes down what it is asked."""

    def __init__(self, log, reply):
        self.log, self.reply = log, reply

    def open(self):
        pass

    def get_many(self, keys):
        with open(self.log, "a") as out:
            out.writelines(f"{k}\n" for k in keys)
        return {k: self.reply for k in keys if not k.endswith("3")}

    def close(self):
        pass


def test_a_further_run_asks_only_for_places_not_found(spark, small_dir, tmp_path):
    run = lambda log, reply: geocode_coordinate_store(
        spark, small_dir, str(tmp_path / "store"), lambda: Counting(str(tmp_path / log), reply)).collect()
    asked = lambda log: (tmp_path / log).read_text().split() if (tmp_path / log).exists() else []
    rows = run("first", '{"province": "Somewhere"}')
    assert len(asked("first")) == len(set(asked("first"))) == len(rows)
    assert {r["status"] for r in rows} == {"found", "none"}
    run("second", "{}")
    missed = sorted(k for k in asked("first") if k.endswith("3"))
    assert sorted(asked("second")) == missed
