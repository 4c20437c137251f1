"""Next-change and running-maximum operators against plain Python, with one hot key whose
rows all fall in the same hour and are spread over many ranges."""

from __future__ import annotations

import datetime as dt
import random

from campus_analytics.operators.history import next_in_key
from campus_analytics.operators.ordering import global_prior_max, keyed_prior_max

BASE = dt.datetime(2024, 3, 1, 10, 0, 0)


def made_up_changes(n_hot: int = 600, n_cold: int = 40, seed: int = 7) -> list[tuple]:
    """Made-up rows: key 1 holds most rows, all inside one hour; other keys are sparse."""
    rng = random.Random(seed)
    rows = [(1, BASE + dt.timedelta(milliseconds=i * 3), rng.randint(0, 10_000)) for i in range(n_hot)]
    for k in range(2, 2 + n_cold):
        for j in range(rng.randint(1, 4)):
            rows.append((k, BASE + dt.timedelta(days=j, seconds=k), rng.randint(0, 10_000)))
    rng.shuffle(rows)
    return rows


def test_next_in_key_splits_a_hot_key(spark):
    rows = made_up_changes()
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v long")
    got = {(r["k"], r["ts"]): r["nxt"] for r in next_in_key(df, "k", "ts", "nxt", partitions=12).collect()}
    by_key: dict = {}
    for k, ts, _ in rows:
        by_key.setdefault(k, []).append(ts)
    expected = {}
    for k, times in by_key.items():
        times.sort()
        for a, b in zip(times, times[1:] + [None]):
            expected[(k, a)] = b
    assert got == expected


def test_keyed_and_global_prior_max(spark):
    rows = made_up_changes()
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, v long")
    keyed = {(r["k"], r["ts"]): r["p"] for r in keyed_prior_max(df, "v", ["ts"], "p", ["k"], partitions=12).collect()}
    glob_ = {(r["k"], r["ts"]): r["p"] for r in global_prior_max(df, "v", ["ts", "k"], "p", partitions=12).collect()}
    expected_keyed, expected_global = {}, {}
    best: dict = {}
    for k, ts, v in sorted(rows, key=lambda r: (r[0], r[1])):
        expected_keyed[(k, ts)] = best.get(k)
        best[k] = v if best.get(k) is None else max(best[k], v)
    running = None
    for k, ts, v in sorted(rows, key=lambda r: (r[1], r[0])):
        expected_global[(k, ts)] = running
        running = v if running is None else max(running, v)
    assert keyed == expected_keyed
    assert glob_ == expected_global
