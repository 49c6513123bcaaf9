"""Jobs without a fixed result, checked against brute-force versions on small made-up rows."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from sluiceway.plans.topics import word_counts
from sluiceway.sources.tables import stream_table
from sluiceway.streaming.clock import arrival_windows, clock_timer_sums
from sluiceway.streaming.words import per_batch_word_counts

ROWS = [("view", 1.0, 1000), ("view", None, 3000), ("pay", 5.0, 4999), ("pay", 2.5, 5000),
        ("view", 1.5, 12_000), (None, 4.0, 12_500), ("pay", 1.0, 17_500)]


def _brute_windows():
    out = defaultdict(lambda: [0, None])

    def add(kind, scope, key, start, end, amount):
        cell = out[(kind, scope, key, start, end)]
        cell[0] += 1
        if amount is not None:
            cell[1] = (cell[1] or 0.0) + amount

    for scope in ("action", "all"):
        rows = [(a if scope == "action" else None, v, t) for a, v, t in ROWS]
        for key, v, t in rows:
            start = t - t % 5000
            add("tumbling", scope, key, start, start + 5000, v)
            for k in range(t // 5000 - 1, t // 5000 + 1):
                if k * 5000 <= t < k * 5000 + 10_000:
                    add("sliding", scope, key, k * 5000, k * 5000 + 10_000, v)
        # Sessions: sort a key's rows, split where the gap exceeds 5 s.
        by_key = defaultdict(list)
        for key, v, t in rows:
            by_key[key].append((t, v))
        for key, items in by_key.items():
            items.sort()
            start, last, n, total = None, None, 0, None
            for t, v in items + [(None, None)]:
                if t is None or (last is not None and t - last > 5000):
                    out[("session", scope, key, start, last + 5000)] = [n, total]
                    start, n, total = t, 0, None
                if t is None:
                    break
                if start is None:
                    start = t
                last, n = t, n + 1
                total = total if v is None else (total or 0.0) + v
    return {k: (v[0], v[1]) for k, v in out.items()}


def test_arrival_windows_equal_brute_force(spark):
    df = spark.createDataFrame(ROWS, "action string, amount double, arrival_ms long")
    got = {(r["kind"], r["scope"], r["action"], r["window_start_ms"], r["window_end_ms"]): (r["events"], r["amount"])
           for r in arrival_windows(df, "action", "amount").collect()}
    assert got == _brute_windows()


def test_clock_timer_sums_emit_at_each_whole_minute(spark):
    rows = [("u1", 1.0, 59_999), ("u1", 2.0, 60_000), ("u1", None, 60_001), ("u2", None, 10)]
    df = spark.createDataFrame(rows, "user_id string, amount double, clock long")
    got = sorted(tuple(r) for r in clock_timer_sums(df, "user_id", "amount", "clock").collect())
    assert got == [("u1", 60_000, 1.0, 1), ("u1", 120_000, 2.0, 2), ("u2", 60_000, None, 1)]


def test_per_batch_counts_add_up_to_the_total(spark):
    root = tempfile.mkdtemp(prefix="run-batches-")
    table = os.path.join(root, "topic_records.parquet")
    schema = ("topic string, partition int, offset bigint, key string, value string, "
              "timestamp timestamp, headers map<string,string>")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    batches = [["a b a", "c"], ["b b", ""], ["a"]]
    offset = 0
    for lines in batches:
        rows = [("words", 0, offset + i, None, text, None, None) for i, text in enumerate(lines)]
        offset += len(lines)
        spark.createDataFrame(rows, schema).write.mode("append").parquet(table)
        per_batch_word_counts(stream_table(spark, root, "topic_records"), out, ckpt)
    counts = spark.read.parquet(out)
    per_batch = {(r["batch_id"], r["word"]): r["count"] for r in counts.collect()}
    assert per_batch == {(0, "a"): 2, (0, "b"): 1, (0, "c"): 1, (1, "b"): 2, (2, "a"): 1}
    total = {r["word"]: r["count"] for r in word_counts(spark.read.parquet(table)).collect()}
    summed = {r["word"]: r["c"] for r in counts.groupBy("word").agg(F.sum("count").alias("c")).collect()}
    assert summed == total
