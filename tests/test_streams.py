"""Streaming jobs equal their batch forms, also across stops and restarts.

The inputs are small tables built here and written as several Parquet files,
which the file source reads as separate micro-batches.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from sluiceway.plans.topics import word_counts
from sluiceway.sinks.hash_store import hash_read
from sluiceway.sources.tables import stream_table
from sluiceway.streaming.words import resumable_word_counts

TOPIC_SCHEMA = ("topic string, partition int, offset bigint, key string, value string, "
                "timestamp timestamp, headers map<string,string>")


def _topic_rows(start, lines):
    return [("words", 0, start + i, None, text, None, None) for i, text in enumerate(lines)]


def test_resumable_word_count_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-words-")
    table = os.path.join(root, "topic_records.parquet")
    store, ckpt = os.path.join(root, "store"), os.path.join(root, "ckpt")
    rounds = [
        _topic_rows(0, ["a b  a", "", "\tC c"]),
        # A replayed record (same partition and offset) must not count twice.
        _topic_rows(2, ["\tC c", "a 🙂 b", "x,y"]),
        _topic_rows(5, ["b b b", "   "]),
    ]
    for i, rows in enumerate(rounds):
        spark.createDataFrame(rows, TOPIC_SCHEMA).write.mode("append").parquet(table)
        resumable_word_counts(stream_table(spark, root, "topic_records"), store, "wc", ckpt)
    got = {r["field"]: int(r["value"]) for r in hash_read(spark, store, "wc").collect()}
    all_rows = spark.read.parquet(table).dropDuplicates(["topic", "partition", "offset"])
    want = {r["word"]: r["count"] for r in word_counts(all_rows).collect()}
    assert got == want
    assert got["a"] == 3 and got["b"] == 5 and got["C"] == 1 and got["🙂"] == 1


def test_late_split_stream_keeps_its_high_water_mark_across_restarts(spark):
    from sluiceway.operators.windows import flag_late
    from sluiceway.streaming.late import read_late_split, split_late_stream
    from sluiceway.streaming.outputs import BatchOutputs
    root = tempfile.mkdtemp(prefix="run-late-")
    table = os.path.join(root, "user_actions.parquet")
    schema = "seq long, ts_ms long, action string"
    rounds = [[(1, 1000, "view"), (2, 2000, " VIEW"), (3, 5000, "pay")],
              [(4, 3000, "view"), (5, 4999, None), (6, 9999, "cart")],
              [(7, 5001, "view"), (8, 100, "pay"), (9, 12000, "view")]]
    out, ckpt = (os.path.join(root, x) for x in ("out", "ckpt"))
    for rows in rounds:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(table)
        split_late_stream(stream_table(spark, root, "user_actions"), "seq", "ts_ms", 5000, out, ckpt)
    late = sorted(r["seq"] for r in read_late_split(spark, out).where("late").collect())
    whole = flag_late(spark.read.parquet(table), "seq", "ts_ms", 5000).where("late AND action IS NOT NULL")
    assert late == sorted(r["seq"] for r in whole.collect()) == [4, 8]
    counts = BatchOutputs(out).read(spark, "counts", "action string, window_start_ms bigint, rows bigint")
    on_time = counts.agg(F.sum("rows")).first()[0]
    assert on_time == 6


def test_batch_outputs_write_few_files_though_streams_switch_adaptive_execution_off(spark, tmp_path):
    from sluiceway.streaming.outputs import BatchOutputs
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = spark.range(0, 100, numPartitions=8).selectExpr("id", "id % 2 AS day")
        BatchOutputs(str(tmp_path)).write(spark, 0, {"rows": rows}, by={"rows": ["day"]})
        assert spark.conf.get(name) == "false"
    finally:
        spark.conf.set(name, before)
    assert len(list(tmp_path.glob("rows/**/*.parquet"))) == 2
