"""Edge cases on small hand-built rows: boundaries, ties, nulls and repeated rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sluiceway.functions.json import is_json_object, json_string_array
from sluiceway.functions.strings import split_drop_trailing, utf16_length, whitespace_tokens
from sluiceway.operators.scan import chunk_of, last_values, prefix_scan, running_sum
from sluiceway.operators.sequences import consecutive_days, merge_intervals
from sluiceway.operators.vectors import nearest_neighbours
from sluiceway.operators.windows import flag_late, time_windows


def test_login_streaks_cross_month_end_and_ignore_repeated_days(spark):
    d = dt.date
    # Made-up logins around the end of April.
    rows = [("u7", d(2026, 4, 29)), ("u7", d(2026, 4, 30)), ("u7", d(2026, 5, 1)), ("u7", d(2026, 4, 30)),
            ("u7", d(2026, 5, 20)), ("u7", d(2026, 5, 21)), ("u8", d(2026, 4, 30)), ("u8", d(2026, 5, 2)), ("u8", None)]
    df = spark.createDataFrame(rows, "user string, day date")
    got = [tuple(r) for r in consecutive_days(df, "user", "day", 3).collect()]
    assert got == [("u7", d(2026, 4, 29), d(2026, 5, 1), 3)]


def test_merge_intervals_gap_of_exactly_ten_minutes_starts_a_group(spark):
    def t(h, m):
        return dt.datetime(2026, 3, 1, h, m)

    rows = [(1, t(10, 0), t(10, 5), 10), (1, t(10, 10), t(10, 20), 20), (1, t(10, 30), t(10, 40), 5),
            (1, t(10, 45), t(10, 41), 1), (2, t(9, 0), t(9, 1), 7)]
    df = spark.createDataFrame(rows, "uid long, start_time timestamp, end_time timestamp, num int")
    out = merge_intervals(df, "uid", "start_time", "end_time", "num", 600_000,
                          chunk_of(F.unix_millis("start_time"), 7 * 60_000))
    got = sorted((r["uid"], r["start_time"], r["end_time"], r["intervals"], r["num"]) for r in out.collect())
    assert got == [(1, t(10, 0), t(10, 20), 2, 30), (1, t(10, 30), t(10, 41), 2, 6), (2, t(9, 0), t(9, 1), 1, 7)]


def test_late_rows_need_a_closed_window_not_just_disorder(spark):
    rows = [(1, 1000), (2, 2000), (3, 5000), (4, 3000), (5, 4999), (6, 9999), (7, 5001)]
    out = flag_late(spark.createDataFrame(rows, "seq long, ts long"), "seq", "ts", 5000, chunk_size=2)
    got = {r["seq"]: r["late"] for r in out.collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: True, 6: False, 7: False}


def test_sliding_windows_start_before_the_epoch(spark):
    df = spark.createDataFrame([(1000, 1), (2000, 1)], "ts long, n int")
    out = time_windows(df, [], "ts", 10_000, 8000, [F.sum("n").alias("n")])
    got = {(r["window_start_ms"], r["window_end_ms"]): r["n"] for r in out.collect()}
    assert got == {(-8000, 2000): 1, (0, 10_000): 2}


def test_recent_values_and_subkey_totals(spark):
    rows = [(1, "u7", "view", "north", "port", 12.5), (2, "u9", "cart", "north", "hill", 3.0),
            (3, "u7", "cart", "north", "port", None), (4, "u7", "pay", "north", "port", 7.5)]
    df = spark.createDataFrame(rows, "seq long, user string, action string, province string, city string, amount double")
    recent = prefix_scan(df, ["user"], ["seq"], chunk_of("seq", 2), {"recent": last_values(F.col("action"), 2)})
    assert {r["seq"]: r["recent"] for r in recent.collect()} == {1: ["view"], 2: ["cart"], 3: ["view", "cart"], 4: ["cart", "pay"]}
    income = prefix_scan(df, ["province", "city"], ["seq"], chunk_of("seq", 1), {"total": running_sum(F.col("amount"))})
    assert [r["total"] for r in income.orderBy("seq").collect()] == [12.5, 3.0, 12.5, 20.0]


@pytest.mark.parametrize("text, whole", [
    ('{"id":1}', True), (' {"a":{"b":[1]}} ', True), ('{"id":1}]', False), ('{"id":1}] junk', False), ('{"id":1}}', False),
    ('{"id":1},{"id":2}', False), ("{'id':1}", False), ("[1]", False), ('"x"', False), ("", False), (None, False)])
def test_only_one_whole_json_object_counts(spark, text, whole):
    assert spark.createDataFrame([(text,)], "s string").select(is_json_object(F.col("s"))).first()[0] is whole


def test_json_arrays_keep_nulls_and_reject_text(spark):
    rows = [('{"tags":["a",null,2]}',), ('{"tags":"[\\"x\\"]"}',), ('{"tags":{"a":1}}',), ('{"x":1}',), ('{"tags":[]}',)]
    got = spark.createDataFrame(rows, "s string").select(json_string_array(F.col("s"), "tags")).collect()
    assert [r[0] for r in got] == [["a", "null", "2"], None, None, None, []]


def test_windows_hold_for_every_64_bit_time(spark):
    times = [1_700_000_000_000_000_001, 2 ** 63 - 1, -2 ** 63, 7000, None]
    df = spark.createDataFrame([(t,) for t in times], "ts long")
    got = {r["window_start_ms"] for r in time_windows(df, [], "ts", 5000, None, [F.count("*").alias("n")]).collect()}
    assert got == {1_700_000_000_000_000_000, (2 ** 63 - 1) // 5000 * 5000, None, 5000}


def test_string_helpers(spark):
    rows = [("/a/b/",), ("//a",), ("abc",), ("",), ("///",), (None,), ("é🙂x",)]
    df = spark.createDataFrame(rows, "s string").select(
        "s", split_drop_trailing("s", "/").alias("parts"), utf16_length("s").alias("n"),
        whitespace_tokens(F.lit(" a\tb  c ")).alias("toks"))
    got = {r["s"]: (r["parts"], r["n"]) for r in df.collect()}
    assert got["/a/b/"] == (["", "a", "b"], 5)
    assert got["//a"] == (["", "", "a"], 3)
    assert got["abc"] == (["abc"], 3)
    assert got[""] == ([""], 0)
    assert got["///"] == ([], 3)
    assert got[None] == (None, 0)
    assert got["é🙂x"][1] == 4
    assert df.first()["toks"] == ["a", "b", "c"]


def test_json_object_check(spark):
    # Made-up JSON texts, some deliberately malformed.
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} x', '{"a":1}{"b":2}', '[1]', '5', 'null', '', '{"a":', '{}']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", is_json_object(F.col("v")).alias("ok")).collect()}
    assert [got[t] for t in texts] == [True, True, False, False, False, False, False, False, False, True]


def test_grid_neighbours_equal_brute_force_with_ties(spark):
    rng = random.Random(7)
    points = [(i, float(rng.randint(0, 6)), float(rng.randint(0, 6)), float(rng.randint(0, 30)), "g%d" % (i % 2))
              for i in range(160)]
    points += [(1000, 500.0, 500.0, 500.0, "g0")]
    queries = [(i, float(rng.randint(-2, 8)), float(rng.randint(-2, 8)), float(rng.randint(-5, 35)), "g%d" % (i % 2))
               for i in range(200, 240)]
    queries += [(300, 900.0, 900.0, 900.0, "g1")]
    pts = spark.createDataFrame(points, "id long, x double, y double, z double, grp string")
    qs = spark.createDataFrame(queries, "id long, x double, y double, z double, grp string")
    found = nearest_neighbours(qs, pts, "id", "id", ["x", "y", "z"], k=3, groups=["grp"], out_pid="nid")
    got = {(r["id"], r["rank"]): r["nid"] for r in found.collect()}
    for qid, qx, qy, qz, g in queries:
        cands = sorted(((((qx - x) ** 2 + (qy - y) ** 2 + (qz - z) ** 2) ** 0.5, pid)
                        for pid, x, y, z, pg in points if pg == g))[:3]
        assert [got[(qid, r)] for r in (1, 2, 3)] == [pid for _, pid in cands]


def test_neighbours_among_many_identical_vectors(spark):
    points = [(i, 0.0, 0.0) for i in range(500, 0, -1)] + [(1000, 1.0, 1.0), (1001, 5.0, 5.0)]
    pts = spark.createDataFrame(points, "id long, x double, y double")
    queries = spark.createDataFrame([(7, 0.0, 0.0), (2000, 4.0, 4.0)], "id long, x double, y double")
    found = nearest_neighbours(queries, pts, "id", "id", ["x", "y"], k=3, out_pid="nid")
    got = sorted((r["id"], r["rank"], r["nid"]) for r in found.collect())
    assert got == [(7, 1, 1), (7, 2, 2), (7, 3, 3), (2000, 1, 1001), (2000, 2, 1000), (2000, 3, 1)]
    own = nearest_neighbours(pts.where("id <= 3 OR id >= 1000"), pts, "id", "id", ["x", "y"], k=2,
                             exclude_self=True, out_pid="nid")
    mine = sorted((r["id"], r["nid"]) for r in own.where("id = 1").collect())
    assert mine == [(1, 2), (1, 3)]


def test_neighbours_in_many_uneven_tiles(spark, monkeypatch):
    monkeypatch.setattr("sluiceway.operators.vectors.TILE_POINTS", 20)
    rng = random.Random(5)
    # Most points lie in one dense spot; a single far one stretches the range.
    rows = [(i, rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(600)] + [(600, 1e6, 1e6, 1e6)]
    points = spark.createDataFrame(rows, "id long, x double, y double, z double")
    found = nearest_neighbours(points, points, "id", "id", ["x", "y", "z"], k=3, exclude_self=True, out_pid="nid")
    got = {(r["id"], r["rank"]): r["nid"] for r in found.collect()}
    for i, *a in rows:
        near = sorted((sum((u - v) ** 2 for u, v in zip(a, b)), j) for j, *b in rows if j != i)[:3]
        assert [got[(i, r)] for r in (1, 2, 3)] == [j for _, j in near]
