"""Unpaid carts against a plain loop, however rows arrive; lookups in the search index."""

from __future__ import annotations

import random

import pytest

from sluiceway.operators.sequences import assign_sessions
from sluiceway.plans import search
from sluiceway.plans.search import count_words, look_up, write_index
from sluiceway.session import reliable_checkpoint
from sluiceway.streaming import carts
from sluiceway.streaming.carts import read_unpaid_carts, track_carts

SCHEMA = "seq bigint, user_id string, ts_ms bigint, action string"


def plain_carts(rows, open_ms):
    found, carts = [], {}
    for seq, user, ts, action in sorted(set(rows), key=lambda r: (r[2], r[0])):
        action = (action or "").strip().lower()
        if action not in ("cart", "pay"):
            continue
        cart = carts.get(user)
        if cart and ts - cart[1] > open_ms:
            found.append((user, *carts.pop(user)))
            cart = None
        if action == "pay":
            carts.pop(user, None)
        else:
            carts[user] = (cart[0], ts, cart[2] + 1) if cart else (ts, ts, 1)
    return sorted(found + [(user, *cart) for user, cart in carts.items()])


@pytest.mark.parametrize("settled_ms", [50, 100_000])
def test_carts_do_not_depend_on_arrival(spark, tmp_path, settled_ms):
    rng = random.Random(4)
    rows = [(i, rng.choice("aaabc"), rng.randint(0, 300) * 10, rng.choice(["cart", " CART", "pay", "view", None])) for i in range(250)]
    arrived = rows + rows[:20]
    # Users b and c come in order at first, so that some of their carts are settled; the others come anyhow.
    arrived.sort(key=lambda r: (r[2] if r[1] != "a" else rng.randint(0, 3000), r[0]))
    feed = str(tmp_path / "feed")
    for low in range(0, len(arrived), 90):
        spark.createDataFrame(arrived[low:low + 90], SCHEMA).write.mode("append").parquet(feed)
        track_carts(spark.readStream.schema(SCHEMA).parquet(feed), str(tmp_path / "out"), str(tmp_path / "checkpoint"), 30, settled_ms)
    got = sorted(tuple(r) for r in read_unpaid_carts(spark, str(tmp_path / "out"), 30).collect())
    assert got == plain_carts(rows, 30)


def test_rows_are_chained_only_when_their_carts_can_be_settled(spark, tmp_path, monkeypatch):
    chained = []

    def counted(rows, *args):
        chained.append(rows.count())
        return assign_sessions(rows, *args)

    monkeypatch.setattr(carts, "assign_sessions", counted)
    rounds = [[(1, "a", 0, "cart"), (2, None, 5, "cart"), (2, None, 5, "cart"), (3, "b", 10, None)],
              [(4, "a", 20, "cart"), (5, None, 8, "cart"), (6, "b", 90, "cart")],
              [(1, "a", 0, "cart"), (7, "a", 1000, "pay"), (8, "b", 1000, "cart")]]
    for low in range(3):
        spark.createDataFrame(rounds[low], SCHEMA).write.mode("append").parquet(str(tmp_path / "feed"))
        track_carts(spark.readStream.schema(SCHEMA).parquet(str(tmp_path / "feed")), str(tmp_path / "out"), str(tmp_path / "checkpoint"), 30, 200)
    # Held rows wait until the newest row has left them behind.
    assert chained == [0, 0, 5]
    got = [tuple(r) for r in read_unpaid_carts(spark, str(tmp_path / "out"), 30).collect()]
    assert sorted(got, key=str) == [("a", 0, 20, 2), ("b", 1000, 1000, 1), ("b", 90, 90, 1), (None, 5, 8, 2)]


def test_a_lookup_reads_one_folder(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Sun sun, moon"), (2, None), (3, ""), (4, "sun été 42")], "doc_id bigint, text string")
    write_index(docs, str(tmp_path / "index"), shards=8)
    found = look_up(spark, str(tmp_path / "index"), "sun", shards=8)
    assert sorted((r["doc_id"], r["occurrences"], round(r["weight"], 4)) for r in found.collect()) == [(1, 2, 1.3863), (4, 1, 0.6931)]
    assert look_up(spark, str(tmp_path / "index"), "été", shards=8).count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard" in plan and "EqualTo(word,sun)" in plan


def test_words_are_counted_where_they_are_cut(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, None), (1, "b"), (3, "a")], "doc_id bigint, text string")
    counts = count_words(docs)
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 1, 2), ("a", 3, 1), ("b", 1, 2)]
    plan = count_words(docs)._jdf.queryExecution().executedPlan().toString()
    # Whole texts are shuffled once, before they are cut; single words never are.
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_words_of_more_text_are_counted_in_more_tasks(spark, tmp_path, monkeypatch):
    held = []

    def kept(frame):
        held.append(frame)
        return reliable_checkpoint(frame)

    monkeypatch.setattr(search, "reliable_checkpoint", kept)
    monkeypatch.setattr(search, "TASK_TEXT", 10)
    docs = spark.createDataFrame([(n, "sun moon sun") for n in range(20)] + [(3, "sun"), (20, None), (21, "")], "doc_id bigint, text string")
    write_index(docs, str(tmp_path / "index"), shards=2)
    assert held[0].rdd.getNumPartitions() == 25  # 243 bytes
    found = look_up(spark, str(tmp_path / "index"), "sun", shards=2).collect()
    assert sorted((r["doc_id"], r["occurrences"]) for r in found) == [(n, 3 if n == 3 else 2) for n in range(20)]
    write_index(docs.where("doc_id > 19"), str(tmp_path / "empty"), shards=2)
