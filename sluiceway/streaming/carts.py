"""Carts that were left unpaid, from a stream whose rows may come in any order.

A user's carts depend only on rows that follow each other within the time a cart stays
open.  So each batch keeps the rows around open carts, and settles what lies far enough
behind the newest row.  A row that comes even later than that marks its user, whose carts
are then read from the log of all rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import normalized
from sluiceway.operators.scan import chained_scan, chunk_of, running_max, time_chunk_ms
from sluiceway.operators.sequences import assign_sessions
from sluiceway.streaming.outputs import BatchOutputs
from sluiceway.streaming.runner import foreach_batch, run_available

OPEN_MS = 1_800_000
# Later rows are counted too, but cost their user's whole history.
SETTLED_MS = 3 * 86_400_000
START = -(1 << 62)
ROW = "seq bigint, user_id string, ts_ms bigint, action string"
CART = "user_id string, opened_ms bigint, last_ms bigint, items bigint"


def unpaid_carts(rows: DataFrame, open_ms: int = OPEN_MS) -> DataFrame:
    """(user_id, opened_ms, last_ms, items) of carts that no payment followed in time.

    ``rows`` (seq, user_id, ts_ms, action) hold the actions ``cart`` and ``pay``, each row once.
    """
    follows = F.coalesce((F.col("__prev.action") == "cart") & (F.col("ts_ms") - F.col("__prev.ts_ms") <= open_ms), F.lit(False))

    def flag_starts(scanned: DataFrame) -> DataFrame:
        starts = F.when((F.col("action") == "cart") & ~follows, F.struct("ts_ms", "seq"))
        return scanned.select("*", follows.alias("__follows"), starts.alias("__start"))

    order = ["ts_ms", "seq"]
    scanned = chained_scan(rows, ["user_id"], order, chunk_of("ts_ms", time_chunk_ms(rows.sparkSession)),
                           {"__prev": running_max(F.struct("ts_ms", "seq", "action"))}, flag_starts,
                           {"__cart": running_max(F.col("__start"))})
    adds = F.col("action") == "cart"
    return (scanned.where(adds | F.col("__follows")).groupBy("user_id", "__cart")
            .agg(F.max(F.when(adds, F.col("ts_ms"))).alias("last_ms"), F.count_if(adds).alias("items"), F.bool_or(~adds).alias("paid"))
            .where(~F.col("paid")).select("user_id", F.col("__cart.ts_ms").alias("opened_ms"), "last_ms", "items"))


def track_carts(stream: DataFrame, root: str, checkpoint: str, open_ms: int = OPEN_MS, settled_ms: int = SETTLED_MS) -> None:
    """Follow the carts of ``stream`` (seq, user_id, ts_ms, action) below ``root``; a restart goes on from ``checkpoint``."""
    outputs = BatchOutputs(root)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held, mark = outputs.before(spark, "held", batch_id), outputs.before(spark, "mark", batch_id)
        before = mark.first()["mark"] if mark else START
        rows = (batch.select("seq", "user_id", "ts_ms", normalized("action").alias("action"))
                .where(F.col("action").isin("cart", "pay")).dropDuplicates(["seq"])).persist()
        now = max(before, rows.agg(F.coalesce(F.max("ts_ms"), F.lit(START)).alias("m")).first()["m"])
        late = F.col("ts_ms") <= before - settled_ms
        near = rows.where(~late)
        if held is not None:
            near = near.unionByName(held).dropDuplicates(["seq"]).persist()
        # A chain of rows no further apart than a cart stays open holds whole carts.  It is settled once
        # it ends by this time, so each user has one chain at most that goes on beyond it.
        settled = now - settled_ms
        old = near.where(F.col("ts_ms") <= settled)
        unsettled = (assign_sessions(old, ["user_id"], "ts_ms", open_ms).where(F.col("session_reach") > settled)
                     .groupBy("user_id").agg(F.min("session_start").alias("open_from"))).persist()
        # Carts cut off at that time belong to such a chain, and go with it.
        carts = unpaid_carts(old.where(F.col("user_id").isNotNull() & (F.col("ts_ms") + open_ms <= settled)), open_ms)
        kept = F.col("user_id").isNull() | (F.col("ts_ms") > settled) | (F.col("ts_ms") >= F.col("open_from"))
        try:
            outputs.write(spark, batch_id, {
                "rows": rows, "late": rows.where(late).select("user_id").distinct(),
                "held": near.join(unsettled, "user_id", "left").where(kept).select("seq", "user_id", "ts_ms", "action"),
                "settled": (carts.join(unsettled, "user_id", "left").where(F.col("open_from").isNull() | (F.col("opened_ms") < F.col("open_from")))
                            .drop("open_from")),
                "mark": spark.createDataFrame([(now,)], "mark bigint")})
        finally:
            unsettled.unpersist()
            near.unpersist()
            rows.unpersist()

    run_available(foreach_batch(stream, step, checkpoint, mode="append"))


def read_unpaid_carts(spark: SparkSession, root: str, open_ms: int = OPEN_MS) -> DataFrame:
    """All unpaid carts so far, those still open included."""
    outputs = BatchOutputs(root)
    late = outputs.read(spark, "late", "user_id string").distinct()
    carts, held = outputs.read(spark, "settled", CART), outputs.last(spark, "held")
    if held is not None:
        carts = carts.unionByName(unpaid_carts(held, open_ms))
    again = outputs.read(spark, "rows", ROW).join(late, "user_id", "left_semi").dropDuplicates(["seq"])
    return carts.join(late, "user_id", "left_anti").unionByName(unpaid_carts(again, open_ms))
