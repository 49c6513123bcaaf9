"""Event-time sessions of a stream, with a watermark that moves from row to row.

Spark's own session windows move the watermark between micro-batches, so their result
depends on how the input is cut into batches.  Here a row's watermark is the largest event
time of all rows that arrived before it.  A row is late when its own session would have
ended by then; a session is closed to rows whose watermark has passed its end.

Each batch stamps its rows with their watermark and joins them with the sessions still open.
Rows can only meet where their intervals form a chain, so each user's rows are first cut
at the gaps between chains; only rows of one chain are folded in arrival order.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.scan import chunk_of, prefix_scan, running_max, seq_chunk_size
from sluiceway.operators.sequences import assign_sessions
from sluiceway.session import ship_package
from sluiceway.streaming.outputs import BatchOutputs
from sluiceway.streaming.runner import foreach_batch, run_available

START = -(1 << 63)
SESSION = "user_id string, start_ms bigint, end_ms bigint, events bigint, amounts bigint, amount double"


def _fold(batches: Iterator[pd.DataFrame], last_mark: int) -> Iterator[pd.DataFrame]:
    """Merge rows into sessions; rows come by user and chain, then in arrival order."""
    chain, held = None, []
    for batch in batches:
        done = []
        for user, start_of_chain, mark, start, end, events, amounts, amount in batch.itertuples(index=False, name=None):
            if (user, start_of_chain) != chain:
                done.extend((*s, s[2] > last_mark) for s in held)
                chain, held = (user, start_of_chain), []
            merged, others = [user, start, end, events, amounts, amount], []
            for s in held:
                if s[2] <= mark:
                    done.append((*s, False))
                elif s[1] <= end and start <= s[2]:
                    merged = [user, min(s[1], merged[1]), max(s[2], merged[2]), *(a + b for a, b in zip(s[3:], merged[3:]))]
                else:
                    others.append(s)
            held = others + [merged]
        yield pd.DataFrame(done, columns=["user_id", "start_ms", "end_ms", "events", "amounts", "amount", "open"])
    yield pd.DataFrame([(*s, s[2] > last_mark) for s in held],
                       columns=["user_id", "start_ms", "end_ms", "events", "amounts", "amount", "open"])


def watermarked_sessions(stream: DataFrame, root: str, checkpoint: str, gap_ms: int = 5000) -> None:
    """Write the sessions of ``stream`` (seq, user_id, ts_ms, amount; in the order of seq) below ``root``.

    Outputs: ``late`` rows, ``closed`` sessions, and what the next batch or run goes on from.
    """
    ship_package(stream.sparkSession)
    outputs = BatchOutputs(root)

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held, mark = outputs.before(spark, "open", batch_id), outputs.before(spark, "mark", batch_id)
        before = mark.first()["mark"] if mark else START
        rows = batch.select("seq", "user_id", "ts_ms", "amount")
        last_mark = max(before, rows.agg(F.coalesce(F.max("ts_ms"), F.lit(START)).alias("m")).first()["m"])
        # Copies of a row have one seq and don't count as rows before each other.
        stamped = prefix_scan(rows, [], ["seq"], chunk_of("seq", seq_chunk_size(spark)), {"mark": running_max(F.col("ts_ms"))},
                              frame="range", include_current=False)
        stamped = stamped.withColumn("mark", F.greatest("mark", F.lit(before))).persist()
        late = F.col("ts_ms") + gap_ms <= F.col("mark")
        known = F.when(F.col("amount").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        new = stamped.where(~late).select(
            "seq", "mark", "user_id", F.col("ts_ms").alias("start_ms"), (F.col("ts_ms") + gap_ms).alias("end_ms"),
            F.lit(1).cast("bigint").alias("events"), known.alias("amounts"), F.coalesce("amount", F.lit(0.0)).alias("amount"))
        if held is not None:
            new = new.unionByName(held.select(F.lit(START).alias("seq"), F.lit(START).alias("mark"), "*"))
        chained = assign_sessions(new, ["user_id"], "start_ms", F.col("end_ms") - F.col("start_ms"))
        folded = (chained.repartition("user_id", "session_start").sortWithinPartitions("user_id", "session_start", "seq")
                  .select("user_id", "session_start", "mark", "start_ms", "end_ms", "events", "amounts", "amount")
                  .mapInPandas(lambda batches: _fold(batches, last_mark), f"{SESSION}, open boolean")).persist()
        try:
            outputs.write(spark, batch_id, {
                "late": stamped.where(late).select("user_id", "ts_ms", "amount"),
                "closed": folded.where(~F.col("open")).drop("open"), "open": folded.where("open").drop("open"),
                "mark": spark.createDataFrame([(last_mark,)], "mark bigint")})
        finally:
            folded.unpersist()
            stamped.unpersist()

    run_available(foreach_batch(stream, step, checkpoint, mode="append"))


def read_sessions(spark: SparkSession, root: str, gap_ms: int = 5000) -> DataFrame:
    """All sessions so far, open ones included, and the late rows: user_id, late, start_ms, end_ms, events, amount."""
    outputs = BatchOutputs(root)
    sessions, held = outputs.read(spark, "closed", SESSION), outputs.last(spark, "open")
    if held is not None:
        sessions = sessions.unionByName(held)
    late = outputs.read(spark, "late", "user_id string, ts_ms bigint, amount double")
    return sessions.select("user_id", F.lit(False).alias("late"), "start_ms", "end_ms", "events",
                           F.when(F.col("amounts") > 0, F.col("amount")).alias("amount")).unionByName(
        late.select("user_id", F.lit(True).alias("late"), F.col("ts_ms").alias("start_ms"), (F.col("ts_ms") + gap_ms).alias("end_ms"),
                    F.lit(1).cast("bigint").alias("events"), "amount"))
