"""Late-data side output on a stream, with a high-water mark that survives restarts.

Spark's own watermark drops late rows silently and moves only between
micro-batches.  Here each micro-batch computes lateness itself: a row is late
when its window ended at or before the largest event time of all rows that
arrived before it.  The largest event time so far is one of the batch's outputs
and the next batch goes on from it, so a retried batch gives the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.strings import normalized
from sluiceway.operators.windows import flag_late
from sluiceway.streaming.outputs import BatchOutputs
from sluiceway.streaming.runner import foreach_batch, run_available

ROWS = "seq bigint, ts_ms bigint, action string, window_start_ms bigint"


def split_late_stream(stream: DataFrame, order: str, ts_ms: str, size_ms: int, out: str, checkpoint: str) -> None:
    """Write the ``late`` and the ``on_time`` rows of ``stream`` apart, and ``counts`` of the latter per action and window."""
    outputs = BatchOutputs(out)

    def split(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = outputs.before(spark, "mark", batch_id)
        before = held.first()["mark"] if held else None
        flagged = flag_late(batch, order, ts_ms, size_ms)
        if before is not None:
            flagged = flagged.withColumn("late", F.col("late") | (F.try_add("window_start_ms", F.lit(size_ms)) <= F.lit(before)))
        named = flagged.where(F.col("action").isNotNull()).select(
            F.col(order).alias("seq"), F.col(ts_ms).alias("ts_ms"), normalized("action").alias("action"), "window_start_ms", "late").persist()
        on_time = named.where(~F.coalesce("late", F.lit(False))).drop("late")
        mark = batch.agg(F.greatest(F.max(ts_ms), F.lit(before).cast("bigint")).alias("mark"))
        try:
            outputs.write(spark, batch_id, {
                "late": named.where("late").drop("late"), "on_time": on_time, "mark": mark,
                "counts": on_time.groupBy("action", "window_start_ms").agg(F.count(F.lit(1)).alias("rows"))})
        finally:
            named.unpersist()

    run_available(foreach_batch(stream, split, checkpoint, mode="append"))


def read_late_split(spark: SparkSession, out: str) -> DataFrame:
    """All rows written so far: seq, ts_ms, action, window_start_ms, late."""
    read = lambda name, late: BatchOutputs(out).read(spark, name, ROWS).withColumn("late", F.lit(late))
    return read("late", True).unionByName(read("on_time", False))
