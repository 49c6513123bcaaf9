"""Processing-time behaviour: wall-clock timers and windows set by arrival time.

Processing time is not reproducible, so every operator takes the clock as a
column (epoch milliseconds).  On a live stream the clock is the micro-batch's
``current_timestamp()``; tests and replays inject a column of their own.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluiceway.operators.sequences import assign_sessions
from sluiceway.operators.windows import time_windows
from sluiceway.session import ship_package
from sluiceway.streaming.runner import foreach_batch, run_available

MINUTE_MS = 60_000


def arrival_clock() -> Column:
    """The processing time of the current micro-batch, in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())


def clock_timer_sums(df: DataFrame, key: str, value: str, clock_ms: str, period_ms: int = MINUTE_MS) -> DataFrame:
    """What per-key timers at each whole clock period emit: the values added since the last one.

    A key's rows that arrive in one clock period are summed and emitted, then
    cleared, at the end of that period (``emit_at_ms``).  Periods without rows
    emit nothing.  Output: key, emit_at_ms, amount (sum of non-null values,
    null when none), events.
    """
    bucket = F.floor(F.col(clock_ms) / period_ms).cast("bigint")
    return (df.groupBy(key, ((bucket + 1) * period_ms).alias("emit_at_ms"))
            .agg(F.sum(value).alias("amount"), F.count(F.lit(1)).alias("events")))


def clock_timer_stream(stream: DataFrame, key: str, value: str, out_path: str, checkpoint: str,
                       period_ms: int = MINUTE_MS):
    """Live form of :func:`clock_timer_sums`: keyed state with a processing-time timeout.

    Each key's state holds its sum, count and due time: the end of the clock period
    in which its first row came.  The sum is emitted at the due time, by the timeout
    or with the first rows that come later, so steady input doesn't put it off.
    """
    ship_package(stream.sparkSession)
    out_schema = f"{key} string, emit_at_ms long, amount double, events long"
    state_schema = "amount double, events long, has_amount boolean, due long"

    def on_key(keys: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        amount, events, has_amount, due = state.get if state.exists else (0.0, 0, False, 0)
        if events and (state.hasTimedOut or now >= due):
            yield pd.DataFrame({key: [keys[0]], "emit_at_ms": [due], "amount": [amount if has_amount else None],
                                "events": [events]})
            amount, events, has_amount = 0.0, 0, False
        if state.hasTimedOut:
            state.remove()
            return
        if not events:
            due = now - now % period_ms + period_ms
        for pdf in rows:
            values = pdf[value].dropna()
            amount += float(values.sum())
            has_amount = has_amount or len(values) > 0
            events += len(pdf)
        state.update((amount, events, has_amount, due))
        state.setTimeoutDuration(max(1, due - now))

    emitted = stream.groupBy(key).applyInPandasWithState(
        on_key, out_schema, state_schema, "append", GroupStateTimeout.ProcessingTimeTimeout)
    return (emitted.writeStream.outputMode("append").format("parquet")
            .option("path", out_path).option("checkpointLocation", checkpoint))


def stamp_arrivals(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append every row with the processing time of the micro-batch that read it (``arrival_ms``)."""

    def stamp(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("arrival_ms", arrival_clock()).write.mode("append").parquet(out_path)

    run_available(foreach_batch(stream, stamp, checkpoint, mode="append"))


def arrival_windows(df: DataFrame, key: str, value: str, clock_ms: str = "arrival_ms", size_ms: int = 5000,
                    slide_size_ms: int = 10_000, slide_ms: int = 5000, gap_ms: int = 5000) -> DataFrame:
    """Sums per key and over all rows in tumbling, sliding and session windows of arrival time.

    Output: kind (tumbling, sliding or session), scope (``key`` or ``all``), ``key``
    (null in the ``all`` scope), window_start_ms, window_end_ms, events, amount.
    """
    aggs = [F.sum("events").alias("events"), F.sum("amount").alias("amount")]
    # Rows of one arrival time always share their windows, so they are summed up first.
    summed = df.groupBy(key, clock_ms).agg(F.count(F.lit(1)).alias("events"), F.sum(value).alias("amount"))
    everyone = summed.groupBy(clock_ms).agg(*aggs).withColumn("__all", F.lit(None).cast("string"))
    parts = []
    for scope, keys, frame in ((key, [key], summed), ("all", ["__all"], everyone)):
        tumbling = time_windows(frame, keys, clock_ms, size_ms, None, aggs)
        sliding = time_windows(frame, keys, clock_ms, slide_size_ms, slide_ms, aggs)
        # Null stays a key of its own, apart from the empty text.
        named = F.coalesce(F.concat(F.lit("="), F.col(keys[0])), F.lit(""))
        sessions = (assign_sessions(frame.withColumn("__k", named), ["__k"], clock_ms, gap_ms)
                    .groupBy(keys[0], F.col("session_start").alias("window_start_ms"))
                    .agg(F.max("session_reach").alias("window_end_ms"), *aggs))
        for kind, res in (("tumbling", tumbling), ("sliding", sliding), ("session", sessions)):
            parts.append(res.select(F.lit(kind).alias("kind"), F.lit(scope).alias("scope"),
                                    F.col(keys[0]).cast("string").alias(key),
                                    "window_start_ms", "window_end_ms", "events", "amount"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
