"""Event-time, count and late-data windows over epoch-millisecond columns.

Time windows use Spark's ``window`` expression, so one definition serves batch
and streaming frames (with a watermark on streams).  Count windows number rows
with the chunked prefix scan instead of one window over the whole key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.functions.time import window_start
from sluiceway.operators.scan import DEFAULT_SEQ_CHUNK, chunk_of, prefix_scan, running_count, running_max


def _duration(ms: int) -> str:
    return f"{ms} milliseconds"


def time_windows(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int,
                 slide_ms: int | None, aggs: Sequence[Column],
                 watermark_ms: int | None = None) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[start, start + size)``.

    With ``slide_ms`` each row lands in every window that contains it, including
    windows starting before the epoch.  Output: keys, window_start_ms,
    window_end_ms, then ``aggs``.  On a stream, ``watermark_ms`` bounds the state.
    """
    if not df.isStreaming:
        return _batch_windows(df, keys, ts_ms, size_ms, slide_ms or size_ms, aggs)
    rows = df.withColumn("__et", F.timestamp_millis(F.col(ts_ms)))
    if watermark_ms is not None:
        rows = rows.withWatermark("__et", _duration(watermark_ms))
    if slide_ms is None or slide_ms == size_ms:
        win = F.window("__et", _duration(size_ms))
    else:
        win = F.window("__et", _duration(size_ms), _duration(slide_ms))
    grouped = rows.groupBy(*keys, win.alias("__w")).agg(*aggs)
    return grouped.select(
        *keys,
        F.unix_millis(F.col("__w.start")).alias("window_start_ms"),
        F.unix_millis(F.col("__w.end")).alias("window_end_ms"),
        *[c for c in grouped.columns if c not in set(keys) | {"__w"}])


def _batch_windows(df: DataFrame, keys: Sequence[str], ts_ms: str, size_ms: int, slide_ms: int,
                   aggs: Sequence[Column]) -> DataFrame:
    """Windows by integer arithmetic, which holds for every 64-bit time."""
    last = window_start(F.col(ts_ms), slide_ms)
    if slide_ms == size_ms:
        starts = last
    else:
        # The last window that holds the row, and earlier ones as far as they reach.
        earlier = [F.try_subtract(last, F.lit(i * slide_ms).cast("bigint")) for i in range(-(-size_ms // slide_ms))]
        starts = F.explode(F.filter(F.array(*earlier), lambda s: F.try_subtract(F.col(ts_ms), s) < size_ms))
    rows = df.where(F.col(ts_ms).isNotNull()).withColumn("window_start_ms", starts)
    grouped = rows.groupBy(*keys, "window_start_ms").agg(*aggs)
    end = F.try_add("window_start_ms", F.lit(size_ms).cast("bigint")).alias("window_end_ms")
    return grouped.select(*keys, "window_start_ms", end, *[c for c in grouped.columns if c not in {*keys, "window_start_ms"}])


def session_windows(df: DataFrame, keys: Sequence[str], ts_ms: str, gap: Column | int,
                    aggs: Sequence[Column], watermark_ms: int | None = None) -> DataFrame:
    """Streaming sessions through Spark's ``session_window`` (gap may be a column).

    Batch callers should prefer :func:`sluiceway.operators.sequences.assign_sessions`,
    which splits a hot key across tasks.
    """
    rows = df.withColumn("__et", F.timestamp_millis(F.col(ts_ms)))
    if watermark_ms is not None and df.isStreaming:
        rows = rows.withWatermark("__et", _duration(watermark_ms))
    gap_expr = _duration(gap) if isinstance(gap, int) else F.concat(gap.cast("string"), F.lit(" milliseconds"))
    grouped = rows.groupBy(*keys, F.session_window("__et", gap_expr).alias("__s")).agg(*aggs)
    return grouped.select(
        *keys,
        F.unix_millis(F.col("__s.start")).alias("session_start_ms"),
        F.unix_millis(F.col("__s.end")).alias("session_end_ms"),
        *[c for c in grouped.columns if c not in set(keys) | {"__s"}])


def number_rows(df: DataFrame, keys: Sequence[str], order: str, out: str = "row_no",
                chunk_size: int = DEFAULT_SEQ_CHUNK) -> DataFrame:
    """1-based row number per key in ``order`` (ties in arbitrary order), chunked."""
    return prefix_scan(df, keys, [order], chunk_of(order, chunk_size), {out: running_count()})


def count_windows(df: DataFrame, keys: Sequence[str], order: str, size: int,
                  aggs: Sequence[Column], chunk_size: int = DEFAULT_SEQ_CHUNK) -> DataFrame:
    """One aggregate per ``size`` consecutive rows of a key; the incomplete tail is dropped.

    Output: keys, window_no (from 1), first_<order>, last_<order>, then ``aggs``.
    """
    numbered = number_rows(df, keys, order, "__rn", chunk_size)
    win = numbered.withColumn("window_no", F.floor((F.col("__rn") - 1) / size).cast("bigint") + 1)
    out = (win.groupBy(*keys, "window_no")
           .agg(F.count(F.lit(1)).alias("__n"), F.min(order).alias(f"first_{order}"),
                F.max(order).alias(f"last_{order}"), *aggs))
    return out.where(F.col("__n") == size).drop("__n")


def sliding_count_windows(df: DataFrame, keys: Sequence[str], order: str, size: int, every: int,
                          aggs: Sequence[Column], chunk_size: int = DEFAULT_SEQ_CHUNK) -> DataFrame:
    """At every ``every``-th row n of a key, aggregate rows max(1, n - size + 1) .. n.

    Each row is copied to the (at most ``ceil(size / every)``) emissions that cover
    it, then grouped, so no emission needs its neighbours in the same task.
    Output: keys, end_row, first_<order>, last_<order>, events, then ``aggs``.
    """
    if not keys:
        raise ValueError("sliding count windows need at least one key column")
    numbered = number_rows(df, keys, order, "__rn", chunk_size)
    rn = F.col("__rn")
    first_end = F.ceil(rn / every) * every
    ends = F.sequence(first_end.cast("bigint"), (rn + size - 1).cast("bigint"), F.lit(every).cast("bigint"))
    exploded = numbered.withColumn("end_row", F.explode(ends))
    # Emission n exists only when the key has a row n, i.e. when n is the
    # largest row number it covers; no join with per-key totals is needed.
    out = (exploded.groupBy(*keys, "end_row")
           .agg(F.max("__rn").alias("__last_rn"), F.min(order).alias(f"first_{order}"),
                F.max(order).alias(f"last_{order}"), F.count(F.lit(1)).alias("events"), *aggs))
    return out.where(F.col("__last_rn") == F.col("end_row")).drop("__last_rn")


def flag_late(df: DataFrame, order: str, ts_ms: str, size_ms: int,
              chunk_size: int = DEFAULT_SEQ_CHUNK) -> DataFrame:
    """Flag rows whose event-time window had closed when they arrived.

    ``high`` is the largest ``ts_ms`` among rows with a smaller ``order`` (the
    arrival offset).  A row is late when its window ``[start, start + size)`` ends
    at or before ``high``.  Adds window_start_ms and late.
    """
    scanned = prefix_scan(df, [], [order], chunk_of(order, chunk_size),
                          {"__high": running_max(F.col(ts_ms))}, frame="range", include_current=False)
    start = window_start(F.col(ts_ms), size_ms)
    return (scanned.withColumn("window_start_ms", start)
            .withColumn("late", F.coalesce(F.try_add("window_start_ms", F.lit(size_ms)) <= F.col("__high"), F.lit(False)))
            .drop("__high"))


def _top(arr: Column, n: int) -> Column:
    return F.slice(F.sort_array(arr, asc=False), 1, n)


def running_top_n_per_period(df: DataFrame, key: str, ts_ms: str, value: str, period_ms: int, n: int,
                             chunk_periods: int = 360) -> DataFrame:
    """At the end of every period with rows, the ``n`` largest values of all history so far.

    Output: key, period_start_ms, rank (1 for the largest), value.  Each period
    first keeps only its own top ``n`` (pre-aggregated), so the running merge
    works on at most ``n`` values per period: a window over chunks of
    ``chunk_periods`` periods, plus a carry of the earlier chunks' top ``n``.
    """
    period = window_start(F.col(ts_ms), period_ms)
    rows = df.where(F.col(value).isNotNull()).select(key, period.alias("period_start_ms"), value)
    w_top = Window.partitionBy(key, "period_start_ms").orderBy(F.col(value).desc())
    tops = (rows.withColumn("__r", F.row_number().over(w_top)).where(F.col("__r") <= n)
            .groupBy(key, "period_start_ms").agg(_top(F.collect_list(value), n).alias("__top"))
            .withColumn("__chunk", F.floor(F.col("period_start_ms") / (period_ms * chunk_periods)).cast("bigint")))
    w_local = (Window.partitionBy(key, "__chunk").orderBy("period_start_ms")
               .rowsBetween(Window.unboundedPreceding, 0))
    local = tops.withColumn("__local", _top(F.flatten(F.collect_list("__top").over(w_local)), n))
    chunk_tops = tops.groupBy(key, "__chunk").agg(_top(F.flatten(F.collect_list("__top")), n).alias("__ct"))
    w_carry = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_tops.select(key, "__chunk", _top(F.flatten(F.collect_list("__ct").over(w_carry)), n).alias("__carry"))
    merged = local.join(carry, [key, "__chunk"], "left").withColumn(
        "__all", _top(F.concat(F.coalesce("__carry", F.slice("__local", 1, 0)), F.col("__local")), n))
    return merged.select(key, "period_start_ms", F.posexplode("__all").alias("__pos", value)).select(
        key, "period_start_ms", (F.col("__pos") + 1).cast("int").alias("rank"), value)


def with_event_time(df: DataFrame, col: str, fmt: str | None = None, delay_ms: int = 0,
                    out: str = "event_time") -> DataFrame:
    """Add an event-time column from epoch milliseconds (or text in ``fmt``; bad text gives null).

    On a stream the watermark is the largest event time seen minus ``delay_ms``;
    rows behind it are dropped by Spark's windowed operators.
    """
    ts = F.timestamp_millis(F.col(col)) if fmt is None else F.try_to_timestamp(F.col(col), F.lit(fmt))
    df = df.withColumn(out, ts)
    return df.withWatermark(out, f"{delay_ms} milliseconds") if df.isStreaming else df
