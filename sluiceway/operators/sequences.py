"""Sequence analytics: streaks of days, sessions, merged intervals and gaps.

All of them reduce to running maxima along an order, computed with the chunked
prefix scan, followed by an ordinary grouped aggregate (which Spark pre-aggregates
on the map side, so a hot session or key does not pile up in one task).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.operators.scan import (
    DEFAULT_TIME_CHUNK_MS,
    chained_scan,
    chunk_of,
    prefix_scan,
    running_max,
)


def consecutive_days(df: DataFrame, key: str, day: str, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates per key: key, start_date, end_date, days.

    Dates are deduplicated first, so a key's window partition holds at most one row
    per calendar day, however many events the key has.
    """
    days = df.select(key, day).where(F.col(day).isNotNull()).distinct()
    rn = F.row_number().over(Window.partitionBy(key).orderBy(day))
    anchored = days.withColumn("__anchor", F.date_sub(F.col(day), rn.cast("int")))
    runs = (anchored.groupBy(key, "__anchor")
            .agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days")))
    return runs.where(F.col("days") >= min_days).drop("__anchor")


def assign_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: Column | int,
                    chunk_ms: int = DEFAULT_TIME_CHUNK_MS) -> DataFrame:
    """Add ``session_start`` and ``session_reach`` (ts + gap) to every row.

    Each row covers the closed interval ``[ts, ts + gap]``; rows whose intervals
    overlap or touch, directly or through a chain, share a session.  With a fixed
    gap this is "a new session where the distance to the previous row exceeds the
    gap".  ``gap`` may be a column, giving each row its own inactivity gap.
    """
    gap_col = F.lit(gap) if isinstance(gap, int) else gap
    rows = df.withColumn("session_reach", F.col(ts) + gap_col)

    def flag_starts(scanned: DataFrame) -> DataFrame:
        starts = F.col("__prev_reach").isNull() | (F.col(ts) > F.col("__prev_reach"))
        return scanned.select("*", F.when(starts, F.col(ts)).alias("__start"))

    out = chained_scan(rows, keys, [ts], chunk_of(ts, chunk_ms),
                       {"__prev_reach": running_max(F.col("session_reach"))}, flag_starts,
                       {"session_start": running_max(F.col("__start"))})
    return out.drop("__prev_reach", "__start")


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                 chunk: Column, out: str = "prev") -> DataFrame:
    """Add ``out``: the ``value`` of the previous row of the key in ``order`` (null for the first).

    ``order`` columns sort ascending with nulls last.  Rows tied on the whole order
    see each other in arbitrary order.  The last earlier row is the maximum of
    ``struct(order, value)`` over earlier rows, which the chunked scan computes.
    """
    parts = []
    for o in order:
        parts += [F.col(o).isNull().alias(f"__null_{o}"), F.col(o).alias(f"__o_{o}")]
    key_struct = F.struct(*parts, F.col(value).alias("__v"))
    ordered = [F.col(o).asc_nulls_last() for o in order]
    scanned = prefix_scan(df.withColumn("__row", key_struct), keys, ordered, chunk,
                          {"__prev": running_max(F.col("__row"))}, include_current=False)
    return (scanned.withColumn(out, F.col("__prev")["__v"])
            .withColumn(f"{out}_exists", F.col("__prev").isNotNull())
            .drop("__row", "__prev"))


def merge_intervals(df: DataFrame, key: str, start: str, end: str, value: str,
                    gap_ms: int, chunk: Column, inclusive: bool = True) -> DataFrame:
    """Merge a key's intervals that start less than ``gap_ms`` after the previous one ends.

    Rows are ordered by (start, end); the gap compares with the previous row's end
    only.  A gap of exactly ``gap_ms`` starts a new group when ``inclusive`` (the
    default); negative gaps never do.  Rows with one start are always in one group.  Output: key, start, end (largest end),
    intervals, and the sum of ``value``.
    """
    last = F.struct(F.col(start).alias("s"), F.col(end).alias("e"))

    def flag_groups(scanned: DataFrame) -> DataFrame:
        gap = F.unix_millis(F.col(start)) - F.unix_millis(F.col("__prev.e"))
        new_group = F.col("__prev").isNull() | (gap >= gap_ms if inclusive else gap > gap_ms)
        return scanned.select("*", F.when(new_group, F.col(start)).alias("__gstart"))

    grouped = chained_scan(df, [key], [start, end], chunk, {"__prev": running_max(last)}, flag_groups,
                           {"__group": running_max(F.col("__gstart"))})
    # Rows that start together stay together, even if only the later of them begins a group.
    per_start = grouped.groupBy(key, start).agg(
        F.max("__group").alias("__group"), F.max(end).alias(end), F.count(F.lit(1)).alias("intervals"), F.sum(value).alias(value))
    return (per_start.groupBy(key, "__group")
            .agg(F.max(end).alias(end), F.sum("intervals").alias("intervals"), F.sum(value).alias(value))
            .withColumnRenamed("__group", start))
