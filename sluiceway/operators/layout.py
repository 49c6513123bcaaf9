"""Data layout: total orders, bucket routing, key ranges and grouped sorted output."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluiceway.session import reliable_checkpoint

_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """1-based position of every row in one total order, without a single-task window.

    The rows are range-partitioned and sorted, numbered within each partition by
    ``monotonically_increasing_id`` (partition index in the high bits), and the
    sorted result is checkpointed so that the numbering is fixed.  Per-partition
    counts (one row per partition, so their size is bounded by the partition
    count) give each partition's offset.
    """
    numbered = reliable_checkpoint(df.orderBy(*order).withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__id"), _LOCAL_BITS)
    counts = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    local = F.col("__id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    joined = numbered.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return joined.withColumn(out, (F.col("__offset") + local + 1).cast("bigint")).drop("__id", "__part", "__offset")


def bucket_by_mapping(key: Column, mapping: Mapping[str, int], default: int) -> Column:
    """Bucket number of a key: listed keys go to fixed buckets, all others to ``default``."""
    expr = F.lit(default)
    for k, b in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(b)).otherwise(expr)
    return expr.cast("int")


def bucket_by_splits(key: Column, splits: Sequence[str]) -> Column:
    """Number of split points that are less than or equal to the key (byte order)."""
    total = F.lit(0)
    for s in splits:
        total = total + F.when(key >= F.lit(s), 1).otherwise(0)
    return total.cast("int")


def sorted_groups(df: DataFrame, key: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Every row, grouped by ``key`` ascending and sorted by ``order`` within a key.

    Range partitioning on the key keeps each key in one partition and the
    partitions in key order, so the written files are globally ordered.
    """
    parted = df.repartitionByRange(partitions, key) if partitions else df.repartitionByRange(key)
    return parted.sortWithinPartitions(F.col(key).asc(), *order)


def hash_partitions(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Equal keys land in the same one of ``n`` partitions."""
    return df.repartition(n, *keys)


def rebalance(df: DataFrame, n: int, mode: str = "random") -> DataFrame:
    """Spread rows over ``n`` partitions: ``random`` (round robin, a shuffle) or ``local``
    (merge neighbouring partitions without a shuffle)."""
    if mode == "random":
        return df.repartition(n)
    if mode == "local":
        return df.coalesce(n)
    raise ValueError(mode)
