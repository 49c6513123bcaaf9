"""Aggregation helpers beyond Spark's built-ins."""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.scan import prefix_scan, running_sum


def seeded_sum(df: DataFrame, col: str, seed: float, part: str | None = None) -> DataFrame:
    """A fold with a seed: added once per group of ``part`` and once more when the groups merge.

    Spark's own partitions are an execution detail, so the grouping that receives
    the seed is an explicit column; without one the seed is added once.  Both
    levels are ordinary mergeable sums.  Gives the number of ``parts`` and the ``total``.
    """
    if part is None:
        return df.agg(F.lit(0).cast("bigint").alias("parts"), (F.coalesce(F.sum(col), F.lit(0)) + F.lit(seed)).alias("total"))
    per_part = df.groupBy(part).agg((F.coalesce(F.sum(col), F.lit(0)) + F.lit(seed)).alias("__part_total"))
    return per_part.agg(F.count("*").alias("parts"), (F.coalesce(F.sum("__part_total"), F.lit(0)) + F.lit(seed)).alias("total"))


def co_flat_map(left: DataFrame, right: DataFrame, left_fn: Callable[[DataFrame], Column],
                right_fn: Callable[[DataFrame], Column], name: str = "item") -> DataFrame:
    """Split each side's rows into many rows of one type, with a different rule per side, and merge.

    ``left_fn`` and ``right_fn`` return an array column for their side; every
    element becomes one output row.
    """
    return (left.select(F.explode(left_fn(left)).alias(name))
            .unionByName(right.select(F.explode(right_fn(right)).alias(name))))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, int]) -> DataFrame:
    """Per key the number of rows and, for each of ``shares`` (name to percent), the smallest value that so many rows don't exceed.

    Rows are first counted per value.  The running count over a key's values is scanned in
    chunks of near values, so no task holds all values of a busy key.  Keys and values must not be null.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("__n"))
    # 64 chunks for each doubling of the value, in the order of the values.
    chunk = (F.signum(value) * F.floor(64 * F.log2(1 + F.abs(value)))).cast("bigint")
    below = prefix_scan(counts, keys, [value], chunk, {"__below": running_sum(F.col("__n"))})
    total = counts.groupBy(*keys).agg(F.sum("__n").alias("rows"))
    reached = below.join(total, list(keys))
    smallest = [F.min(F.when(100 * F.col("__below") >= share * F.col("rows"), F.col(value))).alias(name) for name, share in shares.items()]
    return reached.groupBy(*keys).agg(F.first("rows").alias("rows"), *smallest)
