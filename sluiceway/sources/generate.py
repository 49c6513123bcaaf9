"""Generated inputs: number ranges and synthetic access-log rows, computed in parallel.

Generated rows come from arithmetic on the row number (hashing it with a seed),
so every partition produces its share independently and reruns give the same rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_source(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """The integers lo..hi inclusive as column ``id``."""
    return spark.range(lo, hi + 1, numPartitions=partitions)


def generate_access_log(spark: SparkSession, n: int, domains: Sequence[str], seed: int = 42,
                        start_ms: int = 0, step_ms: int = 1000, partitions: int | None = None) -> DataFrame:
    """``n`` rows of (time_ms, domain, traffic): a random domain and traffic in [1000, 1001)."""
    ids = spark.range(0, n, numPartitions=partitions)
    h = F.xxhash64(F.col("id"), F.lit(seed))
    pick = F.pmod(h, F.lit(len(domains))).cast("int")
    return ids.select(
        (F.lit(start_ms) + F.col("id") * step_ms).alias("time_ms"),
        F.element_at(F.array(*[F.lit(d) for d in domains]), pick + 1).alias("domain"),
        (F.lit(1000.0) + F.pmod(F.xxhash64(F.col("id"), F.lit(seed + 1)), F.lit(1_000_000)) / 1e6).alias("traffic"))
