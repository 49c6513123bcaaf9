"""Shared text expressions: words, shingle hashes and one-time binding of an expression."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import scratch_path

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it.

    A column repeated inside a lambda would be computed again for each element.
    """
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of characters between white space (space, tab, line breaks); null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))


def window_hashes(tokens: Column, width: int) -> Column:
    """One 64-bit hash per run of ``width`` tokens; empty for fewer tokens."""
    count = F.size(tokens) - F.lit(width - 1)
    return F.when(count < 1, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                    lambda i: F.xxhash64(F.slice(tokens, i, width))))


def text_key(text: Column) -> Column:
    """The same for exact copies only; null is empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def most_frequent(counts: DataFrame, most: int, n: str = "n") -> DataFrame:
    """The rows of ``counts`` above a threshold of ``n`` that at most ``most`` rows pass.

    Only the sizes of some hundred levels of ``n`` are gathered; rows that tie stay or go together.
    """
    level, lowest, held = F.floor(8 * F.log2(n)), None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        lowest = row["level"]
    return counts.where(level >= lowest) if lowest is not None else counts.limit(0)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a written table with ``__row``, a number that stays the row's own however often it is read."""
    path = scratch_path(docs.sparkSession, "numbered")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


# Texts that Python workers receive at once: by default Spark sends 10,000 rows, however long they are.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have Python workers receive texts in batches of a few megabytes from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


# Keys are told apart roughly by this many slots; a table of all of them is small enough to broadcast.
SLOTS = 1 << 19


def slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slots_of(keys: DataFrame, key: str) -> DataFrame:
    """(slot) of all ``keys``, at most SLOTS rows, to settle most rows of a join before any is shuffled."""
    return F.broadcast(keys.select(slot(key).alias("slot")).distinct())
