"""Two text feeds with their own separators, connected into one stream of tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.strings import split_drop_trailing
from sluiceway.streaming.runner import run_available
from sluiceway.streaming.words import RECORD_KEY, distinct_records


def feed_tokens(records: DataFrame, separator: str) -> DataFrame:
    """One row per piece of every value, with its ``position``; empty pieces at the end are dropped.

    A value without the separator is one piece, an empty value included.
    """
    return distinct_records(records).select(*RECORD_KEY, F.posexplode(split_drop_trailing("value", separator)).alias("position", "token"))


def connect_feeds(first: DataFrame, second: DataFrame, separators: tuple[str, str], out: str, checkpoint: str) -> None:
    """Append the tokens of both streams to the table ``out``, each record once."""
    tokens = feed_tokens(first, separators[0]).unionByName(feed_tokens(second, separators[1]))
    run_available(tokens.writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint))
