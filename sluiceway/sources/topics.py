"""Message-log topics: subscribe and decode, publish and encode.

The reader and writer use Spark's Kafka connector where it is installed; the
decode and encode projections also apply to a dump of the log (such as the
``topic_records`` table), so jobs run the same on either.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def decode_records(raw: DataFrame, key_type: str = "string") -> DataFrame:
    """Topic, partition, offset, key (UTF-8 text or an integer), value (UTF-8 text) and timestamp."""
    key = F.col("key").cast("string")
    if key_type != "string":
        key = key.try_cast(key_type)
    return raw.select("topic", "partition", "offset", key.alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp")


def topic_source(spark: SparkSession, servers: str, topics: Sequence[str], start: str = "earliest",
                 key_type: str = "string") -> DataFrame:
    """Subscribe to topics as a stream from the earliest or latest offsets and decode the records."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", start).load())
    return decode_records(raw, key_type)


def encode_records(df: DataFrame, value: Column, key: Column | None = None, record_id: Column | None = None) -> DataFrame:
    """Key and value as text, plus a stable record id header so readers can drop duplicates."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    if record_id is not None:
        cols.append(F.array(F.struct(F.lit("record_id").alias("key"),
                                     record_id.cast("string").cast("binary").alias("value"))).alias("headers"))
    return df.select(*cols)


def topic_sink(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """A stream writer publishing encoded records to ``topic`` (at least once)."""
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint))
