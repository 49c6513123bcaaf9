"""A keyed hash store on shared storage: ``HSET name field value`` in bulk.

Each write is one batch of (field, value) pairs stored under its batch id, in a
folder of its own per attempt; a replayed batch writes the same absolute values
again, so replays are harmless and nothing is ever replaced.  Reading the store
takes, per field, the value of the newest batch that wrote it.  Values are text,
as in a Redis hash.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hash_write(df: DataFrame, store: str, name: str, field: str, value: str, batch_id: int) -> None:
    """Set ``field -> value`` (as text) for every row; the batch id orders competing writes."""
    (df.select(F.lit(name).alias("name"), F.col(field).cast("string").alias("field"),
               F.col(value).cast("string").alias("value"), F.lit(batch_id).cast("bigint").alias("batch_id"))
     .write.parquet(f"{store}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"))


def hash_read(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The current content of one hash: field and value, the newest write of each field."""
    rows = spark.read.parquet(store).where(F.col("name") == name)
    newest = F.max(F.struct(F.col("batch_id").alias("b"), F.col("value").alias("v")))
    return rows.groupBy("field").agg(newest.alias("__n")).select("field", F.col("__n.v").alias("value"))
