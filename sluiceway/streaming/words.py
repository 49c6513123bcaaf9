"""Streaming word counts over a message log read as a stream.

Records are deduplicated on their log position before counting, so a replayed
record is counted once (the deduplication state is kept in the checkpoint).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.strings import whitespace_tokens
from sluiceway.session import keep_state_on_disk
from sluiceway.sinks.hash_store import hash_write
from sluiceway.streaming.runner import foreach_batch, run_available

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(stream: DataFrame, topic: str | None = None, replay_delay: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) once, also across micro-batches and restarts.

    By default every record key seen is kept in the query's state, which is
    exact whenever a replay arrives.  When replays are known to arrive within
    ``replay_delay`` (such as ``"1 hour"``) of the record's timestamp, the state
    is bounded by a watermark on that timestamp instead.
    """
    if stream.isStreaming:
        keep_state_on_disk(stream.sparkSession)
    if topic is not None:
        stream = stream.where(F.col("topic") == topic)
    if replay_delay is not None and stream.isStreaming:
        return stream.withWatermark("timestamp", replay_delay).dropDuplicatesWithinWatermark(RECORD_KEY)
    return stream.dropDuplicates(RECORD_KEY)


def token_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running count per white-space separated token (works on batch and stream frames)."""
    return (lines.select(F.explode(whitespace_tokens(col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def live_word_counts(records: DataFrame, table_path: str, checkpoint: str, topic: str = "words",
                     name: str | None = None):
    """Maintain the complete word counts as versions of a Parquet table, one per batch.

    Every batch adds a complete version under ``table_path/version=<batch id>``;
    :func:`latest_version_sql` reads the newest one, so readers query the current
    counts while the stream runs and no file is ever replaced.
    """
    counts = token_counts(distinct_records(records, topic))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table_path}/version={batch_id:012d}/attempt={uuid.uuid4().hex}")

    return run_available(foreach_batch(counts, publish, checkpoint, mode="complete", name=name))


def resumable_word_counts(records: DataFrame, store: str, hash_name: str, checkpoint: str,
                          topic: str = "words", max_batches_hint: int | None = None):
    """Count words into a keyed hash store, resuming from ``checkpoint`` after a stop.

    Offsets and running counts are checkpointed together; every batch writes the
    absolute count of the words it touched, so a replayed batch changes nothing.
    """
    counts = token_counts(distinct_records(records, topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        hash_write(batch, store, hash_name, "word", "count", batch_id)

    return run_available(foreach_batch(counts, write, checkpoint, mode="update"))


def per_batch_word_counts(records: DataFrame, out_path: str, checkpoint: str, topic: str = "words"):
    """Word counts of each micro-batch on its own, tagged with the batch id; nothing carries over."""
    lines = distinct_records(records, topic).select("value")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        (token_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.parquet(f"{out_path}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"))

    return run_available(foreach_batch(lines, count_batch, checkpoint, mode="append"))


def latest_version_sql(table_path: str) -> str:
    """SQL selecting the newest version of a table written by :func:`live_word_counts`."""
    src = f"parquet.`{table_path}`"
    newest = f"(SELECT max(version) FROM {src})"
    # A retried batch leaves a second, identical attempt; read one of them.
    return (f"SELECT word, count FROM {src} WHERE version = {newest} "
            f"AND attempt = (SELECT max(attempt) FROM {src} WHERE version = {newest})")
