"""Jobs that read ``topic_records`` as a stream, with checkpoints under the session's root.

Each call starts a fresh checkpoint, processes everything available and returns
the sink's final content.  Pointed at a live source with a processing-time
trigger, the same queries keep running and resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans.topics import TOPIC_DECODE_SQL as BATCH_TOPIC_DECODE_SQL
from sluiceway.plans.topics import WORD_COUNT_SQL
from sluiceway.session import scratch_path
from sluiceway.functions.strings import normalized
from sluiceway.sources.tables import read_table, stream_table
from sluiceway.streaming.clock import arrival_windows, clock_timer_sums, stamp_arrivals
from sluiceway.streaming.runner import run_available
from sluiceway.streaming.words import (
    RECORD_KEY,
    distinct_records,
    latest_version_sql,
    live_word_counts,
    per_batch_word_counts,
)

LIVE_WORD_COUNTS_VIEW = "live_word_counts"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "topic_records")


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative word counts of the words topic, kept as a table SQL can query while it runs."""
    path = scratch_path(spark, "stream_word_count")
    table = f"{path}/table"
    # The view exists before the stream starts; every batch rewrites the table
    # behind it, so SQL sees the current counts while the stream runs.
    spark.createDataFrame([], "word string, count bigint").write.parquet(f"{table}/version=-1/attempt=start")
    # A SQL view is resolved again on every use, so it always reads the newest
    # version written by the running stream.
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {LIVE_WORD_COUNTS_VIEW} AS {latest_version_sql(table)}")
    live_word_counts(_records(spark, folder), table, f"{path}/checkpoint")
    return spark.table(LIVE_WORD_COUNTS_VIEW).select("word", "count")


def per_batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the words topic within each micro-batch, tagged with the batch id."""
    path = scratch_path(spark, "per_batch_word_count")
    per_batch_word_counts(_records(spark, folder), f"{path}/out", f"{path}/checkpoint")
    # A retried batch leaves a second, identical attempt: keep one per batch.
    return spark.read.parquet(f"{path}/out").select("batch_id", "word", "count").dropDuplicates(["batch_id", "word"])


def topic_decode_stream(records: DataFrame, out_path: str, checkpoint: str):
    """Append each log record once to ``out_path``; consumed files are recorded in the checkpoint."""
    distinct = distinct_records(records).select(*RECORD_KEY, "key", "value", "timestamp")
    writer = (distinct.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return run_available(writer)


def topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the log once, read as a stream from the earliest position."""
    path = scratch_path(spark, "topic_decode")
    topic_decode_stream(_records(spark, folder), f"{path}/out", f"{path}/checkpoint")
    return spark.read.parquet(f"{path}/out").select("topic", "partition", "offset", "key", "value", "timestamp")


# The streamed results equal the batch results over the whole table.
STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL
TOPIC_DECODE_SQL = BATCH_TOPIC_DECODE_SQL


def clock_timer_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, action amounts summed and emitted at every whole minute of the clock.

    A replay has no wall clock of its own, so each row's ``ts_ms`` serves as the
    moment it arrived; a live feed uses :func:`sluiceway.streaming.clock.clock_timer_stream`.
    """
    rows = read_table(spark, folder, "user_actions").select("user_id", "amount", "ts_ms")
    return clock_timer_sums(rows, "user_id", "amount", "ts_ms").select("user_id", "emit_at_ms", "amount", "events")


CLOCK_TIMER_SUM_SQL = """
SELECT user_id, (CAST(floor(ts_ms / 60000.0) AS BIGINT) + 1) * 60000 AS emit_at_ms, sum(amount) AS amount,
       count(*) AS events
FROM user_actions GROUP BY 1, 2
"""


def arrival_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Action amounts per type and overall in tumbling, sliding and session windows of arrival time.

    The table is read as a stream; every row is stamped with the processing time
    of the micro-batch that read it, and the windows are computed on that stamp.
    """
    path = scratch_path(spark, "arrival_time_windows")
    actions = stream_table(spark, folder, "user_actions").select(
        normalized("action").alias("action"), "amount")
    stamp_arrivals(actions, f"{path}/stamped", f"{path}/checkpoint")
    return arrival_windows(spark.read.parquet(f"{path}/stamped"), "action", "amount")
