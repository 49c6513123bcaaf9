"""Jobs over ``app_usage``: per-user gaps between intervals and merged sessions of use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.operators.scan import chunk_of, time_chunk_ms
from sluiceway.operators.sequences import merge_intervals, previous_row
from sluiceway.sources.tables import read_table

MERGE_GAP_MS = 10 * 60 * 1000


def _usage(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_usage")


def _chunk(spark: SparkSession):
    return chunk_of(F.unix_millis(F.col("start_time")), time_chunk_ms(spark))


def usage_merge_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a user's intervals starting less than 10 minutes after the previous one ends."""
    rows = _usage(spark, folder).where(F.col("end_time").isNotNull())
    merged = merge_intervals(rows, "uid", "start_time", "end_time", "num", MERGE_GAP_MS, _chunk(spark))
    return merged.select("uid", "start_time", "end_time", "intervals", F.col("num").cast("bigint"))


USAGE_MERGE_INTERVALS_SQL = """
WITH o AS (SELECT *, lag(end_time) OVER (PARTITION BY uid ORDER BY start_time, end_time) AS prev_end
           FROM app_usage WHERE end_time IS NOT NULL),
s AS (SELECT uid, start_time, max(CASE WHEN prev_end IS NULL OR epoch_ms(start_time) - epoch_ms(prev_end) >= 600000 THEN 1 ELSE 0 END) AS breaks,
        max(end_time) AS end_time, count(*) AS intervals, sum(num) AS num FROM o GROUP BY 1, 2),
g AS (SELECT *, sum(breaks) OVER (PARTITION BY uid ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS gid FROM s)
SELECT uid, min(start_time) AS start_time, max(end_time) AS end_time, CAST(sum(intervals) AS BIGINT) AS intervals, CAST(sum(num) AS BIGINT) AS num
FROM g GROUP BY uid, gid
"""


def usage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every interval with the time since the end of the user's previous interval."""
    rows = _usage(spark, folder)
    with_prev = previous_row(rows, ["uid"], ["start_time", "end_time"], "end_time", _chunk(spark), out="__prev_end")
    gap = F.when(~F.col("__prev_end_exists"), F.lit(0)).otherwise(
        F.unix_millis("start_time") - F.unix_millis("__prev_end"))
    return with_prev.select("uid", "start_time", "end_time", "num", gap.cast("bigint").alias("gap_ms"))


USAGE_GAPS_SQL = """
WITH o AS (SELECT *, lag(end_time) OVER (PARTITION BY uid ORDER BY start_time, end_time NULLS LAST) AS prev_end,
                  row_number() OVER (PARTITION BY uid ORDER BY start_time, end_time NULLS LAST) AS rn FROM app_usage)
SELECT uid, start_time, end_time, num,
       CASE WHEN rn = 1 THEN 0 ELSE epoch_ms(start_time) - epoch_ms(prev_end) END AS gap_ms
FROM o
"""
