"""Jobs over ``applications`` and ``positions``: map-side, reduce-side and default lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.strings import register_sql_functions, strip_ws
from sluiceway.operators.joins import bounded_broadcast, latest_per_key
from sluiceway.session import scratch_path
from sluiceway.sinks.files import text_sink
from sluiceway.sources.tables import read_table

_OUT = ["user_id", "position_id", "position_name", "apply_date"]


def _applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applications")


def latest_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One name per position id: the one on the largest line number."""
    positions = read_table(spark, folder, "positions")
    return latest_per_key(positions, "position_id", "line_no", ["name"]).withColumnRenamed("name", "position_name")


def _written(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    text_sink(df.select(*_OUT), scratch_path(spark, purpose))
    return df.select(*_OUT)


def applications_map_join(spark: SparkSession, folder: str) -> DataFrame:
    """Applications joined to non-blank position names; the rest are dropped (inner join)."""
    dim = latest_positions(spark, folder).where(strip_ws("position_name") != "")
    joined = _applications(spark, folder).join(bounded_broadcast(dim), "position_id", "inner")
    return _written(joined, spark, "applications_map_join")


_POS = """
WITH pos AS (SELECT position_id, arg_max(name, line_no) AS name FROM positions GROUP BY position_id)
"""

APPLICATIONS_MAP_JOIN_SQL = _POS + r"""
SELECT a.user_id, a.position_id, p.name AS position_name, a.apply_date
FROM applications a JOIN pos p ON a.position_id = p.position_id
WHERE regexp_replace(p.name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') <> ''
"""


def applications_reduce_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every application once, with its position name or null (left join)."""
    joined = _applications(spark, folder).join(bounded_broadcast(latest_positions(spark, folder)),
                                               "position_id", "left")
    return _written(joined, spark, "applications_reduce_join")


APPLICATIONS_REDUCE_JOIN_SQL = _POS + """
SELECT a.user_id, a.position_id, p.name AS position_name, a.apply_date
FROM applications a LEFT JOIN pos p ON a.position_id = p.position_id
"""


def applications_position_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every application with its position name, or 'unknown' when the position is missing."""
    joined = _applications(spark, folder).join(bounded_broadcast(latest_positions(spark, folder)),
                                               "position_id", "left")
    return joined.select("user_id", "position_id",
                         F.coalesce("position_name", F.lit("unknown")).alias("position_name"), "apply_date")


APPLICATIONS_POSITION_LOOKUP_SQL = _POS + """
SELECT a.user_id, a.position_id, coalesce(p.name, 'unknown') AS position_name, a.apply_date
FROM applications a LEFT JOIN pos p ON a.position_id = p.position_id
"""


def position_name_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Every position name with '666' appended, through the registered SQL function."""
    register_sql_functions(spark)
    return read_table(spark, folder, "positions").select(
        "line_no", "position_id", F.expr("append_suffix(name)").alias("suffixed"))


POSITION_NAME_SUFFIX_SQL = """
SELECT line_no, position_id, CASE WHEN name = '' THEN '' ELSE name || '666' END AS suffixed FROM positions
"""
