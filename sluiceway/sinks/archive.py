"""Pack many small files into one key-sorted, indexed archive of (name, content) records.

The archive is Parquet: records are range-partitioned and sorted by name, so each
part file covers one name range and its row-group statistics let a lookup by
name read only the part (and row group) that can hold it.  A small index table
lists each part's first and last name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pack_sorted(files: DataFrame, path: str, parts: int | None = None) -> None:
    """Write (name, content) records sorted by name, plus an index of name ranges."""
    ordered = files.repartitionByRange(parts, "name") if parts else files.repartitionByRange("name")
    ordered.sortWithinPartitions("name").write.parquet(f"{path}/data")
    data = files.sparkSession.read.parquet(f"{path}/data")
    (data.groupBy(F.col("_metadata.file_name").alias("part"))
     .agg(F.min("name").alias("first_name"), F.max("name").alias("last_name"),
          F.count(F.lit(1)).alias("records"))
     .coalesce(1).write.parquet(f"{path}/index"))


def archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive as (name, content), usable as any job's input."""
    return spark.read.parquet(f"{path}/data").select("name", "content")


def archive_lookup(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The record with this name; the filter is pushed into the Parquet scan."""
    return archive_scan(spark, path).where(F.col("name") == name)


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/index")
