"""Jobs over many small text files: pack them into a sorted archive and use it as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.plans.topics import word_counts
from sluiceway.sinks.archive import archive_scan, pack_sorted
from sluiceway.sources.files import whole_files


def archive_files(spark: SparkSession, root: str, archive: str) -> DataFrame:
    """Pack every file below ``root`` into a name-sorted archive and read it back.

    Returns one row per file: name (path relative to ``root``), content (whole
    text, blank lines included) and chars (code points).  A word count over the
    archive is written beside it, showing the archive used as job input.
    """
    pack_sorted(whole_files(spark, root), archive)
    records = archive_scan(spark, archive)
    word_counts(records, "content").write.parquet(f"{archive}/word_counts")
    return records.select("name", "content", F.char_length("content").cast("bigint").alias("chars"))
