"""File outputs.  Each writer takes the target path from the caller.

Writers fail rather than replace an existing path unless the caller asks for another mode.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_split(df: DataFrame, path: str, by: str, mode: str = "errorifexists") -> None:
    """Write each value of ``by`` to its own folder (``path/by=value``) in one pass."""
    df.write.mode(mode).partitionBy(by).parquet(path)


def read_split(spark: SparkSession, path: str, by: str, value) -> DataFrame:
    """Read back one output of :func:`write_split` (partition pruning skips the others)."""
    return spark.read.parquet(path).where(F.col(by) == F.lit(value)).drop(by)


def text_sink(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists",
              null_text: str = "") -> None:
    """Write every row as one delimited text line (columns in order, nulls as ``null_text``)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Typed read of delimited text; the declared schema overrides any header names."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", "PERMISSIVE").csv(path))


def write_sorted(df: DataFrame, path: str, order: Sequence, mode: str = "errorifexists") -> None:
    """Write one totally ordered output: range-partitioned files in order, sorted inside."""
    df.orderBy(*order).write.mode(mode).parquet(path)
