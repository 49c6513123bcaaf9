"""JSON-lines readers: inferred, split into parsed and corrupt records, or typed as maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.json import STRICT, is_json_object


def json_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON lines; with no schema, nested arrays and structs are inferred and absent fields are null."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(path)


def json_split_corrupt(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, corrupt lines) of a JSON-lines file; corrupt lines keep their raw text.

    A line is corrupt when it is not exactly one JSON object.  Works when no line
    is corrupt (the corrupt frame is then empty).
    """
    lines = spark.read.text(path).withColumn("__ok", is_json_object(F.col("value")))
    parsed = lines.where("__ok").select(F.from_json("value", schema).alias("r")).select("r.*")
    corrupt = lines.where(~F.col("__ok")).select(F.col("value").alias("raw"))
    return parsed, corrupt


def split_json_lines(spark: SparkSession, path: str, schema: str, out: str) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, corrupt lines) of JSON lines that are read once: both kinds are written below ``out`` and read from there."""
    lines = spark.read.text(path).select("value", is_json_object(F.col("value")).alias("whole"))
    lines.write.partitionBy("whole").parquet(out)
    written = spark.read.schema("value string, whole boolean").parquet(out)
    orders = written.where("whole").select(F.from_json("value", schema, STRICT).alias("r")).select("r.*")
    return orders, written.where(~F.col("whole")).select(F.col("value").alias("raw"))


def json_scan_map(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines read with a schema holding map fields; a mistyped map value nulls that whole map."""
    return spark.read.text(path).select(F.from_json("value", schema).alias("r")).select("r.*")
