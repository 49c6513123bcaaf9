"""Read the shop's Parquet tables, as batch or as a stream.

Each table is one Parquet file or folder named ``<name>.parquet`` inside a data
folder.  Readers select only what callers use; Catalyst prunes the columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Schemas already read, keyed by path and modification time, so repeated reads of
# an unchanged table skip the Parquet footer; the file listing stays fresh.
_SCHEMAS: dict[tuple[str, float], object] = {}


def _mtime(path: str) -> float | None:
    local = path[len("file:"):] if path.startswith("file:") else path
    try:
        return os.stat(local).st_mtime if "://" not in local else None
    except OSError:
        return None


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table (columns and filters are pruned by the callers' plans)."""
    path = table_path(folder, name)
    stamp = _mtime(path)
    if stamp is None:
        return spark.read.parquet(path)
    schema = _SCHEMAS.get((path, stamp))
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[(path, stamp)] = df.schema
    else:
        df = spark.read.schema(schema).parquet(path)
    return df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream, with the schema taken from the batch reader.

    A table stored as a folder is streamed as it is (new part files become new
    micro-batches); a single ``<name>.parquet`` file is selected by name from the
    data folder.
    """
    path = table_path(folder, name)
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or os.path.isdir(local):
        # A table folder: every new part file is picked up by the next batch.
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
