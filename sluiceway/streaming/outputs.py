"""Several outputs of one stream, each batch in them exactly once.

Every attempt at a micro-batch writes all its outputs to folders of its own and then a
marker.  Readers take the first marked attempt of each batch, so a batch that failed half
way and ran again leaves nothing behind, and nothing is ever replaced.  What one batch hands
to the next (open sessions, a high-water mark) is an output like the others.
"""

from __future__ import annotations

import uuid
from typing import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import adaptive_execution

MARKER = "batch bigint, attempt string"


class BatchOutputs:
    """The outputs below ``root``, a folder that only this stream writes to."""

    def __init__(self, root: str):
        self.root = root
        self._last: tuple[int, str] | None = None

    def _path(self, name: str, batch: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch={batch}/attempt={attempt}"

    def _markers(self, spark: SparkSession) -> DataFrame:
        """The first finished attempt of each batch."""
        try:
            found = spark.read.schema(f"finished boolean, {MARKER}").parquet(f"{self.root}/finished").where("finished")
        except AnalysisException:
            found = spark.createDataFrame([], MARKER)
        return found.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def before(self, spark: SparkSession, name: str, batch: int) -> DataFrame | None:
        """What the batch before ``batch`` wrote as ``name``; none at the start.

        Only the first batch after a start has to look for it.
        """
        if self._last is None or self._last[0] >= batch:
            row = self._markers(spark).where(F.col("batch") < batch).orderBy(F.desc("batch")).first()
            self._last = (row["batch"], row["attempt"]) if row else None
        return spark.read.parquet(self._path(name, *self._last)) if self._last else None

    def write(self, spark: SparkSession, batch: int, outputs: Mapping[str, DataFrame], by: Mapping[str, Sequence[str]] | None = None) -> None:
        """Write all ``outputs`` of one batch; ``by`` names the partition columns of some."""
        attempt = f"try-{uuid.uuid4().hex}"
        # Without adaptive execution Spark ignores the hint.
        with adaptive_execution(spark):
            for name, frame in outputs.items():
                columns = (by or {}).get(name, ())
                # Few files for each partition, and large partitions still written by several tasks.
                laid_out = frame.hint("rebalance", *columns) if columns else frame
                laid_out.write.partitionBy(*columns).parquet(self._path(name, batch, attempt))
        spark.createDataFrame([(True,)], "finished boolean").coalesce(1).write.parquet(self._path("finished", batch, attempt))
        self._last = (batch, attempt)

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Output ``name`` of all batches, each once; ``schema`` includes its partition columns."""
        found = spark.read.schema(f"{schema}, {MARKER}").parquet(f"{self.root}/{name}")
        # One row per batch.
        return found.join(F.broadcast(self._markers(spark)), ["batch", "attempt"]).drop("batch", "attempt")

    def last(self, spark: SparkSession, name: str) -> DataFrame | None:
        """Output ``name`` of the last finished batch."""
        return self.before(spark, name, (1 << 62))
