"""Session settings and shared storage locations.

Every job takes the caller's ``SparkSession``.  ``build_session`` is a convenience for
scripts and tests; on a cluster the session comes from ``spark-submit``.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for any timestamp rendering, adaptive execution
# for runtime partition coalescing, skew splitting and size-checked broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
# Keyed stream state on the executors' disks (and in the checkpoint), not in their memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
# A batch then adds its changes to the checkpoint instead of a copy of the whole state.
STATE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def build_session(master: str = "local[*]", app: str = "sluiceway",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and Spark runs in local
    mode (tests, notebooks) a fresh temporary folder is chosen and recorded in the
    session; on a cluster an unset value is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="sluiceway-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Have streams that start from now on keep their keyed state on disk, unless another store is set."""
    # Spark reports its default, the store in memory, like a choice.
    if "HDFSBacked" in spark.conf.get(STATE_STORE[0], "HDFSBacked"):
        spark.conf.set(*STATE_STORE)
        spark.conf.set(STATE_CHANGES, "true")


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Plan jobs adaptively inside the ``with`` block.

    A stream switches this off in the session of its micro-batches, for the sake of its
    state.  What is made of a finished batch has no state and gains by it.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have jobs whose tables are made inside the ``with`` block delete their shuffle files as they end.

    Spark keeps them otherwise until the driver collects its garbage, which may be after the last job.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path below the checkpoint root for one run of one job (not created yet)."""
    base = checkpoint_root(spark)
    return f"{base}/sluiceway/{purpose}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions runnable in Python workers.

    Operators that run Python on executors (data sources, pandas functions) are
    pickled with their code instead of by module reference, so workers need no
    installed copy of the package.
    """
    import sluiceway
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sluiceway)


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executors that
    wrote them.  What was shuffled on the way is deleted.
    """
    checkpoint_root(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)
