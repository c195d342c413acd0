"""Session settings and shared storage locations.

Every job in this package reads time text as UTC wall-clock time, so the
session time zone must be UTC. Jobs that need durable scratch space (cut
lineage, streaming checkpoints, written results of a query) put it under the
folder the cluster names in ``spark.checkpoint.dir``; only when the session has
none do they choose one on its default file system.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_PRIVATE_ROOTS: dict[str, str] = {}


def _default_root(spark: SparkSession) -> str:
    """A folder that every executor of the session can reach."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() != "file":
        return f"{fs.getHomeDirectory()}/.crashframe"
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.mkdtemp(prefix="crashframe-ckpt-")
    raise RuntimeError(f"Set {CHECKPOINT_CONF} to a folder that all executors share")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. When the session names none, it is a
    folder on the default file system; a folder on the local disk is taken only
    if driver and executors are one process.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = _PRIVATE_ROOTS.get(sc.applicationId)
        if root is None:
            root = _PRIVATE_ROOTS[sc.applicationId] = _default_root(spark)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/crashframe/{purpose}/{uuid.uuid4().hex}"


#: Streaming state on disk; a task closes its store when it is done, so open stores don't add up.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for what is planned within; the earlier ones return afterwards."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def disk_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started within keep their state on disk instead of in memory."""
    return settings(spark, DISK_STATE)


def local_test_session(app: str = "crashframe-tests", cores: int = 4) -> SparkSession:
    """A small local session with the settings the package expects."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("CRASHFRAME_DRIVER_MEMORY", "4g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return use_utc(spark)
