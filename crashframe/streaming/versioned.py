"""Micro-batch outputs stored as one folder per batch id.

A streaming ``foreachBatch`` writer stores the state it produces for batch
``n`` under ``<path>/batch=<n>``. Replaying batch ``n`` after a failure
rewrites that same folder from the same inputs, so writes are idempotent, and
readers always take the newest complete folder, never a half-written one.

Large tables are cut into parts by a key, and a batch writes only the parts it
changes. The table then is the newest complete version of each part.

The version before the newest stays, as a replay reads it. Older ones go when
this process wrote them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

PREFIX = "batch="
_WRITTEN: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids with a complete folder (a ``_SUCCESS`` marker), ascending."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(PREFIX):]))
    return sorted(found)


def latest_before(spark: SparkSession, path: str, batch_id: int | None = None) -> int | None:
    vs = [v for v in versions(spark, path) if batch_id is None or v < batch_id]
    return vs[-1] if vs else None


def folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{PREFIX}{batch_id:012d}"


def _drop_old(spark: SparkSession, written: str, needed: Collection[str]) -> None:
    """Remove what this process wrote below ``written`` and nothing needs any more."""
    for path in [p for p in _WRITTEN if p.startswith(f"{written.rstrip('/')}/") and p not in needed]:
        fs, p = _fs(spark, path)
        fs.delete(p, True)
        _WRITTEN.discard(path)


def write(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(folder(path, batch_id))
    _WRITTEN.add(folder(path, batch_id))
    _drop_old(df.sparkSession, path, [folder(path, v) for v in versions(df.sparkSession, path)[-2:]])


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` if given), or empty."""
    v = latest_before(spark, path, before)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder(path, v))


def _parts(spark: SparkSession, path: str, key: str, before: int | None = None) -> dict[int, str]:
    """Newest complete folder of each part."""
    found = {}
    for v in versions(spark, path):
        if before is None or v < before:
            fs, root = _fs(spark, folder(path, v))
            for status in fs.listStatus(root):
                name = status.getPath().getName()
                if name.startswith(f"{key}="):
                    found[int(name[len(key) + 1:])] = f"{folder(path, v)}/{name}"
    return found


def read_parts(spark: SparkSession, path: str, key: str, schema: str, only: Collection[int] | None = None,
               before: int | None = None) -> DataFrame:
    """The table's rows, or those of the parts in ``only``; ``schema`` leaves out ``key``."""
    paths = [p for k, p in _parts(spark, path, key, before).items() if only is None or k in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_parts(df: DataFrame, path: str, key: str, batch_id: int) -> None:
    """Store new versions of the parts in ``df``, an integer column ``key`` telling them apart.

    A part must never lose all its rows. Rows of one part are written together,
    and Spark splits the tasks of parts that are too large.
    """
    spark = df.sparkSession
    df.hint("rebalance", key).write.mode("overwrite").partitionBy(key).parquet(folder(path, batch_id))
    now, earlier = _parts(spark, path, key), _parts(spark, path, key, batch_id)
    _WRITTEN.update(p for p in now.values() if p.startswith(folder(path, batch_id)))
    _drop_old(spark, path, {*now.values(), *earlier.values()})
