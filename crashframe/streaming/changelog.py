"""Accident reports stored with their changes beside them.

The reports lie in a base that is written once. A batch of changes adds a small
folder with the latest change of each report it touches, so a few changes cost a
few rows, whatever the size of the table. Readers merge both; every version stays
readable. ``compact`` writes a new base when the changes have grown.

A folder counts once it has its success mark, and writing a version again
replaces it, so stops and repeated deliveries do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.operators import changes as CH
from crashframe.session import settings
from crashframe.sources.tables import ACCIDENT_COLUMNS, ACCIDENT_DDL
from crashframe.streaming import versioned

SCHEMA = f"received_at timestamp, update_id bigint, op string, {ACCIDENT_DDL}"
COLUMNS = ["received_at", "update_id", "op", *ACCIDENT_COLUMNS]


def create(raw: DataFrame, table: str) -> None:
    """Store ``raw`` as version 0 of ``table``."""
    plain = raw.select(F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("update_id"), F.lit(None).cast("string").alias("op"), *ACCIDENT_COLUMNS)
    plain.write.mode("overwrite").parquet(versioned.folder(f"{table}/base", 0))


def append(changes: DataFrame, table: str, version: int | Column) -> None:
    """Add changes as one version, or as several if ``version`` is a column.

    Versions count from 1. Only the latest change of each report in a version is kept.
    """
    rows = changes.withColumn("batch", version if isinstance(version, Column) else F.lit(version))
    image = F.struct(*(F.col(f"`{c}`") for c in COLUMNS))
    latest = rows.groupBy("batch", F.col("id").alias("key")).agg(F.max_by(image, F.struct("received_at", "update_id")).alias("image")).select("batch", "image.*")
    spark = changes.sparkSession
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        latest.hint("rebalance", "batch").write.mode("overwrite").partitionBy("batch").parquet(f"{table}/changes")
    fs, root = versioned._fs(spark, f"{table}/changes")
    for status in fs.listStatus(root):
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and not fs.exists(mark):
            fs.create(mark).close()


def _stored(spark: SparkSession, table: str, version: int | None = None) -> tuple[int, DataFrame, DataFrame]:
    """Number of the newest base up to ``version``, its rows, and the changes after it with their ``batch``."""
    newest = versioned.latest_before(spark, f"{table}/base", None if version is None else version + 1)
    if newest is None:
        raise ValueError(f"{table} has no version {version or 0}")
    base = spark.read.schema(SCHEMA).parquet(versioned.folder(f"{table}/base", newest))
    folder = f"{table}/changes"
    later = [v for v in versioned.versions(spark, folder) if v > newest and (version is None or v <= version)]
    if not later:
        return newest, base, spark.createDataFrame([], f"{SCHEMA}, batch int")
    changes = spark.read.schema(f"{SCHEMA}, batch int").option("basePath", folder).parquet(*(f"{folder}/batch={v}" for v in later))
    return newest, base, changes


def read(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The reports as of ``version``, by default the newest one."""
    _, base, changes = _stored(spark, table, version)
    every = base.where("update_id is not null").unionByName(changes.drop("batch"))
    return CH.apply_changes(base.where("update_id is null").select(*ACCIDENT_COLUMNS), every)


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    """All versions since the newest base at once: each report with the versions ``since`` and before ``until`` (null: still there).

    A change that arrives in a later version than a newer one has no effect, as in ``read``.
    """
    first, base, changes = _stored(spark, table)
    every = base.where("update_id is not null").withColumn("batch", F.lit(first)).unionByName(changes)
    order = F.struct("received_at", "update_id")
    by_id = Window.partitionBy("id").orderBy("batch")
    before = F.max(order).over(by_id.rowsBetween(Window.unboundedPreceding, -1))
    valid = every.withColumn("before", before).where(F.col("before").isNull() | (order > F.col("before"))).withColumn("until", F.lead("batch").over(by_id))
    changed = valid.groupBy("id").agg(F.min("batch").alias("until"))
    originals = base.where("update_id is null").select(*ACCIDENT_COLUMNS, F.lit(first).alias("since")).join(changed, "id", "left")
    return originals.unionByName(valid.where("op != 'delete'").select(*ACCIDENT_COLUMNS, F.col("batch").alias("since"), "until"))


def compact(spark: SparkSession, table: str) -> int:
    """Write the newest version as a new base and return its number.

    Changed reports keep the mark of their latest change, deleted ones too, so a
    late older change still has no effect.
    """
    newest, base, changes = _stored(spark, table)
    version = max([newest, *versioned.versions(spark, f"{table}/changes")])
    if version > newest:
        latest = CH.latest_changes(base.where("update_id is not null").unionByName(changes.drop("batch")))
        untouched = CH.without_ids(base.where("update_id is null"), latest.select("id"))
        untouched.select(*COLUMNS).unionByName(latest).write.mode("overwrite").parquet(versioned.folder(f"{table}/base", version))
    return version
