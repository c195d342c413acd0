"""Exact deduplication with a streaming job that never forgets a text.

Texts are equal when they are identical after each run of ASCII white space
becomes one space. Every row's digest goes into a stored feed, which a
streaming aggregation reads. Its state is kept on disk (RocksDB) and never
expires; per digest it holds the first row (smallest id), where that row's
text is stored, and the number of rows. The job stops when the feed is used
up. A digest alone proves nothing, so the full texts are compared as well, and
rows whose digests agree while their texts don't are grouped by text.

Copies collapse before each shuffle, so a text that a third of all rows hold
costs its tasks no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import filled, single_spaced
from crashframe.session import scratch_path

#: State lives on disk, and a task closes its store when it is done, so open stores don't add up.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
ROW = "struct<id:bigint,tag:bigint,locator:string>"


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def exact_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """One row per input row: which copy of its text stays.

    Columns: ``doc_id``, ``keep_id`` (smallest id among the equal texts),
    ``group_size`` (rows with that text), ``kept``, ``digest`` and ``locator``
    (file of the row that stays, empty if it came from none). Null text counts
    as empty. Of repeated ids exactly one row is kept. A null id sorts before
    all others, as nulls do. Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    text = single_spaced(filled(text_column))
    base = scratch_path(spark, "exact-dedup")
    docs.select(
        digest(text).alias("digest"),
        F.struct(
            F.col(id_column).cast("bigint").alias("id"), F.monotonically_increasing_id().alias("tag"),
            F.input_file_name().alias("locator"),
        ).alias("row"),
    ).write.parquet(f"{base}/feed")
    feed = spark.read.parquet(f"{base}/feed")
    groups = _stream_groups(feed, base)
    whole = feed.join(groups, "digest")

    texts = docs.select(digest(text).alias("digest"), text.alias("full")).distinct()
    texts.groupBy("digest").count().where("count > 1").select("digest").write.parquet(f"{base}/clashes")
    clashes = spark.read.parquet(f"{base}/clashes")
    if not clashes.isEmpty():
        whole = whole.join(clashes, "digest", "left_anti").unionByName(_grouped_by_text(docs, clashes, id_column, text, digest))
    return whole.select(
        F.col("row.id").alias("doc_id"), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row.tag") == F.col("first.tag")).alias("kept"), "digest", F.col("first.locator").alias("locator"),
    )


def _stream_groups(feed: DataFrame, base: str) -> DataFrame:
    """(digest, first, group_size) after the stream has read the whole feed."""
    spark = feed.sparkSession
    before = {name: spark.conf.get(name) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        (
            spark.readStream.schema(feed.schema).parquet(f"{base}/feed")
            .groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("group_size"))
            .writeStream.outputMode("update").trigger(availableNow=True)
            .option("checkpointLocation", f"{base}/stream")
            .foreachBatch(lambda changed, n: changed.write.mode("overwrite").parquet(f"{base}/groups/delivery={n}"))
            .start().awaitTermination()
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    schema = f"digest string, first {ROW}, group_size bigint, delivery bigint"
    if not feed.isEmpty():
        changes = spark.read.schema(schema).parquet(f"{base}/groups")
    else:
        changes = spark.createDataFrame([], schema)
    latest = changes.groupBy("digest").agg(F.min("first").alias("first"), F.max("group_size").alias("group_size"))
    latest.write.parquet(f"{base}/latest")  # a plain table, so that Spark can split a join on a frequent digest
    return spark.read.schema(latest.schema).parquet(f"{base}/latest")


def _grouped_by_text(docs: DataFrame, clashes: DataFrame, id_column: str, text: Column, digest: Callable) -> DataFrame:
    """Groups of the rows whose digest stands for several texts."""
    rows = docs.select(
        digest(text).alias("digest"), text.alias("full"),
        F.struct(F.col(id_column).cast("bigint").alias("id"), F.monotonically_increasing_id().alias("tag"),
                 F.input_file_name().alias("locator")).alias("row"),
    ).join(clashes, "digest").checkpoint(eager=True)
    groups = rows.groupBy("digest", "full").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, ["digest", "full"]).select("digest", "row", "first", "group_size")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without later copies of a text; columns unchanged.

    Rows that share an id but not their text are different documents, and each
    is judged by its own text.
    """
    stays = exact_groups(docs, id_column, text_column).where("kept").select(
        F.col("doc_id").alias("__stays"), F.col("digest").alias("__digest"))
    rows = docs.withColumn("__own", sha256_hex(single_spaced(filled(text_column))))
    same = rows[id_column].eqNullSafe(stays["__stays"]) & (rows["__own"] == stays["__digest"])
    return rows.join(stays, same, "left_semi").dropDuplicates([id_column, "__own"]).drop("__own")
