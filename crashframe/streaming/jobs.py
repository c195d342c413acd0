"""Structured Streaming jobs over accident reports and the correction feed.

A source is every file or folder in a directory whose name fits a pattern, so a
table may be one file or a folder of part files, and new ones are picked up as
they land. The checkpoint records which files each micro-batch consumed. State
that must outlive the stream is kept on disk; results are written by
``foreachBatch`` writers that are idempotent per batch id, so a restart after a
stop neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions.columns import normalize, parse_time
from crashframe.operators import changes as CH
from crashframe.operators import clean as C
from crashframe.operators import metrics as M
from crashframe.plans.job import KEY_TYPES, write_metric
from crashframe.session import disk_state, use_utc
from crashframe.sources.tables import ACCIDENT_SCHEMA, UPDATE_SCHEMA
from crashframe.streaming import changelog, versioned


def _file_stream(spark: SparkSession, schema, folder: str, pattern: str, max_files: int | None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{{{pattern}}}")


def accident_stream(spark: SparkSession, folder: str, pattern: str = "accidents*.parquet",
                    max_files: int | None = None) -> DataFrame:
    """Raw accident reports arriving as Parquet files or tables in ``folder``.

    ``max_files`` limits the files of a micro-batch; by default all that are
    there form one.
    """
    return _file_stream(spark, ACCIDENT_SCHEMA, folder, pattern, max_files)


def update_stream(spark: SparkSession, folder: str, pattern: str = "accident_updates*.parquet",
                  max_files: int | None = None) -> DataFrame:
    """The correction feed arriving as Parquet files or tables in ``folder``."""
    df = _file_stream(spark, UPDATE_SCHEMA, folder, pattern, max_files)
    return df.withColumn("received_at", F.col("received_at").cast("timestamp"))


def run_available(writer, checkpoint: str, timeout_s: int | None = None) -> None:
    """Process everything available now, then stop (a restartable run)."""
    with disk_state(SparkSession.active()):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def _kept_enriched(stream: DataFrame) -> DataFrame:
    return C.enrich(C.kept_rows(stream))


# ---------------------------------------------------------------- running counts


LONG_SCHEMA = "metric string, label string, value bigint"


def run_temporal_counts(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Running (metric, label, value) counts by year, month and weekday."""
    specs = M.ACCIDENT_METRICS[:3]
    counts = M.long_counts(_kept_enriched(stream), specs)
    short = F.lit(None).cast("string")
    for full, name in M.TEMPORAL_NAMES.items():
        short = F.when(F.col("metric") == full, name).otherwise(short)
    out = counts.select(short.alias("metric"), "label", "value")

    def store(batch: DataFrame, batch_id: int) -> None:
        versioned.write(batch, sink, batch_id)

    run_available(out.writeStream.outputMode("complete").foreachBatch(store), checkpoint)


def run_top_states(stream: DataFrame, sink: str, checkpoint: str, k: int = 10) -> None:
    """Running state counts; each batch stores the current top k."""
    counts = M.count_by(_kept_enriched(stream), ["state"])

    def store(batch: DataFrame, batch_id: int) -> None:
        top = batch.orderBy(*M.rank_order(["state"])).limit(k)
        versioned.write(top.coalesce(1), sink, batch_id)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(store), checkpoint)


HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, state string, Total_Accidents bigint"


def run_hourly_counts(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Counts per (hour window, state); late rows update already stored windows.

    No watermark: rows arriving months late must still count, so window
    state is kept for the whole stream (one entry per hour and state). Each
    batch carries the updated windows with their full counts; the stored
    table is cut by month of the window, and a batch writes new versions of
    the months it touches.
    """
    kept = _kept_enriched(stream)
    counts = kept.groupBy(F.window("start_time", "1 hour").alias("w"), "state").agg(
        F.count(F.lit(1)).alias(M.COUNT)
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "state", M.COUNT
    )
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.withColumn("month", F.date_format("window_start", "yyyyMM").cast("int")).persist()
        try:
            months = [r["month"] for r in fresh.select("month").distinct().collect()]
            stored = versioned.read_parts(spark, sink, "month", HOURLY_SCHEMA, months, batch_id)
            kept_windows = stored.join(fresh.select("window_start", "state"), ["window_start", "state"], "left_anti")
            merged = kept_windows.withColumn("month", F.date_format("window_start", "yyyyMM").cast("int")).unionByName(fresh)
            versioned.write_parts(merged, sink, "month", batch_id)
        finally:
            fresh.unpersist()

    run_available(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


def read_hourly(spark: SparkSession, sink: str) -> DataFrame:
    return versioned.read_parts(spark, sink, "month", HOURLY_SCHEMA)


DAILY_SCHEMA = "day date, state string, Total_Accidents bigint"


def run_watermark_counts(updates: DataFrame, sink: str, checkpoint: str,
                         lateness: str = "2 days") -> None:
    """Daily counts per state of inserted or updated reports, by start day.

    A change counts if it was received within ``lateness`` of the accident's
    start; later ones are dropped. Each change is judged by its own times, so
    the result doesn't depend on how changes are grouped into deliveries.
    Every day is there as soon as it has a change, and grows with later ones.
    """
    spark = updates.sparkSession
    changes = (
        updates.where(F.col("op").isin("insert", "update"))
        .withColumn("start", parse_time(F.col("start_time")))
        .where(F.col("start").isNotNull() & F.col("state").isNotNull())
        .where(F.col("received_at") <= F.col("start") + F.expr(f"INTERVAL {lateness}"))
        .dropDuplicates(["update_id"])
        .select(F.to_date("start").alias("day"), normalize(F.col("state")).alias("state"))
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("day", "state").agg(F.count(F.lit(1)).alias(M.COUNT))
        previous = versioned.read_latest(spark, sink, DAILY_SCHEMA, before=batch_id)
        total = previous.unionByName(fresh).groupBy("day", "state").agg(F.sum(M.COUNT).alias(M.COUNT))
        versioned.write(total, sink, batch_id)

    run_available(changes.writeStream.outputMode("append").foreachBatch(add), checkpoint)


# ---------------------------------------------------------------- change feed


DEDUPED_COLUMNS = ["update_id", "op", "received_at", "id"]
DEDUPED_SCHEMA = "update_id bigint, op string, received_at timestamp, id string"


def run_dedupe_updates(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Pass each update_id on its first arrival only, across restarts.

    Seen ids live in the state store without a watermark, because a repeat
    may come arbitrarily late; the file sink commits each batch exactly once.
    """
    first = updates.dropDuplicates(["update_id"]).select(*DEDUPED_COLUMNS)
    run_available(first.writeStream.outputMode("append").format("parquet").option("path", sink), checkpoint)


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(n_buckets)).cast("int")


def _bucketed(spark: SparkSession, table: str, n_buckets: int) -> tuple[str, int]:
    """Folder and bucket count of a stored table; the count is part of its name."""
    fs, root = versioned._fs(spark, table)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    count = next((int(n.removeprefix("buckets-")) for n in names if n.startswith("buckets-")), n_buckets)
    return f"{table}/buckets-{count}", count


def run_upsert(updates: DataFrame, table: str, checkpoint: str) -> None:
    """Add the change stream to a table made by ``changelog.create``, a version for each batch."""
    run_available(updates.writeStream.foreachBatch(lambda batch, batch_id: changelog.append(batch, table, batch_id + 1)), checkpoint)


HISTORY_CHANGE_COLUMNS = ["id", "update_id", "op", "received_at", "severity", "end_time", "weather_condition"]
HISTORY_SCHEMA = (
    "id string, version int, update_id bigint, op string, valid_from timestamp, valid_to timestamp, "
    "is_current boolean, severity int, end_time string, weather_condition string"
)


def merge_history(batch: DataFrame, table: str, n_buckets: int = 64, version: int = 0) -> None:
    """Add a batch of changes to the stored version history.

    The history is hash-bucketed by id. The stored changes of touched buckets are
    numbered anew together with the batch's; re-delivered changes collapse on
    ``update_id``, so replays are harmless.
    """
    spark = batch.sparkSession
    path, n = _bucketed(spark, table, n_buckets)
    incoming = batch.select(*HISTORY_CHANGE_COLUMNS)
    touched = [r["bucket"] for r in incoming.select(_bucket(n).alias("bucket")).distinct().collect()]
    if not touched:
        return
    stored = versioned.read_parts(spark, path, "bucket", HISTORY_SCHEMA, touched, version)
    changes = stored.withColumnRenamed("valid_from", "received_at").select(*HISTORY_CHANGE_COLUMNS).unionByName(incoming)
    versioned.write_parts(CH.version_history(changes).withColumn("bucket", _bucket(n)), path, "bucket", version)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    path, _ = _bucketed(spark, table, 0)
    return versioned.read_parts(spark, path, "bucket", HISTORY_SCHEMA)


def run_history(updates: DataFrame, table: str, checkpoint: str, n_buckets: int = 64) -> None:
    """Keep the version history current as changes arrive on the stream."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_history(batch, table, n_buckets, batch_id)

    run_available(updates.writeStream.foreachBatch(merge), checkpoint)


# ---------------------------------------------------------------- incremental metrics


def run_incremental_metrics(stream: DataFrame, target: str, state: str, checkpoint: str,
                            specs=M.ACCIDENT_METRICS) -> None:
    """Keep the metric datasets current as new raw batches arrive.

    Each batch's full (unlimited) counts are added to the stored counts of
    the previous batch; the datasets, including top-k cuts, are then rewritten
    from the combined counts.
    """
    spark = stream.sparkSession
    unlimited = [M.MetricSpec(s.name, s.key, s.ranked, None, s.drop_null_key) for s in specs]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        fresh = M.long_counts(_kept_enriched(batch), unlimited)
        previous = versioned.read_latest(spark, state, LONG_SCHEMA, before=batch_id)
        combined = previous.unionByName(fresh).groupBy("metric", "label").agg(F.sum("value").alias("value"))
        versioned.write(combined, state, batch_id)
        stored = versioned.read_latest(spark, state, LONG_SCHEMA, before=batch_id + 1)
        ranked = M.rank_long(stored, specs).persist()
        for s in specs:
            write_metric(M.metric_table(ranked, s, KEY_TYPES.get(s.key, "string")), target, s.name)
        ranked.unpersist()

    run_available(stream.writeStream.foreachBatch(refresh), checkpoint)


def read_versions(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    return versioned.read_latest(spark, sink, schema)

