"""Applying the correction feed to accident reports.

The feed is delivered at least once: a re-delivered change repeats its
``update_id``. Each id's latest change (greatest ``received_at``, then
greatest ``update_id``) decides the report's current image. Everything here
is a grouped aggregation or an equi-join, so a report id that receives a
large share of the changes is combined map-side rather than collected in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.columns import hours_between, parse_time
from crashframe.session import checkpoint_root
from crashframe.sources.tables import ACCIDENT_COLUMNS

#: Bits that tell which ids may have changed: a million rows of 64 at most, whatever the number of changes.
MARKS = 1 << 26


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (re-deliveries are whole-row copies)."""
    return updates.dropDuplicates(["update_id"])


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per id, its latest change: (id, received_at, update_id, op, image...).

    ``max_by`` over an ordering struct is a declarative aggregate with a
    partial phase, so a hot id never gathers its changes in one task.
    Re-delivered copies are whole-row equal, so they need no removal first.
    """
    order = F.struct("received_at", "update_id")
    rest = [c for c in ACCIDENT_COLUMNS if c != "id"]
    payload = F.struct(*[F.col(c) for c in ["received_at", "update_id", "op"] + rest])
    latest = updates.groupBy("id").agg(F.max_by(payload, order).alias("c"))
    # The key comes from the grouping, so a caller that needs only the ids
    # lets Spark prune the payload (and its columns) from the scan.
    return latest.select(*[F.col(f"c.{c}") for c in ["received_at", "update_id", "op"]],
                         "id", *[F.col(f"c.{c}") for c in rest])


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` isn't in ``ids``, repeats included.

    Every listed id sets one of ``MARKS`` bits, which all tasks get. A row whose bit
    isn't set can't be listed, so it stays where it is; only the others are
    shuffled to be compared with the ids themselves.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    word, bit = F.shiftright(mark, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), (mark % 64).cast("int"))
    marks = ids.groupBy(word.alias("__word")).agg(F.bit_or(bit).alias("__bits"))
    marked = rows.withColumn("__word", word).join(F.broadcast(marks), "__word", "left").withColumn(
        "__listed", F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False)))
    doubtful = marked.where("__listed").join(ids, "id", "left_anti")
    return marked.where("not __listed").select(*rows.columns).unionByName(doubtful.select(*rows.columns))


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace every row of a changed id by its latest image; deletes remove it.

    ``current`` holds the 46 accident columns. Ids without changes keep all
    their rows, repeats included.
    """
    latest = latest_changes(changes)
    untouched = without_ids(current, latest.select("id"))
    images = latest.where(F.col("op") != "delete").select(*ACCIDENT_COLUMNS)
    return untouched.select(*ACCIDENT_COLUMNS).unionByName(images)


def sequence_by_key(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Number rows within each key by ``order`` (1-based ``seq``), and give
    each row the first order value of the next row of its key (``next_<order[0]>``)
    and its key's row count (``key_rows``).

    A window partitioned by the key would sort every row of a hot key in one
    task. Instead rows are range-partitioned on (key, order...), so a key with
    many rows spans many partitions; rows are numbered within their
    (partition, key) slice, and a small per-slice summary supplies each slice's
    offset, its key's total and the first value of the following slice.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = order[0]
    # The slice a row lands in depends on sampled range bounds, so it is fixed
    # once, in a checkpoint, before the numbering and the summary read it.
    sliced = (
        df.repartitionByRange(n, key, *order)
        .withColumn("__slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("__slice", key).orderBy(*order)
    numbered = (
        sliced.withColumn("__local", F.row_number().over(local))
        .withColumn("__next_local", F.lead(first).over(local))
    )
    slices = numbered.groupBy(key, "__slice").agg(
        F.count(F.lit(1)).alias("__n"), F.min(F.struct(*order)).alias("__first")
    )
    by_slice = Window.partitionBy(key).orderBy("__slice")
    whole_key = Window.partitionBy(key)
    offsets = slices.select(
        key,
        "__slice",
        (F.sum("__n").over(by_slice) - F.col("__n")).alias("__offset"),
        F.lead(F.col(f"__first.{first}")).over(by_slice).alias("__next_slice"),
        F.sum("__n").over(whole_key).alias("key_rows"),
    )
    return (
        numbered.join(offsets, on=[key, "__slice"])
        .withColumn("seq", F.col("__local") + F.col("__offset"))
        .withColumn(f"next_{first}", F.coalesce(F.col("__next_local"), F.col("__next_slice")))
        .drop("__slice", "__local", "__next_local", "__offset", "__next_slice")
    )


def version_history(updates: DataFrame) -> DataFrame:
    """Versioned history per id with validity intervals and a current flag.

    Versions number the distinct changes of an id by (received_at, update_id);
    the numbering is split across tasks, so a report corrected very often
    does not sort all its changes in one task.
    """
    changes = distinct_changes(updates)
    out = sequence_by_key(changes, "id", ["received_at", "update_id"])
    return out.select(
        "id",
        F.col("seq").cast("int").alias("version"),
        "update_id",
        "op",
        F.col("received_at").alias("valid_from"),
        F.col("next_received_at").alias("valid_to"),
        ((F.col("seq") == F.col("key_rows")) & (F.col("op") != "delete")).alias("is_current"),
        "severity",
        "end_time",
        "weather_condition",
    )


def change_lags(updates: DataFrame) -> DataFrame:
    """Distinct changes with a readable start time and their lag in hours."""
    lag = (
        distinct_changes(updates)
        .withColumn("start", parse_time(F.col("start_time")))
        .where(F.col("start").isNotNull())
        .withColumn("lag_hours", hours_between(F.col("start"), F.col("received_at")))
    )
    return lag


def lag_stats(lag: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per op: changes, arrivals later than ``late_hours``, early arrivals, max lag."""
    return lag.groupBy("op").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(F.col("lag_hours") > late_hours).alias("n_late"),
        F.count_if(F.col("lag_hours") < 0).alias("n_early"),
        F.max("lag_hours").alias("max_hours"),
    )
