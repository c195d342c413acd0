"""Small daily summaries that answer questions about any range of days.

One row for each state and day holds a count and two mergeable sketches, of city
names and of durations. A question merges the rows of its days; the accidents
themselves aren't read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.functions.columns import minutes_between

#: Size of the sketches of durations; ranks are off by about 0.2 % at most.
RANKS = 2000
#: Registers of the city sketches, as a power of two; estimates are off by about 3 %.
REGISTERS = 12
#: Range of one task's accidents that goes into a sketch of its own, so a busy day has several.
PARTS = 16


def store_daily(kept: DataFrame, path: str) -> None:
    """Store the summary of every state and day of ``kept`` under ``path``.

    City names get a sign in front, as a sketch passes over empty text.
    """
    minutes = minutes_between(F.col("start_time"), F.col("end_time"))
    rows = kept.select("state", F.to_date("start_time").alias("day"), F.pmod(F.spark_partition_id(), F.lit(PARTS)).alias("part"), F.concat(F.lit("="), "city").alias("city"), minutes.alias("minutes"))
    parts = rows.groupBy("state", "day", "part").agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg("city", F.lit(REGISTERS)).alias("cities"),
        F.expr(f"kll_sketch_agg_double(minutes, {RANKS})").alias("durations"))
    merged(parts, "state", "day").write.mode("overwrite").parquet(path)


def merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Summaries put together for each of ``keys``."""
    return summaries.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("cities").alias("cities"), F.expr(f"kll_merge_agg_double(durations, {RANKS})").alias("durations"))


def figures(summaries: DataFrame, *keys: str) -> DataFrame:
    """Keys with n_rows, the estimated number of cities and the approximate median duration in minutes."""
    median = F.when(F.expr("kll_sketch_get_n_double(durations)") > 0, F.expr("kll_sketch_get_quantile_double(durations, 0.5D)"))
    return summaries.select(*keys, "n_rows", F.hll_sketch_estimate("cities").alias("n_cities_est"), median.alias("median_minutes"))


def between(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """Figures of each state for the days from ``first`` to ``last``."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return figures(merged(days, "state"), "state")


def rolling_years(spark: SparkSession, path: str) -> DataFrame:
    """Figures of each state for the twelve months up to each month between the first and the last."""
    days = spark.read.parquet(path).withColumn("own", F.trunc("day", "month"))
    months = merged(days, "state", "own")
    last = months.agg(F.max("own").alias("last"))  # one row
    ends = F.explode(F.sequence("own", F.least(F.add_months("own", 11), "last"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    windows = months.join(F.broadcast(last)).select("state", ends, "n_rows", "cities", "durations")
    return figures(merged(windows, "month", "state"), "month", "state")
