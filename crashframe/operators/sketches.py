"""Frequent values from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.columns import col_of

#: Sketches that are merged apart before the last merge.
PARTS = 64


def heavy_hitters(df: DataFrame, key: str, tracked: int = 16_384, report_share: float = 0.0075) -> DataFrame:
    """Keys whose estimated count is at least ``report_share`` of the rows.

    Returns (key, est_count). An estimate is off by at most ``3.5 / tracked`` of
    the rows, so by default every key holding 1 % of the rows is reported and
    none under 0.5 % is. Null keys are not reported, but their rows count.
    """
    most = int(1 / report_share) + 2
    parts = df.select(col_of(key).cast("string").alias("key"), F.pmod(F.spark_partition_id(), F.lit(PARTS)).alias("part")).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(key, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n"))
    whole = parts.groupBy(F.lit("all").alias("keys")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    return whole.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})"))).where(
        F.col("item").isNotNull() & (F.col("count") >= F.col("n") * report_share)
    ).select(F.col("item").alias(key), F.col("count").alias("est_count"))
