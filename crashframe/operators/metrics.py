"""Grouped counts, rankings and metric bundles over cleaned accidents.

Every grouped count is a partial (map-side) plus final hash aggregate, so a
key holding a third of the rows costs no more than any other. Rankings sort
only the aggregated rows; a global top-k keeps ``orderBy`` and ``limit``
adjacent so Spark plans a ``TakeOrderedAndProject``. Bundles compute several
metrics from one scan by expanding each row into (metric, label) pairs before
a single aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.columns import col_of

COUNT = "Total_Accidents"


def count_by(
    df: DataFrame, keys: Sequence[str], drop_null_keys: bool = False, name: str = COUNT
) -> DataFrame:
    """Rows per key combination, as bigint."""
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(col_of(k).isNotNull())
    return src.groupBy(*[col_of(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def rank_order(keys: Sequence[str], count: str = COUNT) -> list:
    """Count descending, then keys ascending (code-point order for text)."""
    return [F.col(count).desc()] + [col_of(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, keys: Sequence[str], k: int | None, drop_null_keys: bool = False) -> DataFrame:
    """The k most frequent key combinations, ties broken by key ascending."""
    counts = count_by(df, keys, drop_null_keys)
    ordered = counts.orderBy(*rank_order(keys))
    return ordered.limit(k) if k is not None else ordered


def by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, in key order."""
    return count_by(df, [key]).orderBy(col_of(key).asc_nulls_first())


def top_k_per_group(
    df: DataFrame, group: Sequence[str], keys: Sequence[str], k: int,
    rank_name: str = "rank", buckets: int = 64,
) -> DataFrame:
    """Per group, the k most frequent keys with a 1-based rank.

    Windows run over aggregated (group, key) counts, not raw rows: a first
    window keeps each group's top k within hash buckets of keys, so the final
    per-group window sorts at most ``buckets * k`` rows even for a group with
    very many distinct keys.
    """
    counts = count_by(df, list(group) + list(keys))
    bucket = F.pmod(F.xxhash64(*[col_of(c) for c in keys]), F.lit(buckets))
    groups = [col_of(g) for g in group]
    local = Window.partitionBy(*groups, bucket).orderBy(*rank_order(keys))
    overall = Window.partitionBy(*groups).orderBy(*rank_order(keys))
    return (
        counts.withColumn("__local", F.row_number().over(local))
        .where(F.col("__local") <= k)
        .withColumn(rank_name, F.row_number().over(overall))
        .where(F.col(rank_name) <= k)
        .drop("__local")
    )


@dataclass(frozen=True)
class MetricSpec:
    """One count table: its key column, order and optional top-k limit."""

    name: str
    key: str
    ranked: bool
    limit: int | None = None
    drop_null_key: bool = False


# The eight accident count datasets: dataset name, key column, ordering and
# top-k limit (calendar metrics by key ascending, the rest by count).
ACCIDENT_METRICS = (
    MetricSpec("accidents_by_year", "Year", ranked=False),
    MetricSpec("accidents_by_month", "Month", ranked=False),
    MetricSpec("accidents_by_dayofweek", "DayOfWeek", ranked=False),
    MetricSpec("top_states", "state", ranked=True, limit=10),
    MetricSpec("top_cities", "city", ranked=True, limit=10),
    MetricSpec("top_weather", "weather_condition", ranked=True, limit=15, drop_null_key=True),
    MetricSpec("severity_distribution", "Severity_Category", ranked=True),
    MetricSpec("time_period_distribution", "Time_Period", ranked=True),
)

PROFILE = "__input_rows"

TEMPORAL_NAMES = {"accidents_by_year": "by_year", "accidents_by_month": "by_month",
                  "accidents_by_dayofweek": "by_dayofweek"}


def long_counts(df: DataFrame, specs: Sequence[MetricSpec], keep=None, profile: bool = False) -> DataFrame:
    """(metric, label, value) for all specs from one scan and one aggregation.

    Each row is expanded into one (metric, label) pair per spec; rows with a
    null key are skipped for specs that drop null keys only. The aggregation is
    map-side combined, so its shuffle carries at most one row per distinct
    (metric, label) per task.

    With a ``keep`` condition only rows meeting it are counted in the
    metrics; with ``profile`` every row also adds to the pseudo-metric
    ``PROFILE`` (labels ``raw_rows`` and ``kept_rows``), so the row counts of
    the input ride on the same scan.
    """
    kept = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
    pairs = []
    for s in specs:
        key = col_of(s.key)
        pair = F.struct(F.lit(s.name).alias("metric"), key.cast("string").alias("label"))
        cond = kept & key.isNotNull() if s.drop_null_key else kept
        pairs.append(F.when(cond, pair))
    if profile:
        pairs.append(F.struct(F.lit(PROFILE).alias("metric"), F.lit("raw_rows").alias("label")))
        pairs.append(F.when(kept, F.struct(F.lit(PROFILE).alias("metric"), F.lit("kept_rows").alias("label"))))
    # Explode, then drop the null pairs: a plain filter stays in generated
    # code, unlike a higher-order array function.
    exploded = df.select(F.explode(F.array(*pairs)).alias("p")).where(F.col("p").isNotNull())
    return (
        exploded.groupBy("p.metric", "p.label")
        .agg(F.count(F.lit(1)).alias("value"))
    )


def rank_long(counts: DataFrame, specs: Sequence[MetricSpec], buckets: int = 64) -> DataFrame:
    """Add a 1-based rank per metric and apply each metric's limit.

    Ranked metrics order by value descending then label ascending; the rest
    by key ascending (numeric keys compare as numbers). All metrics are ranked
    from the one aggregated input: a first window keeps each metric's top k
    within each of ``buckets`` hash buckets of labels, so the second,
    per-metric window sorts at most ``buckets * k`` rows of a limited metric.
    Unlimited metrics have small key domains (calendar parts, labels).
    """
    ranked_names = [s.name for s in specs if s.ranked]
    is_ranked = F.col("metric").isin(ranked_names) if ranked_names else F.lit(False)
    order = [
        F.when(is_ranked, -F.col("value")).asc_nulls_last(),
        F.when(~is_ranked, F.col("label").try_cast("bigint")).asc_nulls_last(),
        F.col("label").asc_nulls_first(),
    ]
    limit = F.lit(None).cast("int")
    for s in specs:
        if s.limit is not None:
            limit = F.when(F.col("metric") == s.name, F.lit(s.limit)).otherwise(limit)
    bucket = F.pmod(F.xxhash64("label"), F.lit(buckets))
    local = Window.partitionBy("metric", bucket).orderBy(*order)
    overall = Window.partitionBy("metric").orderBy(*order)
    names = [s.name for s in specs]
    return (
        counts.where(F.col("metric").isin(names))
        .withColumn("limit", limit)
        .withColumn("local_rank", F.row_number().over(local))
        .where(F.col("limit").isNull() | (F.col("local_rank") <= F.col("limit")))
        .withColumn("rank", F.row_number().over(overall))
        .where(F.col("limit").isNull() | (F.col("rank") <= F.col("limit")))
        .drop("limit", "local_rank")
    )


def metric_table(long_ranked: DataFrame, spec: MetricSpec, key_type: str) -> DataFrame:
    """One metric of a ranked long table as (key, Total_Accidents), in order.

    The sort runs within one partition: a metric holds at most its limit or
    its small key domain, so no range exchange is needed to order it.
    """
    return (
        long_ranked.where(F.col("metric") == spec.name)
        .coalesce(1)
        .sortWithinPartitions("rank")
        .select(F.col("label").cast(key_type).alias(spec.key), F.col("value").alias(COUNT))
    )
