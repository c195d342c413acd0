"""Quantiles of very large groups, exact or from sketches.

Spark's ``percentile_disc`` keeps every distinct value of a group in one task.
Here no task holds a whole group:

* Exact quantiles count the rows of each distinct value, spread the counts over
  tasks in order of group and value, and add up the slices. The totals of the
  slices tell which one holds a wanted rank, and only that slice is numbered.
* Approximate quantiles merge KLL sketches in two levels, in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.session import checkpoint_root

VALUE = "value"
#: Size of a sketch; its ranks are off by about 0.2 % of the rows at most.
SKETCH_SIZE = 2000
#: Sketches of a group that are merged apart before the last merge.
SKETCH_PARTS = 64
#: Ranks read off a sketch, in steps of one thousandth of its rows.
STEPS = 1000


def _number(c: Column) -> Column:
    """A double, with NaN as null."""
    x = c.cast("double")
    return F.when(~F.isnan(x), x)


def lower_quantiles(
    long_df: DataFrame, group_cols: Sequence[str], quantiles: Sequence[float] = (0.5,), value_col: str = VALUE,
) -> DataFrame:
    """Per group and quantile q, the value at rank ceil(q * n) of its n values.

    Null and NaN values don't count, but their groups still appear (with
    ``n_values`` 0 and a null value). Returns ``group_cols + [quantile, n_values, value]``.
    """
    checkpoint_root(long_df.sparkSession)
    keys = [f"__g{i}" for i in range(len(group_cols))] or ["__all"]
    groups = [F.col(f"`{g}`").alias(k) for g, k in zip(group_cols, keys)] or [F.lit(0).alias("__all")]
    rows = long_df.select(*groups, _number(F.col(f"`{value_col}`")).alias(VALUE))
    # A row's slice depends on sampled bounds, so it is fixed once, in a checkpoint.
    counts = (
        rows.groupBy(*keys, VALUE).agg(F.count(VALUE).alias("rows"))
        .repartitionByRange(*keys, VALUE).withColumn("slice", F.spark_partition_id()).checkpoint(eager=True)
    )
    group = Window.partitionBy(*keys)
    slices = counts.groupBy(*keys, "slice").agg(F.sum("rows").alias("held")).select(
        "*", F.sum("held").over(group).alias("n"), (F.sum("held").over(group.orderBy("slice")) - F.col("held")).alias("below"),
    )
    ranks = F.array(*[
        F.struct(F.lit(float(q)).alias("quantile"), F.greatest(F.lit(1), F.ceil(F.lit(q).cast("decimal(10,9)") * F.col("n"))).cast("bigint").alias("rank"))
        for q in quantiles
    ])
    here = F.filter(ranks, lambda r: (F.col("n") == 0) | ((r["rank"] > F.col("below")) & (r["rank"] <= F.col("below") + F.col("held"))))
    wanted = slices.select(*[F.col(k).alias(f"{k}_") for k in keys], F.col("slice").alias("slice_"), "n", "below", here.alias("ranks")).where(F.size("ranks") > 0)
    same = [counts[k].eqNullSafe(wanted[f"{k}_"]) for k in keys] + [counts["slice"] == wanted["slice_"]]
    up_to = F.col("below") + F.sum("rows").over(Window.partitionBy("slice", *keys).orderBy(VALUE))
    found = counts.join(wanted, same).withColumn("up_to", up_to).select("*", F.inline("ranks")).where(
        (F.col("n") == 0) | ((F.col("rank") <= F.col("up_to")) & (F.col("rank") > F.col("up_to") - F.col("rows"))))
    return found.select(*[F.col(k).alias(g) for g, k in zip(group_cols, keys)], "quantile", F.col("n").alias("n_values"), VALUE)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (), quantiles: Sequence[float] = (0.5,), exact: bool = True,
) -> DataFrame:
    """Quantiles of several numeric columns, per group, in long form.

    Exact ones are those of ``lower_quantiles``. An approximate one is an
    observed value whose rank is within 1 % of the rows of the wanted rank, or
    the nearest rank if there are few values.
    Returns ``group_cols + [column_name, quantile, n_values, value]``.
    """
    if exact:
        values = melt_numeric(df, columns, group_cols)
        if not group_cols:  # columns appear even if there are no rows
            values = values.unionByName(df.sparkSession.createDataFrame([(c, None) for c in columns], f"column_name string, {VALUE} double"))
        return lower_quantiles(values, [*group_cols, "column_name"], quantiles)
    groups = [F.col(f"`{g}`") for g in group_cols]
    names = [f"__sketch{i}" for i in range(len(columns))]
    part = F.pmod(F.spark_partition_id(), F.lit(SKETCH_PARTS)).alias("__part")
    numbers = df.select(*groups, part, *[_number(F.col(f"`{c}`")).alias(s) for c, s in zip(columns, names)])
    parts = numbers.groupBy(*groups, "__part").agg(*[F.expr(f"kll_sketch_agg_double({s}, {SKETCH_SIZE})").alias(s) for s in names])
    merged = parts.groupBy(*groups).agg(*[F.expr(f"kll_merge_agg_double({s}, {SKETCH_SIZE})").alias(s) for s in names])
    sketches = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(s).alias("sketch")) for c, s in zip(columns, names)])
    steps = F.lit(np.arange(STEPS + 1) / STEPS)
    counted = merged.select(*groups, F.inline(sketches)).withColumn("n_values", F.coalesce(F.expr("kll_sketch_get_n_double(sketch)"), F.lit(0)))
    read = counted.withColumn("values", F.when(F.col("n_values") > 0, F.call_function("kll_sketch_get_quantile_double", F.col("sketch"), steps)))
    # Half a rank below the wanted one lies within the steps that lead to it.
    rank = F.greatest(F.lit(1), F.floor(F.col("quantile").cast("decimal(10,9)") * F.col("n_values") + F.lit(0.5).cast("decimal(2,1)")))
    step = F.floor((rank * STEPS - STEPS // 2) / F.col("n_values")).cast("int")
    return read.withColumn("quantile", F.explode(F.array(*[F.lit(float(q)) for q in quantiles]))).select(
        *groups, "column_name", "quantile", "n_values", F.when(F.col("n_values") > 0, F.get("values", step)).alias(VALUE))


def melt_numeric(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Wide numeric columns to long (id_cols..., column_name, value double).

    Column names are carried as literals, so names with dots or symbols work.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias(VALUE)) for c in columns])
    return df.select(*[F.col(f"`{g}`") for g in id_cols], F.inline(pairs))
