"""Profiles and audits of raw and cleaned accident tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashframe.functions.columns import col_of, normalize
from crashframe.operators.clean import raw_keep_condition


def ingest_profile(raw: DataFrame) -> DataFrame:
    """One row: raw rows, raw columns and rows the required-field filter keeps."""
    kept = raw_keep_condition()
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.lit(len(raw.columns)).cast("int").alias("raw_columns"),
        F.count_if(kept).alias("clean_rows"),
    )


def null_audit(df: DataFrame, stage: str) -> DataFrame:
    """(stage, column_name, null_count, nan_count) for every column, one scan."""
    aggs = []
    for f in df.schema.fields:
        c = col_of(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{len(aggs)}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"n{len(aggs)}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"n{len(aggs)}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{2 * i}").alias("null_count"),
            F.col(f"n{2 * i + 1}").alias("nan_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return wide.select(F.lit(stage).alias("stage"), F.inline(entries))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n_rows): the value domain of each column, nulls included."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("value"))
        for c in columns
    ])
    return (
        df.select(F.inline(entries))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def text_variants(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many distinct raw spellings fold into each normalised value.

    First counts rows per exact raw text (map-side combined), then folds
    spellings into their normalised value, so no task holds the rows of one
    value.
    """
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), col_of(c).alias("raw"))
        for c in columns
    ])
    spellings = (
        raw.select(F.inline(entries))
        .where(F.col("raw").isNotNull())
        .groupBy("column_name", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy("column_name", normalize(F.col("raw")).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").alias("n_rows"))
    )


def source_counts(raw: DataFrame) -> DataFrame:
    """Rows per reporting source before and after the required-field filter."""
    kept = raw_keep_condition()
    return (
        raw.groupBy("source")
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(kept).alias("kept_rows"))
        .withColumn("dropped_rows", F.col("raw_rows") - F.col("kept_rows"))
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, n_rows, n_null, n_nan, min, max, mean) per column, one scan."""
    aggs = []
    for i, c in enumerate(columns):
        x = col_of(c).cast("double")
        valid = x.isNotNull() & ~F.isnan(x)
        aggs += [
            F.count_if(x.isNull()).alias(f"null{i}"),
            F.count_if(F.isnan(x)).alias(f"nan{i}"),
            F.min(F.when(valid, x)).alias(f"min{i}"),
            F.max(F.when(valid, x)).alias(f"max{i}"),
            F.avg(F.when(valid, x)).alias(f"mean{i}"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"null{i}").alias("n_null"),
            F.col(f"nan{i}").alias("n_nan"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
            F.col(f"mean{i}").alias("mean"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(entries))
