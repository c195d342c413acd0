"""Exact repeats and conflicting reports in raw accident records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.columns import col_of


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct row; null equals null and NaN equals NaN.

    A hash aggregate on all columns, combined map-side, so a row repeated
    many times is folded before the shuffle.
    """
    return df.dropDuplicates()


def duplicate_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids on two or more rows: (id, n_rows, n_versions).

    Rows are told apart by two 64-bit hashes of all their columns, so only the
    id and 16 bytes of each row are shuffled. Hashing skips nulls; the places of
    the nulls are hashed as well. NaN equals NaN.
    """
    values = [col_of(c) for c in df.columns]
    values += [v.isNull() for v in values]
    rows = df.select(
        col_of(id_col), F.xxhash64(F.lit(1), *values).alias("__first"), F.xxhash64(F.lit(2), *values).alias("__second")
    )
    versions = rows.groupBy(col_of(id_col), "__first", "__second").agg(F.count(F.lit(1)).alias("__n"))
    per_id = versions.groupBy(col_of(id_col)).agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_id.where(F.col("n_rows") >= 2)
