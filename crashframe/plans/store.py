"""The cleaned accident table as something to keep: stored by year and state.

Each year and state has a folder of its own, so a reader that names years or
states opens only theirs. Folder names spell a state in a form that survives empty
text, slashes, digits and blanks; the files hold the original columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashframe.operators.clean import clean_accidents
from crashframe.session import settings
from crashframe.sources.tables import ACCIDENT_SCHEMA

#: Folder columns; they are not part of the table.
FOLDERS = ("in_year", "in_state")


def _folder_name(state: Column) -> Column:
    """A name that starts with a letter, so it is never empty and never read as a number."""
    return F.concat(F.lit("s-"), F.url_encode(state))


def cleaned_schema(spark: SparkSession) -> T.StructType:
    """Columns of the cleaned table, numbers as imputation leaves them."""
    columns = clean_accidents(spark.createDataFrame([], ACCIDENT_SCHEMA), impute=False).schema
    return T.StructType([T.StructField(f.name, T.DoubleType() if f.name == "severity" else f.dataType) for f in columns])


def store_cleaned(raw: DataFrame, path: str) -> None:
    """Clean ``raw`` and store it under ``path`` in place of what an earlier run left there.

    Rows of one year and state are written together; Spark splits the tasks of
    those that are too large.
    """
    cleaned = clean_accidents(raw).withColumns({"in_year": F.col("Year"), "in_state": _folder_name(F.col("state"))})
    with settings(raw.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "static"}):
        cleaned.hint("rebalance", *FOLDERS).write.mode("overwrite").partitionBy(*FOLDERS).parquet(path)


def read_cleaned(spark: SparkSession, path: str, years: Sequence[int] | None = None, states: Sequence[str] | None = None) -> DataFrame:
    """The stored table, or its rows of some years and normalised states, without reading the others."""
    schema = cleaned_schema(spark)
    with_folders = T.StructType([*schema.fields, T.StructField("in_year", T.IntegerType()), T.StructField("in_state", T.StringType())])
    rows = spark.read.schema(with_folders).parquet(path)
    if years is not None:
        rows = rows.where(F.col("in_year").isin(*years))
    if states is not None:
        rows = rows.where(F.col("in_state").isin(*(_folder_name(F.lit(s)) for s in states)))
    return rows.select(*(f"`{name}`" for name in schema.names))


def spread_rows(raw: DataFrame, parts: int, path: str) -> None:
    """Deal whole rows evenly over ``parts`` files, each row with the number of its ``part``.

    For sources made of a few large files that can't be split, or of files of very different sizes.
    """
    raw.repartition(parts).withColumn("part", F.spark_partition_id()).write.mode("overwrite").parquet(path)


def rows_per_part(spark: SparkSession, path: str, parts: int) -> DataFrame:
    """(part, n_rows) of spread rows, empty parts included."""
    held = spark.read.parquet(path).groupBy("part").agg(F.count(F.lit(1)).alias("held"))
    every = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    return every.join(held, "part", "left").select("part", F.coalesce("held", F.lit(0)).cast("bigint").alias("n_rows"))
