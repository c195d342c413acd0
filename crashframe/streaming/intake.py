"""Takes in CSV report files as they are delivered, each one once.

The checkpoint remembers delivered files by path, the log by name, so a file that
comes again elsewhere isn't loaded twice. Every batch writes folders of its own:
the reports, the malformed lines and the log. A stopped batch runs again and
replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.operators import clean as C
from crashframe.operators import csv_lines as CSV
from crashframe.session import use_utc
from crashframe.sources.tables import ACCIDENT_DDL
from crashframe.streaming import versioned
from crashframe.streaming.jobs import run_available

LOG_SCHEMA = "file_name string, n_reports bigint, n_short bigint, n_long bigint, n_kept bigint"
MALFORMED_SCHEMA = "file_name string, line string, kind string"


def _fields(line: Column) -> Column:
    """Number of comma-separated fields, quoted commas left out."""
    plain = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit(""))) + 1


def take_in(spark: SparkSession, delivered: str, table: str, checkpoint: str) -> None:
    """Load the CSV files below ``delivered`` that ``table`` doesn't hold yet, then stop."""
    use_utc(spark)
    stream = spark.readStream.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(delivered)
    lines = stream.select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("path"),
                          F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    run_available(lines.writeStream.foreachBatch(lambda batch, batch_id: _load(batch, table, batch_id)), checkpoint)


def _load(batch: DataFrame, table: str, batch_id: int) -> None:
    known = _read(batch.sparkSession, f"{table}/log", LOG_SCHEMA, before=batch_id).select("file_name")
    # A file's blocks follow each other, and row numbers rise within one.
    place = F.col("block") + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    batch = batch.withColumn("line_no", place).drop("block").join(known, "file_name", "left_anti").persist()
    try:
        once = batch.groupBy("file_name").agg(F.min("path").alias("path"))
        lines = batch.join(once, ["file_name", "path"]).drop("path")
        split = CSV.split_lines(lines, CSV.header_of(lines))
        reports = CSV.accident_rows(split, "file_name")
        reports.write.mode("overwrite").parquet(versioned.folder(f"{table}/reports", batch_id))

        headers = CSV.headers(lines).select("file_name", "header_no", _fields(F.col("header")).alias("wanted"))
        data = lines.where(F.col("line").rlike(r"\S")).join(headers, "file_name").where("line_no > header_no").withColumn("found", _fields(F.col("line")))
        kind = F.when(F.col("found") < F.col("wanted"), "short").when(F.col("found") > F.col("wanted"), "long")
        data.select("file_name", "line", kind.alias("kind")).where("kind is not null").write.mode("overwrite").parquet(versioned.folder(f"{table}/malformed", batch_id))

        counts = data.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_reports"), F.count_if(F.col("found") < F.col("wanted")).alias("n_short"), F.count_if(F.col("found") > F.col("wanted")).alias("n_long"))
        kept = reports.where(C.raw_keep_condition()).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_kept"))
        log = once.select("file_name").join(counts, "file_name", "left").join(kept, "file_name", "left").fillna(0)
        log.write.mode("overwrite").parquet(versioned.folder(f"{table}/log", batch_id))
    finally:
        batch.unpersist()


def _read(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    found = [versioned.folder(path, v) for v in versioned.versions(spark, path) if before is None or v < before]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, table: str) -> DataFrame:
    """What each loaded file held: reports, short and long lines, and reports that cleaning keeps."""
    return _read(spark, f"{table}/log", LOG_SCHEMA)


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """All loaded reports with the columns of the accidents table and their ``file_name``."""
    return _read(spark, f"{table}/reports", f"file_name string, {ACCIDENT_DDL}")


def read_malformed(spark: SparkSession, table: str) -> DataFrame:
    """Lines with too few (short) or too many (long) fields."""
    return _read(spark, f"{table}/malformed", MALFORMED_SCHEMA)
