"""Chart-ready rows from stored metric datasets.

Each ``*.parquet`` dataset under a result folder becomes rows of
(metric, title, x_label, y_label, label, value): the first column is the
label and the second the value. Empty or unreadable datasets are skipped and
reported; entries that are not datasets are ignored.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SERIES_SCHEMA = (
    "metric string, title string, x_label string, y_label string, label string, value bigint"
)


@dataclass
class SeriesResult:
    rows: DataFrame
    skipped: dict[str, str] = field(default_factory=dict)


def titled(name: str) -> str:
    """Underscores to spaces, each word capitalised and the rest lower case."""
    return " ".join(w[:1].upper() + w[1:].lower() for w in name.replace("_", " ").split(" "))


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    return sorted((s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(path))


def chart_series(spark: SparkSession, folder: str) -> SeriesResult:
    """Chart rows for every readable, non-empty dataset under ``folder``."""
    parts, skipped = [], {}
    for name, _is_dir in list_entries(spark, folder):
        if not name.endswith(".parquet"):
            continue
        metric = name[: -len(".parquet")]
        try:
            df = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
            if len(df.columns) < 2:
                raise ValueError("fewer than two columns")
            x, y = df.columns[0], df.columns[1]
            if df.limit(1).count() == 0:
                skipped[metric] = "empty"
                log.warning("chart series: dataset %s is empty, skipped", metric)
                continue
            parts.append(df.select(
                F.lit(metric).alias("metric"),
                F.lit(titled(metric)).alias("title"),
                F.lit(titled(x)).alias("x_label"),
                F.lit(titled(y)).alias("y_label"),
                F.col(x).cast("string").alias("label"),
                F.col(y).cast("bigint").alias("value"),
            ))
        except Exception as exc:  # an unreadable dataset is reported, not fatal
            skipped[metric] = f"unreadable: {type(exc).__name__}"
            log.warning("chart series: dataset %s unreadable (%s), skipped", metric, exc)
    if not parts:
        return SeriesResult(spark.createDataFrame([], SERIES_SCHEMA), skipped)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return SeriesResult(out, skipped)
