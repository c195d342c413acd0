"""The accident metrics batch job.

Raw reports in, eight count datasets out, each overwritten on every run:

* one scan of the source computes all eight metrics (rows are expanded into
  (metric, label) pairs and aggregated once, map-side combined);
* the raw and kept row counts ride on that same aggregation;
* only the small aggregated table is cached, and it is released at the end;
* each dataset is written in its stated order as a single ordered file.

A missing source fails before anything is written; in strict mode any
unreadable time text fails the run before anything is written.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.operators import clean as C
from crashframe.operators import metrics as M
from crashframe.session import use_utc
from crashframe.sources.tables import read_accidents, read_csv, with_table_names

log = logging.getLogger(__name__)

KEY_TYPES = {"Year": "int", "Month": "int", "DayOfWeek": "int"}


@dataclass
class JobReport:
    """What a run read and wrote: input rows, kept rows, datasets."""

    target: str
    raw_rows: int
    kept_rows: int
    datasets: list[str] = field(default_factory=list)


def metric_tables(kept_enriched: DataFrame, specs=M.ACCIDENT_METRICS) -> tuple[DataFrame, dict]:
    """The ranked long counts and one ordered (key, Total_Accidents) table per spec."""
    ranked = M.rank_long(M.long_counts(kept_enriched, specs), specs)
    tables = {
        s.name: M.metric_table(ranked, s, KEY_TYPES.get(s.key, "string")) for s in specs
    }
    return ranked, tables


def write_metric(df: DataFrame, target: str, name: str) -> str:
    """Overwrite ``<target>/<name>.parquet`` with the rows in their order.

    ``df`` comes from ``metric_table``: one partition, already sorted, so the
    dataset is one file whose row order is the stated order.
    """
    path = f"{target.rstrip('/')}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return path


def run_metrics(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    strict: bool = False,
    specs=M.ACCIDENT_METRICS,
) -> JobReport:
    """Clean ``raw`` and overwrite the metric datasets under ``target``."""
    use_utc(spark)
    if strict:
        C.check_timestamps(raw)
    # Rows are parsed and normalised but not filtered, so the raw and kept
    # row counts come out of the same single aggregation as the metrics.
    enriched = C.enrich(C.normalize_text(C.parse_timestamps(raw)))
    counts = M.long_counts(enriched, specs, keep=C.keep_condition(), profile=True).persist()
    try:
        profile = {r["label"]: r["value"] for r in counts.where(F.col("metric") == M.PROFILE).collect()}
        ranked = M.rank_long(counts.where(F.col("metric") != M.PROFILE), specs).persist()
        tables = [(s.name, M.metric_table(ranked, s, KEY_TYPES.get(s.key, "string"))) for s in specs]
        # Submitting the eight small writes together lets the scheduler run
        # them side by side.
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            written = list(pool.map(lambda t: write_metric(t[1], target, t[0]), tables))
        ranked.unpersist()
        report = JobReport(target, int(profile.get("raw_rows", 0)), int(profile.get("kept_rows", 0)),
                           written)
        log.info("metrics job: %d raw rows, %d kept rows, %d datasets under %s",
                 report.raw_rows, report.kept_rows, len(written), target)
        return report
    finally:
        counts.unpersist()


def run_job(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    source_format: str = "parquet",
    spread_partitions: int | None = None,
) -> JobReport:
    """Read raw accidents from ``source`` and run the job.

    Parquet sources are read with the declared schema. CSV report files
    (``source_format="csv"``) are read with a header and inferred types, their
    column names mapped to the table's. ``spread_partitions`` optionally
    round-robins the raw rows over that many partitions first, for sources
    made of a few large unsplittable files; it costs a full shuffle, so it is
    off by default.
    """
    if source_format == "csv":
        raw = with_table_names(read_csv(spark, source))
    else:
        raw = read_accidents(spark, source)
    if spread_partitions:
        raw = raw.repartition(spread_partitions)
    return run_metrics(spark, raw, target, strict=strict)


def cluster_cleaned(cleaned: DataFrame, keys=("Year", "state"), partitions: int | None = None) -> DataFrame:
    """Hash-partition cleaned rows by ``keys`` (for writers that want rows of
    one key together). The metrics never need it: each aggregation brings its
    own exchange, so the job does not call it."""
    cols = [F.col(k) for k in keys]
    return cleaned.repartition(partitions, *cols) if partitions else cleaned.repartition(*cols)


def write_cleaned(spark: SparkSession, raw: DataFrame, target: str, exact_medians: bool = False) -> dict:
    """Write the cleaned table and, beside it, the quarantine of dropped rows.

    ``<target>/cleaned.parquet`` holds the cleaned, imputed and enriched rows;
    ``<target>/rejected.parquet`` holds every dropped row with its reasons.
    Together they account for every input row. Returns both paths.
    """
    use_utc(spark)
    paths = {
        "cleaned": f"{target.rstrip('/')}/cleaned.parquet",
        "rejected": f"{target.rstrip('/')}/rejected.parquet",
    }
    C.clean_accidents(raw, exact_medians=exact_medians).write.mode("overwrite").parquet(paths["cleaned"])
    C.rejected_rows(raw).write.mode("overwrite").parquet(paths["rejected"])
    return paths


def read_metric(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One stored dataset, in its stated order (key ascending for calendar
    metrics, count descending then key for the ranked ones)."""
    spec = next(s for s in M.ACCIDENT_METRICS if s.name == name)
    df = spark.read.parquet(f"{target.rstrip('/')}/{name}.parquet")
    key = df.columns[0]
    if spec.ranked:
        return df.orderBy(F.col(M.COUNT).desc(), F.col(key).asc_nulls_first())
    return df.orderBy(F.col(key).asc_nulls_first())


def read_metrics(spark: SparkSession, target: str, specs=M.ACCIDENT_METRICS,
                 count_name: str = M.COUNT) -> DataFrame:
    """The stored datasets in long form: metric, label (key as text), count."""
    parts = []
    for s in specs:
        df = spark.read.parquet(f"{target.rstrip('/')}/{s.name}.parquet")
        key, value = df.columns[0], df.columns[1]
        parts.append(df.select(
            F.lit(s.name).alias("metric"),
            F.col(key).cast("string").alias("label"),
            F.col(value).cast("bigint").alias(count_name),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv=None) -> int:
    """Command line: ``python -m crashframe.plans.job --source S --target T [--strict]``."""
    import argparse

    parser = argparse.ArgumentParser(description="Accident metrics batch job")
    parser.add_argument("--source", required=True, help="Parquet accidents table (file, folder or glob)")
    parser.add_argument("--target", required=True, help="folder that receives the eight datasets")
    parser.add_argument("--strict", action="store_true", help="fail on unreadable time text")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="source format")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("accident-metrics").getOrCreate()
    report = run_job(spark, args.source, args.target, strict=args.strict, source_format=args.format)
    print(f"raw rows {report.raw_rows}, "
          f"kept rows {report.kept_rows}, {len(report.datasets)} datasets under {report.target}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
