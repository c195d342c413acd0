"""The batch job: overwrite and rerun, strict mode, missing and empty input, charts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashframe.operators import metrics as M
from crashframe.plans import job as J
from crashframe.plans.report import chart_series, titled
from crashframe.sources.tables import ACCIDENT_SCHEMA

NAMES = [s.name for s in M.ACCIDENT_METRICS]


def _long(spark, target):
    return sorted(tuple(r) for r in J.read_metrics(spark, target).collect())


def test_job_writes_eight_ordered_datasets(spark, data_dir):
    target = tempfile.mkdtemp(prefix="job-")
    report = J.run_job(spark, f"{data_dir}/sf0.01/accidents.parquet", target)
    assert sorted(os.path.basename(p) for p in report.datasets) == sorted(f"{n}.parquet" for n in NAMES)
    assert report.raw_rows == 12120 and report.kept_rows > 0
    years = [r.Year for r in spark.read.parquet(f"{target}/accidents_by_year.parquet").collect()]
    assert years == sorted(years)
    assert [r.Year for r in J.read_metric(spark, target, "accidents_by_year").collect()] == years
    top = [tuple(r) for r in spark.read.parquet(f"{target}/top_states.parquet").collect()]
    assert len(top) == 10
    assert top == sorted(top, key=lambda r: (-r[1], r[0]))
    weather = spark.read.parquet(f"{target}/top_weather.parquet")
    assert weather.where(F.col("weather_condition").isNull()).count() == 0
    assert dict(weather.dtypes)["Total_Accidents"] == "bigint"


def test_rerun_replaces_earlier_and_partial_datasets(spark, data_dir):
    target = tempfile.mkdtemp(prefix="rerun-")
    # An earlier run over other data, a half-written dataset and an unrelated entry.
    J.run_job(spark, f"{data_dir}/sf0.001/accidents.parquet", target)
    os.remove(next(
        os.path.join(f"{target}/top_cities.parquet", f)
        for f in os.listdir(f"{target}/top_cities.parquet") if f.endswith(".parquet")
    ))
    with open(f"{target}/notes.txt", "w") as fh:
        fh.write("kept")
    J.run_job(spark, f"{data_dir}/sf0.01/accidents.parquet", target)
    first = _long(spark, target)
    J.run_job(spark, f"{data_dir}/sf0.01/accidents.parquet", target)
    assert _long(spark, target) == first
    fresh = tempfile.mkdtemp(prefix="fresh-")
    J.run_job(spark, f"{data_dir}/sf0.01/accidents.parquet", fresh)
    assert _long(spark, fresh) == first
    assert open(f"{target}/notes.txt").read() == "kept"


def test_missing_source_fails_before_writing(spark):
    target = tempfile.mkdtemp(prefix="missing-")
    with pytest.raises(Exception):
        J.run_job(spark, f"{target}/no_such_table.parquet", target)
    assert os.listdir(target) == []


def test_strict_mode_fails_before_writing(spark):
    target = tempfile.mkdtemp(prefix="strict-")
    names = [f.name for f in ACCIDENT_SCHEMA.fields]
    values = {"id": "A-1", "source": "FeedA", "severity": 2, "start_time": "not a time",
              "state": "CA", "city": "X", "country": "US"}
    raw = spark.createDataFrame([tuple(values.get(n) for n in names)], ACCIDENT_SCHEMA)
    with pytest.raises(ValueError):
        J.run_metrics(spark, raw, target, strict=True)
    assert os.listdir(target) == []
    J.run_metrics(spark, raw, target, strict=False)
    assert sorted(os.listdir(target)) == sorted(f"{n}.parquet" for n in NAMES)


def test_empty_input_gives_eight_empty_datasets(spark):
    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    target = tempfile.mkdtemp(prefix="empty-")
    raw = spark.createDataFrame([], ACCIDENT_SCHEMA)
    report = J.run_metrics(spark, raw, target)
    assert (report.raw_rows, report.kept_rows) == (0, 0)
    for n in NAMES:
        df = spark.read.parquet(f"{target}/{n}.parquet")
        assert df.count() == 0 and df.columns[1] == "Total_Accidents"
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_chart_series_skips_empty_and_unreadable(spark, data_dir):
    target = tempfile.mkdtemp(prefix="charts-")
    J.run_job(spark, f"{data_dir}/sf0.001/accidents.parquet", target)
    spark.createDataFrame([], "k string, v bigint").write.parquet(f"{target}/empty_metric.parquet")
    os.makedirs(f"{target}/broken.parquet")
    with open(f"{target}/broken.parquet/part-0.parquet", "w") as fh:
        fh.write("not parquet")  # made-up corrupt file for the test
    with open(f"{target}/readme.txt", "w") as fh:
        fh.write("ignored")
    result = chart_series(spark, target)
    assert result.skipped["empty_metric"] == "empty"
    assert result.skipped["broken"].startswith("unreadable")
    rows = result.rows.collect()
    assert {r.metric for r in rows} == set(NAMES)
    first = next(r for r in rows if r.metric == "accidents_by_dayofweek")
    assert (first.title, first.x_label, first.y_label) == ("Accidents By Dayofweek", "Dayofweek", "Total Accidents")
    assert titled("severity_distribution") == "Severity Distribution"


def test_job_reads_csv_report_files(spark, data_dir):
    from crashframe import catalog
    from crashframe.sources.tables import with_table_names

    folder = f"{data_dir}/sf0.01"
    # Rebuild the report files from their stored lines, one file per name.
    files = tempfile.mkdtemp(prefix="csv-files-")
    lines = spark.read.parquet(f"{folder}/accident_csv.parquet").orderBy("file_name", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, body in by_file.items():
        with open(os.path.join(files, name), "w") as fh:
            fh.write("\n".join(body) + "\n")
    from_files = tempfile.mkdtemp(prefix="csv-job-")
    report = J.run_job(spark, files, from_files, source_format="csv", spread_partitions=4)
    from_lines = tempfile.mkdtemp(prefix="csv-lines-")
    J.run_metrics(spark, with_table_names(catalog.csv_ingest(spark, folder)), from_lines)
    assert _long(spark, from_files) == _long(spark, from_lines)
    assert report.kept_rows > 0


def test_csv_reader_options_pass_through(spark):
    from crashframe.sources.tables import read_csv

    folder = tempfile.mkdtemp(prefix="csv-opts-")
    with open(os.path.join(folder, "reports.csv"), "w") as fh:
        fh.write('ID,Severity,Note\nA-1,2,"two\nlines"\nA-2,3\nA-3,4,x,extra\n')
    plain = read_csv(spark, folder, schema="ID string, Severity int, Note string")
    multi = read_csv(spark, folder, schema="ID string, Severity int, Note string", multiLine="true")
    rows = {r.ID: r for r in multi.collect()}
    assert rows["A-1"].Note == "two\nlines"
    assert rows["A-2"].Note is None and rows["A-3"].Note == "x"
    assert plain.count() == 4  # the quoted newline splits the record without multiLine
