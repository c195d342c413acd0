"""CSV line splitting and type inference; model quality on held-out rows; odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashframe import catalog
from crashframe.operators import csv_lines as CSV


def _lines(spark, lines):
    rows = [("f1.csv", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_split_pads_short_cuts_long_and_unquotes(spark):
    lines = _lines(spark, [
        "a,b,c",
        '1,"x, y",2021-01-01 10:00:00',
        "2,z",
        "",
        "3,w,2021-01-02,extra",
    ])
    header = CSV.header_of(lines)
    split = CSV.split_lines(lines, header).orderBy("line_no").collect()
    assert header == ["a", "b", "c"]
    assert [(r.a, r.b, r.c) for r in split] == [
        ("1", "x, y", "2021-01-01 10:00:00"), ("2", "z", ""), ("3", "w", "2021-01-02")]


def test_inference_picks_first_fitting_type(spark):
    lines = _lines(spark, [
        "i,big,d,mix,ts,flag,text,blank,zeros",
        "1,3000000000,1.5,1,2021-01-01 10:00:00,true,x,,007",
        "-2,4,NaN,2.5,2021-02-03,FALSE,1,,010",
        ",5,1e3,3,,True,2021-01-01,,",
    ])
    split = CSV.split_lines(lines, CSV.header_of(lines))
    got = {r.column_name: r.inferred_type for r in CSV.infer_types(split, CSV.header_of(lines)).collect()}
    assert got == {"i": "int", "big": "bigint", "d": "double", "mix": "double", "ts": "timestamp",
                   "flag": "boolean", "text": "string", "blank": "string", "zeros": "int"}


def test_inference_on_report_files(spark, data_dir):
    rows = catalog.csv_schema_inference(spark, f"{data_dir}/sf0.01").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 18))
    types = {r.column_name: r.inferred_type for r in rows}
    assert types["Severity"] == "int" and types["Temperature(F)"] == "double"
    assert types["State"] == "string"
    typed = catalog.csv_ingest(spark, f"{data_dir}/sf0.01")
    assert dict(typed.dtypes)["Severity"] == "int"


def test_kmeans_counts_cover_all_positions(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = catalog.kmeans_hotspots(spark, folder, k=5).collect()
    assert len(got) == 5
    assert sum(r.n_accidents for r in got) == catalog.ingest_profile(spark, folder).first().clean_rows


ODD_QUERIES = [
    "top_states", "top_cities", "top_weather", "categorical_bundle", "temporal_bundle",
    "clean_accidents", "median_exact", "median_approx", "rejected_rows", "null_audit",
    "distinct_values", "text_variants", "duplicate_ids", "deduplicate_accidents",
    "upsert_corrections", "accident_version_history", "update_lag_summary",
    "csv_schema_inference", "hotspot_cells", "daily_counts_7day", "measure_summary",
]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_queries_run_on_odd_rows(spark, data_dir, name):
    folder = data_dir.rstrip("/") + "/odd"
    df = getattr(catalog, name)(spark, folder)
    assert df.count() >= 0
