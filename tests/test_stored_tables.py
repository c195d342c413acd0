"""Streams over tables stored as folders, stored tables across stops, and report files with their own headers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from crashframe import catalog
from crashframe.operators import csv_lines as CSV
from crashframe.operators.spatial import connected_hotspots
from crashframe.session import scratch_path
from crashframe.sources.tables import UPDATE_SCHEMA
from crashframe.streaming import changelog
from crashframe.streaming import jobs as ST
from crashframe.streaming import versioned

STREAMS = [
    "streaming_temporal_counts", "streaming_top_states", "streaming_hourly_counts", "streaming_watermark_counts",
    "streaming_dedupe_updates", "streaming_upsert", "incremental_metric_refresh", "accident_version_history",
]


def _sorted(df):
    return sorted(rows_of(df), key=repr)


@pytest.fixture(scope="module")
def as_folders(spark, data_dir):
    """The small tables with each one a folder of three files, and as empty tables."""
    base = scratch_path(spark, "test-tables")
    for name in ("accidents", "accident_updates"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        rows.repartition(3).write.parquet(f"{base}/split/{name}.parquet")
        rows.limit(0).write.parquet(f"{base}/empty/{name}.parquet")
    return base


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_and_empty_tables(spark, data_dir, as_folders, name):
    query = getattr(catalog, name)
    whole = _sorted(query(spark, f"{data_dir}/sf0.001"))
    assert whole and _sorted(query(spark, f"{as_folders}/split")) == whole
    assert query(spark, f"{as_folders}/empty").count() == 0


def test_corrections_to_an_empty_table(spark, data_dir):
    table = scratch_path(spark, "test-upsert")
    updates = catalog.raw_updates(spark, f"{data_dir}/sf0.001")
    changelog.create(catalog.raw_accidents(spark, f"{data_dir}/sf0.001").limit(0), table)
    changelog.append(updates, table, 1)
    latest = updates.groupBy("id").agg(F.max_by("op", F.struct("received_at", "update_id")).alias("op"))
    assert changelog.read(spark, table).count() == latest.where("op != 'delete'").count()


def test_a_stop_while_writing_loses_nothing(spark):
    """A version without its success mark is ignored, and the replay replaces it."""
    table = scratch_path(spark, "test-versions")
    rows = spark.range(100).withColumn("part", (F.col("id") % 4).cast("int"))
    versioned.write_parts(rows, table, "part", 0)
    changed = rows.where("part = 1").withColumn("id", F.col("id") + 1000)
    versioned.write_parts(changed, table, "part", 1)
    fs, mark = versioned._fs(spark, f"{versioned.folder(table, 1)}/_SUCCESS")
    fs.delete(mark, False)
    assert versioned.read_parts(spark, table, "part", "id bigint").agg(F.max("id")).first()[0] == 99
    versioned.write_parts(changed, table, "part", 1)
    stored = versioned.read_parts(spark, table, "part", "id bigint")
    assert (stored.count(), stored.where("id >= 1000").count()) == (100, 25)
    assert versioned.read_parts(spark, table, "part", "id bigint", only=[2]).count() == 25


def test_lateness_is_judged_for_each_change(spark):
    """Invented changes: two in time, one late, one repeated."""
    def change(n, start, received):
        values = {"update_id": n, "op": "insert", "received_at": received, "id": f"A-{n}", "start_time": start, "state": "CA"}
        return tuple(values.get(f.name) for f in UPDATE_SCHEMA.fields)

    day = dt.datetime(2024, 3, 1, 12)
    rows = [
        change(1, "2024-03-01 10:00:00", day), change(2, "2024-02-01 10:00:00", day),
        change(3, "2024-03-02 10:00:00", day + dt.timedelta(days=1)), change(3, "2024-03-02 10:00:00", day + dt.timedelta(days=1)),
    ]
    base = scratch_path(spark, "test-lateness")
    spark.createDataFrame(rows, UPDATE_SCHEMA).write.parquet(f"{base}/accident_updates.parquet")
    ST.run_watermark_counts(ST.update_stream(spark, base), f"{base}/out", f"{base}/checkpoint")
    found = ST.read_versions(spark, f"{base}/out", ST.DAILY_SCHEMA).collect()
    assert sorted((str(r.day), r.Total_Accidents) for r in found) == [("2024-03-01", 1), ("2024-03-02", 1)]


def test_a_winding_chain_is_one_hotspot(spark):
    cells = [(2 * r, c, 10) for r in range(150) for c in range(20)] + [(2 * r + 1, 19 * (r % 2 == 0), 10) for r in range(149)]
    rounds: list[int] = []
    labels = connected_hotspots(spark.createDataFrame(cells, "cell_lat bigint, cell_lng bigint, n_rows bigint"), rounds.append)
    assert labels.select("label").distinct().count() == 1 and len(rounds) <= 20


def test_each_report_file_has_its_own_header(spark):
    """Two invented files with different column orders."""
    lines = [
        ("a.csv", ["ID,Severity,Start_Time,State,City", "A-1,2,2020-01-01 05:00:00,ca,\"Los, Angeles\"", " ", "A-2,x,2020-01-01 05:00:00,CA,Fresno,extra"]),
        ("b.csv", ["", "City,State,id,start_time,Severity,Weather_Condition", "Reno,NV,A-3,2021-02-03 06:00:00,4,Fair", "Reno,NV"]),
    ]
    rows = [(name, i + 1, line) for name, content in lines for i, line in enumerate(content)]
    table = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    names = CSV.header_of(table)
    assert names == ["ID", "Severity", "Start_Time", "State", "City", "Weather_Condition"]
    base = scratch_path(spark, "test-csv")
    table.write.parquet(f"{base}/accident_csv.parquet")
    found = {(r.metric, r.label): r.Total_Accidents for r in catalog.csv_metrics_job(spark, base).collect()}
    assert found[("accidents_by_state" if ("accidents_by_state", "CA") in found else "top_states", "CA")] == 2
    table.limit(0).write.parquet(f"{base}/none/accident_csv.parquet")
    assert catalog.csv_metrics_job(spark, f"{base}/none").count() == 0
