"""Stored tables with their changes beside them, and daily summaries."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashframe import catalog
from crashframe.operators.changes import apply_changes
from crashframe.session import scratch_path
from crashframe.streaming import changelog


def _rows(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def table(spark, data_dir):
    """A table with three versions of changes; the second one also brings old changes late."""
    folder = f"{data_dir}/odd"
    raw, updates = catalog.raw_accidents(spark, folder), catalog.raw_updates(spark, folder)
    path = scratch_path(spark, "changelog-test")
    batches = [updates.where(F.pmod(F.xxhash64("update_id"), F.lit(3)) == i) for i in range(3)]
    changelog.create(raw, path)
    for i, batch in enumerate(batches, 1):
        changelog.append(batch, path, i)
    return path, raw, batches


def test_every_version_can_be_read(spark, table):
    path, raw, batches = table
    history = changelog.read_versions(spark, path).cache()
    so_far = batches[0].limit(0)
    for version in range(4):
        expected = _rows(apply_changes(raw, so_far))
        assert _rows(changelog.read(spark, path, version)) == expected
        assert _rows(history.where(f"since <= {version} and (until is null or until > {version})").drop("since", "until").select(*raw.columns)) == expected
        if version < 3:
            so_far = so_far.unionByName(batches[version])
    history.unpersist()


def test_again_and_compacted(spark, table):
    path, raw, batches = table
    newest = _rows(changelog.read(spark, path))
    changelog.append(batches[1], path, 2)
    assert _rows(changelog.read(spark, path)) == newest
    assert changelog.compact(spark, path) == 3 == changelog.compact(spark, path)
    assert _rows(changelog.read(spark, path)) == newest
    changelog.append(batches[0], path, 4)  # old changes, late
    assert _rows(changelog.read(spark, path)) == newest
    assert _rows(changelog.read(spark, path, 1)) == _rows(apply_changes(raw, batches[0])), "versions before the new base"


def test_few_changes_write_few_rows(spark, table):
    path, _, batches = table
    changelog.append(batches[0].limit(5), path, 7)
    assert spark.read.parquet(f"{path}/changes/batch=7").count() <= 5


def test_table_versions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = catalog.accident_table_versions(spark, folder).collect()
    counts = defaultdict(dict)
    for r in found:
        counts[r.version, r.month][r.Year] = r.Total_Accidents
    months = sorted(m for _, m in counts if m)
    raw, updates = catalog.raw_accidents(spark, folder), catalog.raw_updates(spark, folder)
    for version in (0, 1, len(months) // 2, len(months)):
        month = months[version - 1] if version else None
        end = dt.datetime(1970, 1, 1) if not version else dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
        kept = catalog.C.enrich(catalog.C.kept_rows(apply_changes(raw, updates.where(F.col("received_at") < F.lit(end)))))
        assert counts[version, month] == {r["Year"]: r["count"] for r in kept.groupBy("Year").count().collect()}


def test_rolling_years(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = {(r.month, r.state): r for r in catalog.rolling_year_summary(spark, folder).collect()}
    rows = catalog.kept(spark, folder).select(
        "state", "city", F.to_date(F.date_trunc("month", "start_time")).alias("own"), ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 6e7).alias("minutes")).collect()
    windows = defaultdict(list)
    last = max(r.own for r in rows)
    for r in rows:
        for k in range(12):
            month = dt.date(r.own.year + (r.own.month - 1 + k) // 12, (r.own.month - 1 + k) % 12 + 1, 1)
            if month <= last:
                windows[month, r.state].append(r)
    assert windows.keys() == found.keys()
    for key, own in windows.items():
        cities, minutes = len({r.city for r in own}), sorted(r.minutes for r in own if r.minutes is not None)
        assert found[key].n_rows == len(own) and abs(found[key].n_cities_est - cities) <= 0.1 * cities
        if minutes:
            n, value = len(minutes), found[key].median_minutes
            ranks = [i + 1 for i, m in enumerate(minutes) if m == pytest.approx(value, abs=1e-9)]
            assert any(abs(r - n / 2) <= 0.01 * n or r in (n // 2, -(-n // 2)) for r in ranks), (n, ranks)
        else:
            assert found[key].median_minutes is None


def test_folders_without_a_mark_are_ignored(spark, table):
    path, _, batches = table
    before = _rows(changelog.read(spark, path))
    batches[2].select(*changelog.COLUMNS).withColumn("severity", F.lit(9)).write.parquet(f"{path}/changes/batch=90")
    mark = f"{path}/changes/batch=90/_SUCCESS"
    assert os.path.exists(mark)
    os.remove(mark)
    assert _rows(changelog.read(spark, path)) == before
