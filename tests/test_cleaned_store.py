"""The cleaned table stored by year and state, and raw rows dealt evenly."""

from __future__ import annotations

from collections import Counter

import pytest

from crashframe import catalog
from crashframe.operators.clean import clean_accidents
from crashframe.plans import store
from crashframe.session import scratch_path
from crashframe.sources.tables import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA

STATES = ["", " ", "CA", "n/y", "a=b", "12", "ß\t", "__HIVE_DEFAULT_PARTITION__", "İ%2F", "null"]


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up reports whose states are hard to use as folder names."""
    def row(i, state):
        values = {"id": f"A-{i}", "severity": 2, "start_time": f"{2020 + i % 2}-05-01 10:00:00", "state": state, "city": "x", "country": "US"}
        return tuple(values.get(c) for c in ACCIDENT_COLUMNS)

    return spark.createDataFrame([row(i, STATES[i % len(STATES)]) for i in range(40)], ACCIDENT_SCHEMA)


def test_store_keeps_every_value(spark, raw):
    path = scratch_path(spark, "store-test")
    store.store_cleaned(raw, path)
    found, expected = store.read_cleaned(spark, path), clean_accidents(raw)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    for state in ("", "N/Y", "12"):
        some = store.read_cleaned(spark, path, years=[2020], states=[state])
        assert {(r.Year, r.state) for r in some.collect()} <= {(2020, state)}
    assert store.read_cleaned(spark, path, states=[""]).count() == 8, "empty text and blanks alike"


def test_other_folders_are_not_read(spark, raw):
    path = scratch_path(spark, "store-test")
    store.store_cleaned(raw, path)
    some = store.read_cleaned(spark, path, years=[2021], states=["A=B", "12"])
    plan = some._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    used = next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))
    assert "in_year" in used and "in_state" in used


def test_a_new_run_leaves_only_its_own_rows(spark, raw):
    path = scratch_path(spark, "store-test")
    store.store_cleaned(raw, path)
    store.store_cleaned(raw.where("state = 'CA'"), path)
    assert {r.state for r in store.read_cleaned(spark, path).collect()} == {"CA"}
    store.store_cleaned(raw.limit(0), path)
    left = store.read_cleaned(spark, path)
    assert left.count() == 0 and left.columns == clean_accidents(raw, impute=False).columns


def test_rows_are_dealt_evenly(spark, raw, data_dir):
    once = catalog.spread_raw_rows(spark, f"{data_dir}/sf0.01").collect()
    total = catalog.raw_accidents(spark, f"{data_dir}/sf0.01").count()
    assert sorted(r.part for r in once) == list(range(16)) and sum(r.n_rows for r in once) == total
    assert all(abs(r.n_rows - total / 16) <= 0.05 * total / 16 + 16 for r in once)
    path = scratch_path(spark, "spread-test")
    store.spread_rows(raw.limit(0), 16, path)
    assert [r.n_rows for r in store.rows_per_part(spark, path, 16).collect()] == [0] * 16
    store.spread_rows(raw, 4, path)
    assert Counter(map(tuple, spark.read.parquet(path).drop("part").collect())) == Counter(map(tuple, raw.collect()))
