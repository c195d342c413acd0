"""Physical plans keep the properties large inputs depend on."""

from __future__ import annotations

import re

import pytest

from crashframe import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_top_states_prunes_pushes_down_and_takes_top_k(spark, folder):
    plan = plan_of(catalog.top_states(spark, folder))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(state), IsNotNull(city), IsNotNull(severity)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["city", "severity", "start_time", "state"]


@pytest.mark.parametrize("name", ["categorical_bundle", "temporal_bundle", "state_yearly_change",
                                  "top_cities_per_state", "severity_share_by_state", "distinct_values",
                                  "road_feature_counts", "text_variants"])
def test_one_source_scan(spark, folder, name):
    plan = plan_of(getattr(catalog, name)(spark, folder))
    physical = plan.split("== Physical Plan ==")[1]
    assert physical.count("FileScan parquet") == 1, physical


@pytest.mark.parametrize("name", ["top_states", "categorical_bundle", "clean_accidents", "duplicate_ids",
                                  "upsert_corrections", "daily_counts_7day", "rejected_rows"])
def test_no_python_evaluation(spark, folder, name):
    plan = plan_of(getattr(catalog, name)(spark, folder))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_change_ids_read_only_the_key(spark, folder):
    from crashframe.operators import changes as CH

    plan = plan_of(CH.apply_changes(catalog.raw_accidents(spark, folder), catalog.raw_updates(spark, folder)))
    assert "ReadSchema: struct<id:string>" in plan
