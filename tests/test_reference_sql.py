"""Each catalog query equals its DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from compare import duck, rows_of, same_rows
from crashframe import catalog
from crashframe import catalog_sql as sql

PAIRS = {
    name.lower(): getattr(sql, f"{name}_SQL")
    for name in [n[:-4] for n in dir(sql) if n.endswith("_SQL")]
}
# Streams and reruns end in the same tables as their batch counterparts.
PAIRS.update({
    "streaming_temporal_counts": sql.TEMPORAL_BUNDLE_SQL,
    "streaming_top_states": sql.TOP_STATES_SQL,
    "streaming_upsert": sql.UPSERT_CORRECTIONS_SQL,
    "incremental_metric_refresh": sql.ACCIDENT_METRICS_JOB_SQL,
    "accident_metrics_rerun": sql.ACCIDENT_METRICS_JOB_SQL,
})


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_dir, name, tables):
    folder = f"{data_dir}/{tables}"
    got = getattr(catalog, name)(spark, folder)
    cols, expected = duck(folder, PAIRS[name])
    assert got.columns == cols, (got.columns, cols)
    ok, why = same_rows(rows_of(got), expected)
    assert ok, why
