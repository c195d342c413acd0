"""Approximate and iterative queries checked against brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashframe import catalog
from crashframe.operators import clean as C
from crashframe.operators.quantiles import column_quantiles, lower_quantiles


def _ranks(sorted_vals, value):
    """1-based ranks held by ``value`` in a sorted list."""
    lo = int(np.searchsorted(sorted_vals, value, side="left")) + 1
    hi = int(np.searchsorted(sorted_vals, value, side="right"))
    return lo, hi


def _within(sorted_vals, value, q, tol=0.01):
    n = len(sorted_vals)
    lo, hi = _ranks(sorted_vals, value)
    target = q * n
    # Some rank r in [lo, hi] must satisfy |r - q n| <= tol n; for tiny n,
    # where no rank is that close, the nearest possible rank is accepted.
    nearest = min(max(target, lo), hi)
    best = min(abs(r - target) for r in (max(1, math.floor(target)), min(n, max(1, math.ceil(target)))))
    return hi >= lo and abs(nearest - target) <= max(tol * n, best)


@pytest.fixture(scope="module")
def kept_numeric(spark, data_dir):
    k = C.kept_rows(catalog.raw_accidents(spark, f"{data_dir}/sf0.01"))
    cols = C.numeric_columns(k)
    pdf = k.select(*cols).toPandas()
    return cols, {c: np.sort(pdf[c].astype(float).dropna().to_numpy()) for c in cols}


def test_median_approx_rank_bound(spark, data_dir, kept_numeric):
    _, vals = kept_numeric
    for r in catalog.median_approx(spark, f"{data_dir}/sf0.01").collect():
        v = vals[r.column_name]
        assert r.n_values == len(v)
        assert _within(v, r.median, 0.5)


def test_median_exact_is_lower_middle(spark, data_dir, kept_numeric):
    _, vals = kept_numeric
    for r in catalog.median_exact(spark, f"{data_dir}/sf0.01").collect():
        v = vals[r.column_name]
        assert r.median == v[math.ceil(len(v) / 2) - 1]


def test_approx_deciles_rank_bound(spark, data_dir, kept_numeric):
    _, vals = kept_numeric
    rows = catalog.approx_measure_quantiles(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 13 * 9
    for r in rows:
        assert _within(vals[r.column_name], r.value, r.quantile)


def test_approx_duration_quantiles_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pdf = catalog.kept(spark, folder).where(F.col("end_time").isNotNull()).select(
        "Severity_Category",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 6e7).alias("m"),
    ).toPandas()
    groups = {k: np.sort(g["m"].to_numpy()) for k, g in pdf.groupby("Severity_Category")}
    rows = catalog.approx_duration_quantiles(spark, folder).collect()
    assert len(rows) == 3 * len(groups)
    for r in rows:
        v = groups[r.Severity_Category]
        assert r.n_rows == len(v)
        assert _within(v, r.minutes, r.quantile)


@pytest.fixture(params=["one slice", "many slices"])
def slices(request, spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, str(request.param == "one slice").lower())
    yield
    spark.conf.set(name, before)


def test_quantiles_on_skewed_and_odd_values(spark, slices):
    # Made-up values: one value holds most rows, plus extremes, NaN and nulls.
    nan = float("nan")
    values = [5.0] * 700 + [float(i) for i in range(300)] + [i / 7 for i in range(500)]
    values += [1e308, -1e308, nan, None]
    df = spark.createDataFrame([("g", v) for v in values] + [("empty", None)], "g string, value double")
    qs = [0.1, 0.5, 0.9, 0.99]
    got = {(r.g, r.quantile): r for r in
           lower_quantiles(df, ["g"], qs).collect()}
    clean = np.sort(np.array([v for v in values if v is not None and not math.isnan(v)]))
    for q in qs:
        assert got[("g", q)].value == clean[math.ceil(q * len(clean)) - 1]
        assert got[("empty", q)].value is None and got[("empty", q)].n_values == 0
    assert len(got) == 2 * len(qs)
    assert lower_quantiles(df.limit(0), ["g"], qs).count() == 0


def test_approx_distinct_cities_within_ten_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.state: r.n for r in catalog.kept(spark, folder).groupBy("state")
             .agg(F.countDistinct("city").alias("n")).collect()}
    got = {r.state: r.n_cities_est for r in catalog.approx_distinct_cities(spark, folder).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.1 * n


def test_approx_top_cities_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = Counter(r.city for r in catalog.kept(spark, folder).select("city").collect())
    n = sum(counts.values())
    got = {r.city: r.est_count for r in catalog.approx_top_cities(spark, folder).collect()}
    for city, c in counts.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.005 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.001 * n


def test_approx_top_cities_with_a_dominant_city(spark):
    from crashframe.operators.sketches import heavy_hitters

    # Made-up keys: one takes a third of the rows, the rest are spread thin.
    keys = ["HOT"] * 3000 + [f"c{i}" for i in range(6000)] + ["WARM"] * 150
    df = spark.createDataFrame([(k,) for k in keys], "city string").repartition(5)
    got = {r.city: r.est_count for r in heavy_hitters(df, "city", tracked=1024).collect()}
    n = len(keys)
    assert set(got) == {"HOT", "WARM"}
    assert abs(got["HOT"] - 3000) <= n / 201 and abs(got["WARM"] - 150) <= n / 201


def _brute_hotspots(cells: dict):
    """Connected components of touching busy cells by breadth-first search."""
    label = {}
    for start in sorted(cells):
        if start in label:
            continue
        comp, todo = [], [start]
        label[start] = None
        while todo:
            a, b = todo.pop()
            comp.append((a, b))
            for da in (-1, 0, 1):
                for db in (-1, 0, 1):
                    nb = (a + da, b + db)
                    if nb in cells and nb not in label:
                        label[nb] = None
                        todo.append(nb)
        smallest = min(comp)
        rows = sum(cells[c] for c in comp)
        for c in comp:
            label[c] = (smallest, len(comp), rows)
    return label


def test_hotspot_cells_match_search(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pdf = catalog.kept(spark, folder).select("start_lat", "start_lng").toPandas()
    counts = Counter(zip(np.floor(pdf.start_lat * 100).astype(int), np.floor(pdf.start_lng * 100).astype(int)))
    for min_rows in (3, 10):
        busy = {c: n for c, n in counts.items() if n >= min_rows}
        expected = _brute_hotspots(busy)
        got = catalog.hotspot_cells(spark, folder, min_rows=min_rows).collect()
        assert len(got) == len(busy)
        for r in got:
            (sl, sg), size, rows = expected[(r.cell_lat, r.cell_lng)]
            assert (r.hotspot_lat, r.hotspot_lng, r.hotspot_cells, r.hotspot_rows) == (sl, sg, size, rows)
            assert r.n_rows == busy[(r.cell_lat, r.cell_lng)]


def test_hotspots_follow_long_chains(spark):
    from crashframe.operators.spatial import hotspot_cells

    # Made-up positions: a diagonal chain of 40 busy cells and one lone cell.
    pts = [(0.005 + i * 0.01, 0.005 + i * 0.01) for i in range(40) for _ in range(2)]
    pts += [(5.005, 5.005)] * 2
    df = spark.createDataFrame(pts, "start_lat double, start_lng double")
    got = hotspot_cells(df, min_rows=2).collect()
    spots = defaultdict(set)
    for r in got:
        spots[(r.hotspot_lat, r.hotspot_lng)].add((r.cell_lat, r.cell_lng))
    assert sorted(len(v) for v in spots.values()) == [1, 40]
    assert (0, 0) in spots


@pytest.mark.parametrize("n", [1, 2, 7, 51, 99, 450, 30_000])
def test_sketched_quantiles_of_few_and_many_values(spark, n):
    df = spark.range(n, numPartitions=5).select(
        F.lit(None).cast("string").alias("g"), F.col("id").cast("double").alias("some.value"), F.lit(float("nan")).alias("none"))
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    rows = column_quantiles(df, ["some.value", "none"], ["g"], qs, exact=False).collect()
    assert len(rows) == 2 * len(qs)
    for r in rows:
        if r.column_name == "none":
            assert (r.n_values, r.value) == (0, None)
        else:
            assert r.n_values == n and _within(np.arange(float(n)), r.value, r.quantile)
