"""Level shifts, severity patterns, map tiles and published editions on made-up rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashframe import catalog
from crashframe.operators import level_shifts, severity, spatial
from crashframe.plans import job, release
from crashframe.session import scratch_path
from crashframe.sources.tables import ACCIDENT_SCHEMA, FLAG_COLUMNS
from crashframe.streaming import versioned

MONDAY = dt.datetime(2020, 1, 6)


def _cost(y, starts):
    price = 4 * max(1.0, sum((b - a) ** 2 for a, b in zip(y, y[1:])) / (len(y) - 1) / 2) * np.log(len(y))
    return sum(np.var(part) * len(part) + price for part in np.split(np.array(y), starts[1:]))


@pytest.mark.parametrize("seed", range(12))
def test_runs_are_the_cheapest_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(16, 40))
    y = rng.normal(50, 3, n) + np.where(np.arange(n) >= rng.integers(8, n), rng.choice([0, 12, 30]), 0)
    cuts = [[0, *c] for k in range(5) for c in combinations(range(8, n - 7), k) if all(b - a >= 8 for a, b in zip([0, *c], [*c, n]))]
    assert level_shifts.steady_runs(y) == min(cuts, key=lambda c: _cost(y, c))


def test_planted_shift_is_found_and_steady_states_have_one_run(spark):
    rows = []
    for i in range(728):
        day = MONDAY + dt.timedelta(days=i)
        busy = 3 if day.month == 7 else 1  # every state has a busy July
        rows += [("UP", day, (2 if i < 364 else 5) * busy), ("FLAT", day, 8 * busy), ("RARE", day, int(i == 280))]
    kept = spark.createDataFrame(rows, "state string, start_time timestamp, n int").select("state", F.expr("explode(array_repeat(start_time, n))").alias("start_time"))
    found = level_shifts.level_shifts(kept).orderBy("state", "first_week").collect()
    assert [(r.state, r.first_week, r.n_weeks) for r in found] == [
        ("FLAT", MONDAY.date(), 104), ("RARE", MONDAY.date(), 104), ("UP", MONDAY.date(), 52), ("UP", (MONDAY + dt.timedelta(weeks=52)).date(), 52)]
    assert found[2].change is None and found[3].change == pytest.approx(found[3].level - found[2].level)


def test_season_is_what_all_states_share(spark, data_dir):
    """The weights of all rows add up to the number of days' worth of usual accidents."""
    kept = catalog.kept(spark, f"{data_dir}/odd")
    levels = level_shifts.weekly_levels(kept).toPandas()
    rows = kept.select("state", "start_time").toPandas()
    day = rows["start_time"].dt.normalize()
    first = day.min() - np.timedelta64(day.min().weekday(), "D")
    weeks = (day.max() - first).days // 7 + 1
    months = np.array([(first + np.timedelta64(i, "D")).month for i in range(7 * weeks)])
    usual = len(rows) / (7 * weeks)
    weight = {m: usual / ((day.dt.month == m).sum() / (months == m).sum()) for m in day.dt.month.unique()}
    expected = day.dt.month.map(weight).groupby([rows["state"], (day - first).dt.days // 7]).sum()
    assert len(levels) == weeks * rows["state"].nunique()
    got = levels[levels["y"] > 0].assign(week=lambda d: d["week"] - levels["week"].min()).set_index(["state", "week"])["y"].sort_index()
    assert np.allclose(got.to_numpy(), expected.sort_index().to_numpy())


def test_patterns_keep_those_exactly_at_the_limit(spark):
    flags = ", ".join(f"{f} boolean" for f in FLAG_COLUMNS)
    off = (False,) * (len(FLAG_COLUMNS) - 1)
    rows = [("NIGHT", None, "LOW", None, *off)] * 693 + [("NIGHT", "FOG", "SEVERE", True, *off)] * 7
    df = spark.createDataFrame(rows, f"Time_Period string, weather_condition string, Severity_Category string, {flags}")
    found = {tuple(r.conditions): (r.n_rows, r.n_severe, round(r.lift, 6)) for r in severity.common_patterns(df).collect()}
    parts = (FLAG_COLUMNS[0], "time_period=NIGHT", "weather=FOG")
    assert found == {c: (700, 7, 1.0) if c == ("time_period=NIGHT",) else (7, 7, 100.0) for k in (1, 2, 3) for c in combinations(parts, k)}
    calm = severity.common_patterns(df.where("Severity_Category = 'LOW'")).collect()
    assert [(r.n_rows, r.n_severe, r.severe_share, r.lift) for r in calm] == [(693, 0, 0.0, None)]


def test_tiles_add_up_and_leave_out_what_is_off_the_map(spark):
    places = [(40.7, -74.0), (40.7, -74.0), (-33.9, 151.2), (85.0511, -180.0), (-85.0511, 179.999), (86.0, 0.0), (1.0, 180.0), (float("nan"), 1.0), (1.0, float("inf")), (None, 1.0)]
    df = spark.createDataFrame([(a, b, "SEVERE" if i == 0 else "LOW") for i, (a, b) in enumerate(places)], "start_lat double, start_lng double, Severity_Category string")
    found = {(r.zoom, r.tile_x, r.tile_y): (r.n_rows, r.n_severe) for r in spatial.tile_counts(df).collect()}
    assert found[0, 0, 0] == (5, 1) and found[12, 1206, 1540] == (2, 1)
    assert found[12, 0, 0] == (1, 0) and found[12, 4095, 4095] == (1, 0)
    for zoom in range(12):
        for (x, y), n in {k[1:]: v for k, v in found.items() if k[0] == zoom}.items():
            below = [found.get((zoom + 1, 2 * x + a, 2 * y + b), (0, 0)) for a in (0, 1) for b in (0, 1)]
            assert n == tuple(map(sum, zip(*below)))


def test_readers_see_whole_editions_only(spark, data_dir, monkeypatch):
    path = scratch_path(spark, "release-test")
    with pytest.raises(ValueError):
        release.read(spark, path)
    raw = catalog.raw_accidents(spark, f"{data_dir}/odd")
    assert release.publish(spark, raw, path) == 1
    before = sorted(release.read(spark, path).collect())
    stored, seen = job.write_metric, []

    def stops(df, target, name):
        """Writes half of the datasets, then the run ends."""
        seen.append(sorted(release.read(spark, path).collect()) == before)
        if name.startswith("top"):
            raise RuntimeError("made-up failure")
        return stored(df, target, name)

    monkeypatch.setattr(job, "write_metric", stops)
    with pytest.raises(RuntimeError):
        release.publish(spark, raw.limit(5), path)
    assert seen and all(seen) and sorted(release.read(spark, path).collect()) == before
    monkeypatch.undo()
    assert release.publish(spark, raw.limit(0), path) == 3
    assert release.read(spark, path).isEmpty() and sorted(release.read(spark, path, 1).collect()) == before
    with pytest.raises(ValueError):
        release.read(spark, path, 2)
    assert versioned.versions(spark, path) == [1, 3]


@pytest.mark.parametrize("query", [level_shifts.level_shifts, severity.city_index, severity.common_patterns, spatial.tile_counts])
def test_no_accidents_give_no_rows(spark, query):
    from crashframe.operators import clean

    nothing = clean.enrich(clean.kept_rows(spark.createDataFrame([], ACCIDENT_SCHEMA)))
    assert query(nothing).collect() == []
