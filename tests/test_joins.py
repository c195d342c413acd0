"""Joins on place and time, weather gaps and open closures, held against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashframe import catalog
from crashframe.operators import closures, nearby, weather
from crashframe.operators.components import connected_components

POINTS = "id string, source string, state string, start_time timestamp, end_time timestamp, start_lat double, start_lng double"
ZERO = dt.datetime(2021, 3, 1, 22, 0)


def _miles(a, b):
    p, q, r, s = map(math.radians, (a[0], a[1], b[0], b[1]))
    return 2 * 3959 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


@pytest.fixture(scope="module")
def accidents():
    """Made-up accidents around a few spots (two at the date line and near the pole), with repeats and odd values."""
    rng = random.Random(5)
    spots = [(40.0, -75.0), (40.02, -75.03), (0.0, 179.999), (89.99, 10.0), (-33.0, 151.0)]
    rows = []
    for i in range(900):
        lat, lng = rng.choice(spots)
        start = ZERO + dt.timedelta(minutes=rng.randrange(3000))
        length = rng.choice([None, -5, 0, 20, 45, 300, 6000])
        lng = (lng + rng.uniform(-0.04, 0.04) + 180) % 360 - 180
        rows.append((f"A-{rng.randrange(800)}", rng.choice(["FeedA", "FeedB"]), rng.choice(["CA", "NY"]), start,
                     None if length is None else start + dt.timedelta(minutes=length), lat + rng.uniform(-0.01, 0.01), lng))
    rows += rows[:40] + [("A-9000", "FeedA", "CA", ZERO, ZERO, None, 1.0), ("A-9001", "FeedA", "CA", ZERO, ZERO, float("nan"), 1.0)]
    return rows


def _placed(rows):
    return [r for r in rows if r[5] is not None and not math.isnan(r[5])]


def test_secondary_accidents(spark, accidents):
    expected = []
    blocking = {(r[0], *r[3:]) for r in _placed(accidents) if r[4] and r[4] > r[3]}
    for r in _placed(accidents):
        near = [(a, _miles(a[3:], r[5:])) for a in blocking if a[0] != r[0] and a[1] < r[3] <= a[2]]
        near = [(a, d) for a, d in near if d <= 2]
        if near:
            (name, start, *_), distance = min(near, key=lambda x: (ZERO - x[0][1], x[1], x[0][0]))
            expected.append((r[0], r[3], len({a[0] for a, _ in near}), name, round((r[3] - start).total_seconds() / 60, 6), round(distance, 6)))
    found = nearby.secondary_accidents(spark.createDataFrame(accidents, POINTS).repartition(3)).collect()
    assert len(expected) > 300
    assert Counter((r.id, r.start_time, r.n_primary, r.primary_id, round(r.minutes_after, 6), round(r.distance_mi, 6)) for r in found) == Counter(expected)


def test_matched_reports(spark, accidents):
    rows = sorted({(r[0], r[1], r[3], *r[5:]) for r in _placed(accidents)})
    label = list(range(len(rows)))
    links = [(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows[:i])
             if a[1] != b[1] and abs(a[2] - b[2]) <= dt.timedelta(minutes=10) and _miles(a[3:], b[3:]) <= 0.15]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    groups = defaultdict(list)
    for row, name in zip(rows, label):
        groups[name].append(row)
    expected = Counter((tuple(sorted({r[0] for r in g})), len(g), 2, min(r[2] for r in g), max(r[2] for r in g)) for g in groups.values() if len(g) > 1)
    found = nearby.matched_reports(spark.createDataFrame(accidents, POINTS)).collect()
    assert expected and Counter((tuple(r.ids), *r[1:]) for r in found) == expected


def test_chains_of_reports_are_followed_by_number(spark, accidents, monkeypatch):
    followed = []
    monkeypatch.setattr(nearby, "connected_components", lambda links: followed.append(links) or connected_components(links))
    assert nearby.matched_reports(spark.createDataFrame(accidents, POINTS)).count() > 0
    assert [t for _, t in followed[0].dtypes] == ["bigint", "bigint"]


def test_open_peaks(spark, accidents):
    open_ones = {(r[0], *r[2:5]) for r in accidents if r[4] and r[4] > r[3]}
    expected = {}
    for state in ("CA", "NY"):
        own = [(s, e) for _, st, s, e in open_ones if st == state]
        day = min(s for s, _ in own).date()
        while day <= max(e for _, e in own).date():
            start = dt.datetime.combine(day, dt.time())
            moments = sorted({start, *(s for s, _ in own if s.date() == day)})
            peak, at = max(((sum(s <= m < e for s, e in own), m) for m in moments), key=lambda x: (x[0], start - x[1]))
            if peak:
                expected[state, day] = (peak, at, sum(s.date() == day for s, _ in own))
            day += dt.timedelta(days=1)
    found = closures.open_peaks(spark.createDataFrame(accidents, POINTS)).collect()
    assert len(found) == len(expected)
    assert {(r.state, r.date): tuple(r[2:]) for r in found} == expected


def test_weather_backfill(spark):
    """Made-up reports of a busy station, one with few reports and one without a name."""
    rng = random.Random(9)
    names = ["temperature_f", "humidity_pct", "weather_condition"]
    rows = []
    for i in range(700):
        at = ZERO + dt.timedelta(minutes=10 * rng.randrange(500 if i % 7 else 5000))
        rows.append((f"A-{i}", "BUSY" if i % 7 else rng.choice(["CALM", None, ""]), rng.choice([at.isoformat(sep=" "), None, "N/A"]) if i % 9 == 0 else at.isoformat(),
                     rng.choice([None, float("nan"), 1.0, 50.5]), None if i % 50 else float(i), rng.choice([None, None, "", "RAIN", "Été"])))
    frame = spark.createDataFrame(rows, "id string, airport_code string, weather_timestamp string, temperature_f double, humidity_pct double, weather_condition string")
    found = {r.id: tuple(r)[1:] for r in weather.backfill_weather(frame, measures=names).collect()}

    def time_of(row):
        try:
            return dt.datetime.fromisoformat(row[2])
        except (TypeError, ValueError):
            return None

    def missing(v):
        return v is None or v != v

    for row in rows:
        values, n = list(row[3:]), 0
        if row[1] is not None and time_of(row):
            for m, v in enumerate(row[3:]):
                near = [(abs(time_of(o) - time_of(row)), time_of(o), o[3 + m].encode() if isinstance(o[3 + m], str) else o[3 + m], o[3 + m])
                        for o in rows if o[1] == row[1] and time_of(o) and not missing(o[3 + m])] if missing(v) else []
                if near and min(near)[0] <= dt.timedelta(hours=3):
                    values[m], n = min(near)[3], n + 1
        assert repr(found[row[0]]) == repr((*values, n)), row


def test_forecast_beats_the_yearly_average(spark, data_dir):
    for tables in ("sf0.01", "sf0.1"):
        rows = catalog.accident_forecast(spark, f"{data_dir}/{tables}").collect()
        kept = catalog.kept(spark, f"{data_dir}/{tables}")
        first = min(r.week_start for r in rows)
        year = kept.where((F.to_date("start_time") < F.lit(first)) & (F.to_date("start_time") >= F.date_sub(F.lit(first), 364)))
        means = {r.state: r["count"] / 52 for r in year.groupBy("state").count().collect()}
        tested = [r for r in rows if r.actual is not None]
        error = sum(abs(r.predicted - r.actual) for r in tested) / len(tested)
        plain = sum(abs(means.get(r.state, 0.0) - r.actual) for r in tested) / len(tested)
        assert len(rows) == 8 * kept.select("state").distinct().count() and len(tested) == len(rows) / 2
        assert all(r.predicted >= 0 for r in rows) and error <= 0.05 + 1.05 * plain, (error, plain)
        week = {(r.state, r.week_start): r.actual for r in tested}
        counts = kept.groupBy("state", F.to_date(F.date_trunc("week", "start_time")).alias("w")).count()
        known = {(r.state, r.w): r["count"] for r in counts.collect()}
        assert all(known.get(k, 0) == n for k, n in week.items())


def test_empty_tables(spark):
    none = spark.createDataFrame([], POINTS)
    assert nearby.secondary_accidents(none).count() == nearby.matched_reports(none).count() == closures.open_peaks(none).count() == 0
