"""Cleaning steps on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from crashframe.operators import clean as C
from crashframe.operators import metrics as M
from crashframe.sources.tables import ACCIDENT_SCHEMA


def accidents(spark, rows):
    """Accident rows from dicts; unspecified columns are null."""
    names = [f.name for f in ACCIDENT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ACCIDENT_SCHEMA)


def row(i, start="2021-01-15 08:30:00", state="CA", city="Los Angeles", severity=2, **kw):
    base = {"id": f"A-{i}", "source": "FeedA", "start_time": start, "state": state, "city": city,
            "severity": severity, "start_lat": 34.0, "start_lng": -118.0, "distance_mi": 0.1,
            "country": "US"}
    base.update(kw)
    return base


@pytest.mark.parametrize("text,expected", [
    ("2021-03-14 02:30:00", dt.datetime(2021, 3, 14, 2, 30)),
    ("2021-03-14T02:30:00", dt.datetime(2021, 3, 14, 2, 30)),
    ("  2021-03-14 02:30:00 ", dt.datetime(2021, 3, 14, 2, 30)),
    ("2016-01-05 18:52:40.123456789", dt.datetime(2016, 1, 5, 18, 52, 40, 123456)),
    ("2021-3-4", dt.datetime(2021, 3, 4)),
    ("2021", dt.datetime(2021, 1, 1)),
    ("junk", None),
    ("", None),
    ("N/A", None),
    ("not recorded", None),
    ("0000-00-00 00:00:00", None),
    ("2021-02-30 00:00:00", None),
    ("2016/11/30 14:56", None),
    ("12:30:00", None),
    ("T12:30", None),
    (None, None),
])
def test_parse_timestamps(spark, text, expected):
    df = accidents(spark, [row(1, start=text)])
    got = C.parse_timestamps(df).select("start_time").first()[0]
    assert got == expected


def test_timestamp_failures_and_strict_mode(spark):
    df = accidents(spark, [row(1, start="junk"), row(2, start=None), row(3, end_time="N/A"), row(4)])
    fails = sorted(tuple(r) for r in C.timestamp_failures(df).collect())
    assert fails == [("A-1", "start_time", "junk"), ("A-3", "end_time", "N/A")]
    with pytest.raises(C.UnparsableTimeError):
        C.check_timestamps(df)
    C.check_timestamps(accidents(spark, [row(1), row(2, start=None)]))


def test_require_fields_drops_each_missing_field(spark):
    df = accidents(spark, [
        row(1, start=None), row(2, state=None), row(3, city=None), row(4, severity=None),
        row(5, end_time=None, weather_condition=None), row(6, city="   "),
    ])
    kept = C.require_fields(C.parse_timestamps(df))
    assert sorted(r.id for r in kept.collect()) == ["A-5", "A-6"]


def test_rejected_rows_lists_every_reason(spark):
    df = accidents(spark, [row(1, start="junk", state=None), row(2, start=None, severity=None), row(3)])
    got = {r.id: r.reasons for r in C.rejected_rows(df).collect()}
    assert got == {
        "A-1": ["start_time_unparsable", "state_missing"],
        "A-2": ["start_time_missing", "severity_missing"],
    }


def test_normalize_text(spark):
    # Made-up place names with padding, a tab, a no-break space and a sharp s.
    df = accidents(spark, [
        row(1, city=" yarwick lake "), row(2, city="   "), row(3, city="Kelwood\t"),
        row(4, city=" Kelwood"), row(5, city="Straße"), row(6, city=None),
    ])
    once = C.normalize_text(df)
    got = {r.id: r.city for r in once.collect()}
    assert got == {"A-1": "YARWICK LAKE", "A-2": "", "A-3": "KELWOOD\t",
                   "A-4": " KELWOOD", "A-5": "STRASSE", "A-6": None}
    twice = C.normalize_text(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert "county" not in C.normalize_text(df.drop("county")).columns


def test_numeric_columns_by_type(spark):
    df = spark.createDataFrame([(1, 2, 3.0, 4.0, "x")], "a int, b bigint, c double, `d.e` float, f string")
    assert C.numeric_columns(df) == ["a", "c", "d.e"]


def test_impute_median_lower_middle_nan_and_empty(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, 1.0, nan, None, 10), (2, 2.0, nan, None, None), (3, 3.0, 1.0, None, 3),
         (4, 4.0, 2.0, None, 4), (5, None, None, None, 5)],
        "k int, x double, y double, z double, `a.b` int",
    )
    out = C.impute_median(df, ["x", "y", "z", "a.b"], exact=True)
    assert dict(out.dtypes)["a.b"] == "double"
    rows = {r.k: r for r in out.collect()}
    assert rows[5].x == 2.0
    assert rows[5].y == 1.0 and math.isnan(rows[1].y)
    assert rows[5].z is None
    assert rows[2]["a.b"] == 4.0
    assert rows[1].x == 1.0


def test_time_period_and_severity_labels(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 21, 22, 23]
    df = accidents(spark, [row(i, start=f"2021-01-01 {h:02d}:00:00", severity=s)
                           for i, (h, s) in enumerate(zip(hours, [0, 1, 2, 3, 4, 5, 1, 2, 3, 4]))])
    out = C.enrich(C.kept_rows(df)).orderBy("Hour").collect()
    assert [r.Time_Period for r in out] == ["NIGHT", "NIGHT", "MORNING", "MORNING", "AFTERNOON",
                                            "AFTERNOON", "EVENING", "EVENING", "NIGHT", "NIGHT"]
    assert [r.Severity_Category for r in out][:6] == ["UNKNOWN", "LOW", "MODERATE", "HIGH", "SEVERE", "UNKNOWN"]


def test_calendar_parts_sunday_is_one(spark):
    df = accidents(spark, [row(1, start="2021-01-17 10:00:00"), row(2, start="2021-01-23 10:00:00")])
    got = {r.id: r.DayOfWeek for r in C.enrich(C.kept_rows(df)).collect()}
    assert got == {"A-1": 1, "A-2": 7}


def test_top_k_ties_by_key_and_namesakes_merge(spark):
    states = [f"S{i:02d}" for i in range(12)]
    df = accidents(spark, [row(i, state=s, city="Springfield") for i, s in enumerate(reversed(states))])
    kept = C.enrich(C.kept_rows(df))
    top = [r.state for r in M.top_k(kept, ["state"], 10).collect()]
    assert top == states[:10]
    cities = M.top_k(kept, ["city"], 10).collect()
    assert [(r.city, r.Total_Accidents) for r in cities] == [("SPRINGFIELD", 12)]


def test_months_pool_across_years_and_weather_null_counts_elsewhere(spark):
    df = accidents(spark, [row(1, start="2019-01-05 10:00:00", weather_condition=None),
                           row(2, start="2021-01-09 10:00:00", weather_condition="Fair")])
    kept = C.enrich(C.kept_rows(df))
    assert [tuple(r) for r in M.by_key(kept, "Month").collect()] == [(1, 2)]
    assert [tuple(r) for r in M.top_k(kept, ["weather_condition"], 15, drop_null_keys=True).collect()] == [("FAIR", 1)]
    assert M.top_k(kept, ["state"], 10).first().Total_Accidents == 2


def test_empty_input_gives_empty_metrics(spark):
    df = accidents(spark, [])
    kept = C.enrich(C.kept_rows(df))
    counts = M.long_counts(kept, M.ACCIDENT_METRICS)
    assert M.rank_long(counts, M.ACCIDENT_METRICS).count() == 0
    assert C.impute_median(C.kept_rows(df)).count() == 0


def test_cleaning_twice_equals_once(spark, data_dir):
    from crashframe import catalog

    raw = catalog.raw_accidents(spark, f"{data_dir}/sf0.001")
    once = C.kept_rows(raw)
    twice = C.normalize_text(C.require_fields(once))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_metrics_do_not_depend_on_partitioning(spark, data_dir):
    from crashframe import catalog

    raw = catalog.raw_accidents(spark, f"{data_dir}/sf0.01")
    one = M.long_counts(C.enrich(C.kept_rows(raw.coalesce(1))), M.ACCIDENT_METRICS)
    many = M.long_counts(C.enrich(C.kept_rows(raw.repartition(7))), M.ACCIDENT_METRICS)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_unlimited_metrics_sum_to_kept_rows(spark, data_dir):
    from crashframe import catalog

    folder = f"{data_dir}/sf0.01"
    kept_rows = catalog.ingest_profile(spark, folder).first().clean_rows
    for fn in (catalog.accidents_by_year, catalog.accidents_by_month, catalog.accidents_by_dayofweek,
               catalog.severity_distribution, catalog.time_period_distribution,
               catalog.hour_weekday_counts, catalog.year_month_counts):
        assert fn(spark, folder).agg(F.sum("Total_Accidents")).first()[0] == kept_rows
