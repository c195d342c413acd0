"""A few reports with untidy values, in report-file column names, with results worked out by hand.

All reports are made up for these tests.
"""

from __future__ import annotations

import math
import tempfile

import pytest

from crashframe.operators import clean as C
from crashframe.operators import metrics as M
from crashframe.plans import job as J
from crashframe.sources.tables import with_table_names

SCHEMA = "ID string, Severity int, Start_Time string, State string, City string, Weather_Condition string, `Wind_Speed(mph)` double"

REPORTS = [
    ("edge-of-morning", 4, "2019-07-01 05:59:59", " oh", "Dayton  ", "hail", 31.0),
    ("first-of-morning", 4, "2019-07-01 06:00:00", "OH ", "dayton", None, None),
    ("noon", 9, "2019-07-02 12:00:00", "Me", "Bangor", " Hail ", math.nan),
    ("leap-day", 0, "2020-02-29T18:00:00", "me", " bangor", "Sleet", 7.0),
    ("late", 1, "2020-02-29 22:00:00", "VT", "", "sleet", 12.0),
    ("no-such-day", 1, "2019-02-30 10:00:00", "VT", "Barre", "Sleet", 99.0),
    ("no-city", 1, "2019-03-01 10:00:00", "VT", None, "Sleet", 98.0),
    ("no-severity", None, "2019-03-01 10:00:00", "VT", "Barre", "Sleet", 97.0),
]


@pytest.fixture(scope="module")
def reports(spark):
    return with_table_names(spark.createDataFrame(REPORTS, SCHEMA))


def test_untidy_reports_are_cleaned(reports):
    rows = {r.id: r for r in C.clean_accidents(reports, exact_medians=True).collect()}
    assert {i: (r.state, r.city, r.Year, r.DayOfWeek, r.Time_Period, r.Severity_Category) for i, r in rows.items()} == {
        "edge-of-morning": ("OH", "DAYTON", 2019, 2, "NIGHT", "SEVERE"),
        "first-of-morning": ("OH", "DAYTON", 2019, 2, "MORNING", "SEVERE"),
        "noon": ("ME", "BANGOR", 2019, 3, "AFTERNOON", "UNKNOWN"),
        "leap-day": ("ME", "BANGOR", 2020, 7, "EVENING", "UNKNOWN"),
        "late": ("VT", "", 2020, 7, "NIGHT", "LOW"),
    }
    assert rows["first-of-morning"].wind_speed_mph == 12.0, "median of the kept 7, 12 and 31"
    assert math.isnan(rows["noon"].wind_speed_mph), "NaN isn't missing"


def test_metrics_of_untidy_reports(spark, reports):
    target = tempfile.mkdtemp(prefix="reports-")
    counts = J.run_metrics(spark, reports.repartition(3), target)
    assert (counts.raw_rows, counts.kept_rows) == (8, 5)

    def stored(name):
        return [tuple(r) for r in J.read_metric(spark, target, name).collect()]

    assert stored("accidents_by_year") == [(2019, 3), (2020, 2)]
    assert stored("accidents_by_month") == [(2, 2), (7, 3)]
    assert stored("top_states") == [("ME", 2), ("OH", 2), ("VT", 1)], "ties in order of the name"
    assert stored("severity_distribution") == [("SEVERE", 2), ("UNKNOWN", 2), ("LOW", 1)]
    assert stored("time_period_distribution") == [("NIGHT", 2), ("AFTERNOON", 1), ("EVENING", 1), ("MORNING", 1)]


def test_imputation_does_not_change_metrics(reports):
    plain = M.long_counts(C.enrich(C.kept_rows(reports)), M.ACCIDENT_METRICS)
    imputed = M.long_counts(C.clean_accidents(reports), M.ACCIDENT_METRICS)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, imputed.collect()))


def test_clustered_rows_of_a_key_lie_together(reports):
    clustered = J.cluster_cleaned(C.clean_accidents(reports.repartition(16)), partitions=16)
    assert clustered.rdd.getNumPartitions() == 16
    parts = clustered.selectExpr("Year", "state", "spark_partition_id() AS part").distinct()
    assert clustered.count() == 5 and parts.count() == 4
