"""Missing weather from the nearest report of the same station.

A station's reports are cut into stretches as long as the search reaches, so the
nearest report lies in a row's own stretch or is the last or first one of a
stretch next to it. Each stretch gets these border values from its neighbours,
and no task ever holds a whole station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.functions.columns import parse_time

MEASURES = ["temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph", "precipitation_in", "weather_condition"]


def backfill_weather(kept: DataFrame, hours: int = 3, measures: Sequence[str] = MEASURES) -> DataFrame:
    """id, the measures with gaps filled, and how many were filled (n_filled).

    A missing measure (null or NaN) takes the value of the row with the same
    ``airport_code`` whose ``weather_timestamp`` is nearest, at most ``hours``
    away; of two equally near ones the earlier, at one time the smallest value.
    Only original values are passed on. Rows without station or time keep their gaps.
    """
    reach = hours * 3_600_000_000
    rows = kept.select("id", "airport_code", F.unix_micros(parse_time(F.col("weather_timestamp"))).alias("at"), *measures)
    present = {m: F.when(~F.isnan(m), F.col(m)) if kind in ("double", "float") else F.col(m) for m, kind in rows.select(*measures).dtypes}
    slot = F.floor(F.col("at") / reach).alias("slot")
    # One row for each station and time: several rows at once are one candidate.
    reports = rows.where("airport_code is not null and at is not null").groupBy("airport_code", "at").agg(
        *(F.min(present[m]).alias(m) for m in measures)).withColumn("slot", slot)

    def candidate(m: str) -> Column:
        return F.when(F.col(m).isNotNull(), F.struct("at", F.col(m).alias("value")))

    borders = reports.groupBy("airport_code", "slot").agg(
        *(F.max(candidate(m)).alias(f"{m}_last") for m in measures), *(F.min(candidate(m)).alias(f"{m}_first") for m in measures))
    before = borders.select("airport_code", (F.col("slot") + 1).alias("slot"), *(F.col(f"{m}_last").alias(f"{m}_before") for m in measures))
    after = borders.select("airport_code", (F.col("slot") - 1).alias("slot"), *(F.col(f"{m}_first").alias(f"{m}_after") for m in measures))
    stretch = Window.partitionBy("airport_code", "slot").orderBy("at")
    until, since = stretch.rowsBetween(Window.unboundedPreceding, 0), stretch.rowsBetween(0, Window.unboundedFollowing)

    def nearest(m: str) -> Column:
        earlier, later = F.coalesce(F.max(candidate(m)).over(until), f"{m}_before"), F.coalesce(F.min(candidate(m)).over(since), f"{m}_after")
        back, ahead = F.col("at") - earlier["at"], later["at"] - F.col("at")
        return F.when((back <= reach) & (ahead.isNull() | (back <= ahead)), earlier["value"]).when(ahead <= reach, later["value"])

    found = reports.join(before, ["airport_code", "slot"], "left").join(after, ["airport_code", "slot"], "left").select(
        "airport_code", "at", *(nearest(m).alias(f"{m}_near") for m in measures))
    filled = [present[m].isNull() & F.col(f"{m}_near").isNotNull() for m in measures]
    return rows.join(found, ["airport_code", "at"], "left").select(
        "id", *(F.when(gap, F.col(f"{m}_near")).otherwise(F.col(m)).alias(m) for m, gap in zip(measures, filled, strict=True)),
        sum((gap.cast("int") for gap in filled), F.lit(0)).alias("n_filled"))
