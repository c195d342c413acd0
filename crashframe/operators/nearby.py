"""Accidents close to each other in place and time.

Two accidents can only match if they share a bin. A bin is a map cell of about
four miles and a stretch of time. An interval is looked up in bins about as long
as itself, so a closure of weeks costs as few of them as one of minutes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.functions.columns import minutes_between
from crashframe.operators.components import connected_components
from crashframe.session import scratch_path

EARTH_MILES = 3959.0
#: Height of a map cell in degrees; its width is about the same distance.
CELL = 0.06
#: Length of the shortest stretch of time in seconds; each further kind is four times as long.
STRETCH = 900


def miles_between(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance between two positions in degrees."""
    half = [F.sin(F.radians(b - a) / 2) ** 2 for a, b in ((lat, other_lat), (lng, other_lng))]
    return 2 * EARTH_MILES * F.asin(F.sqrt(F.least(half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half[1], F.lit(1.0))))


def has_position(lat: str = "start_lat", lng: str = "start_lng") -> Column:
    """Whether both coordinates are finite numbers."""
    return F.abs(F.col(lat)).between(0, 1e6) & F.abs(F.col(lng)).between(0, 1e6)


def _cells_around(band: Column) -> Column:
    """Number of cells in a band of latitude; they widen towards the poles."""
    edge = F.greatest(F.abs(band), F.abs(band + 1)) * CELL
    return F.greatest(F.floor(360 / CELL * F.cos(F.radians(F.least(edge, F.lit(90.0))))), F.lit(1)).cast("bigint")


def _band(lat: Column) -> Column:
    return F.floor(lat / CELL).cast("bigint")


def _cell(lng: Column, cells: Column) -> Column:
    """Cell of a longitude, counted on without end, so that neighbours have neighbouring numbers."""
    return F.floor((lng + 180) / 360 * cells).cast("bigint")


def _kind(seconds: Column) -> Column:
    """Number of the shortest kind of stretch that is as long as an interval."""
    return F.greatest(F.ceil(F.log(F.greatest(seconds, F.lit(1)) / STRETCH) / math.log(4)), F.lit(0)).cast("int")


def _stretch(at: Column, kind: Column) -> Column:
    return F.floor(F.unix_seconds(at) / (STRETCH * F.pow(F.lit(4), kind))).cast("bigint")


def within(intervals: DataFrame, points: DataFrame, miles: float) -> DataFrame:
    """Pairs of an interval and a point in time that lies in it, at most ``miles`` apart.

    ``intervals`` has lat, lng, since and until (both ends count); ``points`` has
    other_lat, other_lng and at. Further columns pass through and need names of
    their own. Each pair comes once, with its ``distance``.
    """
    reach = math.degrees(miles / EARTH_MILES) * 1.0001
    timed = intervals.withColumn("kind", _kind(F.unix_seconds("until") - F.unix_seconds("since") + 1))
    kinds = sorted(r["kind"] for r in timed.select("kind").distinct().collect())  # about twenty at most
    near_pole = F.abs("lat") + reach >= 90
    side = F.when(near_pole, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(math.sin(math.radians(reach))) / F.cos(F.radians("lat")), F.lit(1.0)))))
    cells = _cells_around(F.col("band"))
    probes = (
        timed.withColumn("band", F.explode(F.sequence(_band(F.col("lat") - reach), _band(F.col("lat") + reach))))
        .withColumn("cell", F.explode(F.array_distinct(F.transform(
            F.sequence(_cell(F.col("lng") - side, cells), _cell(F.col("lng") + side, cells)), lambda c: F.pmod(c, cells)))))
        .withColumn("stretch", F.explode(F.sequence(_stretch(F.col("since"), F.col("kind")), _stretch(F.col("until"), F.col("kind")))))
    )
    own = _cells_around(F.col("band"))
    placed = (
        points.withColumn("band", _band(F.col("other_lat"))).withColumn("cell", F.pmod(_cell(F.col("other_lng"), own), own))
        .withColumn("kind", F.explode(F.array(*(F.lit(k) for k in kinds)).cast("array<int>"))).withColumn("stretch", _stretch(F.col("at"), F.col("kind")))
    )
    bins = ["kind", "stretch", "band", "cell"]
    return probes.join(placed, bins).where("at >= since and at <= until").drop(*bins).withColumn(
        "distance", miles_between(F.col("lat"), F.col("lng"), F.col("other_lat"), F.col("other_lng"))).where(F.col("distance") <= miles)


def secondary_accidents(kept: DataFrame, miles: float = 2.0) -> DataFrame:
    """Accidents that start near an earlier one while it still blocks traffic.

    Returns id, start_time, the number of such earlier accidents (n_primary),
    the latest of them (primary_id; the closer one, then the smaller id, if
    several started together), and the minutes and miles between the two. A row that
    occurs several times is returned as often.
    """
    rows = kept.where(has_position()).select("id", "start_time", "end_time", "start_lat", "start_lng")
    blocking = rows.where("end_time > start_time and id is not null").distinct().select(
        F.col("id").alias("primary_id"), F.col("start_time").alias("since"), F.col("end_time").alias("until"), F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"))
    place = ["id", "start_time", "start_lat", "start_lng"]
    later = rows.where("id is not null").select(*place).distinct().select(
        "id", F.col("start_time").alias("at"), F.col("start_lat").alias("other_lat"), F.col("start_lng").alias("other_lng"))
    pairs = within(blocking, later, miles).where("at > since and id != primary_id")
    latest = F.min(F.struct((-F.unix_micros("since")).alias("order"), "distance", "primary_id", "since")).alias("latest")
    found = pairs.groupBy("id", "at", "other_lat", "other_lng").agg(F.countDistinct("primary_id").alias("n_primary"), latest)
    keyed = found.select("id", F.col("at").alias("start_time"), F.col("other_lat").alias("start_lat"), F.col("other_lng").alias("start_lng"), "n_primary", "latest")
    return rows.select(*place).join(keyed, place).select(
        "id", "start_time", "n_primary", "latest.primary_id", minutes_between(F.col("latest.since"), F.col("start_time")).alias("minutes_after"),
        F.col("latest.distance").alias("distance_mi"))


def matched_reports(reports: DataFrame, minutes: int = 10, miles: float = 0.15) -> DataFrame:
    """Accidents that several feeds reported, each with all its reports.

    Reports match if their sources differ and they are at most ``minutes`` and
    ``miles`` apart; chains of matches are one accident. Repeated reports count once.
    """
    key = ["id", "source", "start_time", "start_lat", "start_lng"]
    rows = reports.where(has_position() & F.col("source").isNotNull() & F.col("start_time").isNotNull()).select(*key).distinct()
    # Numbers stand for the reports from here on; they are stored, since a repeated task could deal them differently.
    path = scratch_path(reports.sparkSession, "numbered_reports")
    rows.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = reports.sparkSession.read.schema(f"{', '.join(f'{c} {t}' for c, t in rows.dtypes)}, number bigint").parquet(path)
    span = F.expr(f"INTERVAL {minutes} MINUTES")
    one = numbered.select("number", "source", F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"),
                          (F.col("start_time") - span).alias("since"), (F.col("start_time") + span).alias("until"))
    two = numbered.select(F.col("number").alias("other"), F.col("source").alias("other_source"), F.col("start_time").alias("at"),
                          F.col("start_lat").alias("other_lat"), F.col("start_lng").alias("other_lng"))
    links = within(one, two, miles).where("source != other_source").select("number", "other")
    groups = connected_components(links).withColumnRenamed("node", "number")
    return numbered.join(groups, "number").groupBy("component").agg(
        F.array_sort(F.collect_set("id")).alias("ids"), F.count(F.lit(1)).alias("n_reports"), F.countDistinct("source").alias("n_sources"),
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start")).drop("component")
