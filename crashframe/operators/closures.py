"""How many accidents block traffic at the same moment.

A sweep over the moments at which closures begin or end. What is still open from
earlier days enters a day as one number, so days are worked on apart and a
closure of months costs two moments, not a row for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_peaks(kept: DataFrame) -> DataFrame:
    """state, date, peak_open, peak_time and n_started for every day with an open accident.

    An accident is open from its start up to, but not including, its end; those
    that don't end later than they start never are. Rows equal in id, state,
    start and end count once. ``peak_time`` is the day's first moment with the peak.
    """
    closures = kept.where("end_time > start_time").select("id", "state", "start_time", "end_time").distinct()
    change = F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("end_time").alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed"))))
    # One row for each moment, whatever happens at once.
    moments = closures.select("state", change).groupBy("state", "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).withColumn("date", F.to_date("at"))
    days = moments.groupBy("state", "date").agg(F.sum("opened").alias("n_started"), F.sum(F.col("opened") - F.col("closed")).alias("net"))
    by_day = Window.partitionBy("state").orderBy("date")
    known = days.select(
        "state", "date", "n_started", (F.sum("net").over(by_day) - F.col("net")).alias("carried"), F.sum("net").over(by_day).alias("left_open"),
        F.lead("date").over(by_day).alias("next_date"))
    # Days without a beginning or end, as long as something stays open.
    quiet = known.where("left_open > 0 and next_date > date_add(date, 1)").select(
        "state", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))).alias("date"), F.col("left_open").alias("carried"))
    midnights = known.select("state", "date", F.col("date").cast("timestamp").alias("at"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    sweep = Window.partitionBy("state", "date").orderBy("at")
    counted = moments.select("state", "date", "at", "opened", "closed").unionByName(midnights).groupBy("state", "date", "at").agg(
        F.sum(F.col("opened") - F.col("closed")).alias("net")).withColumn("since_midnight", F.sum("net").over(sweep))
    peaks = counted.groupBy("state", "date").agg(F.min(F.struct((-F.col("since_midnight")).alias("down"), "at")).alias("peak"))
    busy = known.join(peaks, ["state", "date"]).select(
        "state", "date", (F.col("carried") - F.col("peak.down")).alias("peak_open"), F.col("peak.at").alias("peak_time"), "n_started")
    return busy.where("peak_open > 0").unionByName(quiet.select(
        "state", "date", F.col("carried").alias("peak_open"), F.col("date").cast("timestamp").alias("peak_time"), F.lit(0).cast("bigint").alias("n_started")))
