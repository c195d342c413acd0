"""Weekly accident counts of the coming weeks for each state.

Several simple forecasts compete: a state's average week over the last year or
quarter, each with or without the season. The season of a week is how much busier
it was in earlier years than the half years around it, over all states together.
The forecast with the least error on the past decides, tested as it will be used:
a forecast never sees a week at or after its origin. All of this works on one row
for each state and week, however many accidents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.session import checkpoint_root

#: Weeks are counted from this Monday on.
FIRST_MONDAY = "1970-01-05"
#: Weeks that a forecast looks ahead.
AHEAD = 4
#: Earlier origins on which forecasts are compared; each is ``AHEAD`` weeks before the next.
TRIALS = 13
#: Weeks averaged by the candidates.
SPANS = (52, 13)
#: Earlier years that a week's season is taken from.
YEARS = 6


def weekly_counts(kept: DataFrame) -> DataFrame:
    """(state, week, n) for every state and week from the first to the last, zeros included.

    ``week`` counts Mondays since 1970.
    """
    week = F.floor(F.datediff(F.to_date("start_time"), F.lit(FIRST_MONDAY)) / 7).cast("int")
    counts = kept.groupBy("state", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null")
    grid = counts.select("state").distinct().join(F.broadcast(span)).select("state", F.explode(F.sequence("a", "b")).alias("week"))  # the span is one row
    return grid.join(counts, ["state", "week"], "left").select("state", "week", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _season(weeks: DataFrame) -> DataFrame:
    """(week, season) up to a year after the last week, each from the years before it alone."""
    totals = weeks.groupBy("week").agg(F.sum("n").alias("n"))
    along = Window.orderBy("week")  # one row a week
    around, close = (F.avg("n").over(along.rowsBetween(-w, w)) for w in (26, 1))
    shares = totals.select("week", F.when(around > 0, close / around).alias("share"), F.max("week").over(Window.partitionBy()).alias("last"))
    # The average around a week needs half a year behind it, so it is known a year later.
    full = shares.where("week + 26 <= last")
    return full.select(F.explode(F.array(*(F.col("week") + 52 * k for k in range(1, YEARS + 1)))).alias("week"), "share").groupBy("week").agg(F.avg("share").alias("season"))


def _candidates(season: Column) -> list[Column]:
    plain = [F.col(f"mean{span}") for span in SPANS]
    return [*plain, *(p * season for p in plain)]


def forecast(kept: DataFrame) -> DataFrame:
    """state, week_start, actual and predicted for the last ``AHEAD`` full weeks and the coming ones.

    The last full week is the one before that of the latest accident. Forecasts of
    past weeks see only what came before the first of them. Without earlier weeks
    the prediction is 0.
    """
    checkpoint_root(kept.sparkSession)
    every = weekly_counts(kept).checkpoint()
    last = (every.agg(F.max("week")).first()[0] or 0) - 1
    weeks = every.where(F.col("week") <= last)
    along = Window.partitionBy("state").orderBy("week")
    # An origin is the first week that a forecast doesn't know.
    means = weeks.select("state", (F.col("week") + 1).alias("origin"), *(F.avg("n").over(along.rowsBetween(1 - span, 0)).alias(f"mean{span}") for span in SPANS))
    season = _season(weeks)
    finals = [last + 1 - AHEAD, last + 1]
    origins = [o - AHEAD * k for o in finals[:1] for k in range(TRIALS + 1)] + finals[1:]
    plan = every.select("state").distinct().select("state", F.explode(F.array(*(F.lit(o) for o in origins))).alias("origin")).withColumn(
        "week", F.explode(F.sequence("origin", F.col("origin") + AHEAD - 1)))
    made = plan.join(means, ["state", "origin"], "left").join(F.broadcast(season), "week", "left").join(weeks, ["state", "week"], "left")  # one row a week
    chances = _candidates(F.coalesce("season", F.lit(1.0)))
    rows = made.select("state", "origin", "week", "n", F.array(*(F.coalesce(c, F.lit(0.0)) for c in chances)).alias("made")).checkpoint()

    def best(origin: int) -> int:
        """The candidate with the least error on weeks before ``origin``."""
        past = rows.where((F.col("origin") <= origin - AHEAD) & F.col("n").isNotNull())
        errors = past.agg(*(F.avg(F.abs(F.get("made", F.lit(i)) - F.col("n"))) for i in range(len(chances)))).first()
        return min(range(len(chances)), key=lambda i: (errors[i] is None, errors[i] or 0.0))

    def final(origin: int, actual: Column) -> DataFrame:
        return rows.where(F.col("origin") == origin).select(
            "state", F.date_add(F.lit(FIRST_MONDAY).cast("date"), F.col("week") * 7).alias("week_start"), actual.cast("bigint").alias("actual"), F.get("made", F.lit(best(origin))).alias("predicted"))

    return final(finals[0], F.coalesce("n", F.lit(0))).unionByName(final(finals[1], F.lit(None)))
