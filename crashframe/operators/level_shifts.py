"""Weeks from which a state's accident level lastingly differs.

Accidents are weighted so that busy months count no more than quiet ones. Each
state's weekly sums are then cut into runs of steady level: the cut with the least
squared distance from the runs' means, where every further run has to earn a fixed
price. States are worked on side by side, each as one number a week, however many
accidents there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.operators.forecast import FIRST_MONDAY

#: Shortest run, in weeks.
SHORTEST = 8
RUNS = "state string, first_week date, n_weeks int, level double, change double"


def weekly_levels(kept: DataFrame) -> DataFrame:
    """(state, week, y) for all weeks from the first accident's to the last one's, season taken out.

    ``week`` counts Mondays since 1970. A row weighs less the more accidents all
    states have on a day of its calendar month, so ``y`` is 0 for a week without any.
    """
    day = F.to_date("start_time")
    monday = F.lit(FIRST_MONDAY).cast("date")
    cells = kept.groupBy("state", F.floor(F.datediff(day, monday) / 7).cast("int").alias("week"), F.month(day).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    span = cells.agg(F.min("week").alias("a"), F.max("week").alias("b"), F.sum("n").alias("total")).where("a is not null")
    dates = F.sequence(F.date_add(monday, F.col("a") * 7), F.date_add(monday, F.col("b") * 7 + 6))
    days = span.select(F.explode(dates).alias("date"), (F.col("total") / F.size(dates)).alias("usual")).groupBy(
        F.month("date").alias("month"), "usual").agg(F.count(F.lit(1)).alias("days"))
    months = cells.groupBy("month").agg(F.sum("n").alias("rows")).join(days, "month").select(
        "month", (F.col("rows") / F.col("days") / F.col("usual")).alias("season"))
    sums = cells.join(F.broadcast(months), "month").groupBy("state", "week").agg(F.sum(F.col("n") / F.col("season")).alias("y"))  # twelve months
    grid = cells.select("state").distinct().join(F.broadcast(span)).select("state", F.explode(F.sequence("a", "b")).alias("week"))  # the span is one row
    return grid.join(sums, ["state", "week"], "left").select("state", "week", F.coalesce("y", F.lit(0.0)).alias("y"))


def steady_runs(y: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the runs of the cheapest cut begin; the first begins at 0.

    The price of a run grows with the usual difference between successive weeks.
    """
    n = len(y)
    if n < 2 * shortest:
        return [0]
    price = 4 * max(1.0, np.mean(np.diff(y) ** 2) / 2) * np.log(n)
    centred = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    least = np.full(n + 1, np.inf)  # cost of the first weeks, up to each one
    least[0] = 0.0
    begin = np.zeros(n + 1, dtype=int)
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = least[starts] + spread + price
        begin[end] = costs.argmin()
        least[end] = costs[begin[end]]
    cuts = [int(begin[n])]
    while cuts[-1]:
        cuts.append(int(begin[cuts[-1]]))
    return cuts[::-1]


def _runs_of_state(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week")
    y = weeks["y"].to_numpy()
    starts = steady_runs(y)
    levels = pd.Series([part.mean() for part in np.split(y, starts[1:])])
    first = pd.Timestamp(FIRST_MONDAY) + pd.to_timedelta(weeks["week"].to_numpy()[starts] * 7, unit="D")
    return pd.DataFrame({
        "state": weeks["state"].iloc[0], "first_week": first.date, "n_weeks": np.diff([*starts, len(y)]), "level": levels, "change": levels.diff()})


def level_shifts(kept: DataFrame) -> DataFrame:
    """Per state, its runs of steady level: first Monday, weeks, mean weekly accidents, and the change from the run before."""
    return weekly_levels(kept).groupBy("state").applyInPandas(_runs_of_state, RUNS)
