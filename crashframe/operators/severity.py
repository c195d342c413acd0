"""Where and under which conditions accidents are severe.

``city_index`` compares cities after allowing for hour and weather;
``common_patterns`` finds frequent combinations of conditions and how severe
accidents are under them. Both turn the accidents into counts of like rows first,
so whatever follows depends on the number of different rows, not on all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.columns import col_of
from crashframe.session import checkpoint_root
from crashframe.sources.tables import FLAG_COLUMNS

SEVERE = "SEVERE"
#: A pattern counts as common if at least one row in this many has it.
ONE_IN = 100


def _n_severe():
    return F.count_if(F.col("Severity_Category") == SEVERE).alias("n_severe")


def city_index(kept: DataFrame) -> DataFrame:
    """Per state and city, severe accidents against what their hours and weather lead one to expect.

    A row is expected to be severe as often as all rows of the same hour and
    weather are. ``severity_index`` is 1 for a city like the others, and null where
    nothing severe was to be expected. Missing weather is a condition of its own.
    """
    alike = ["Hour", "weather_condition"]
    cells = kept.groupBy("state", "city", *alike).agg(F.count(F.lit(1)).alias("n_rows"), _n_severe())
    shares = cells.groupBy(*(F.col(c).alias(f"of_{c}") for c in alike)).agg((F.sum("n_severe") / F.sum("n_rows")).alias("share"))
    same = F.lit(True)
    for c in alike:
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    cities = cells.join(shares, same).groupBy("state", "city").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_severe").alias("n_severe"), F.sum(F.col("n_rows") * F.col("share")).alias("expected_severe"))
    return cities.withColumn("severity_index", F.when(F.col("expected_severe") > 0, F.col("n_severe") / F.col("expected_severe")))


def _conditions():
    """What holds for a row: its part of day, its weather if known, and the road features nearby."""
    named = [F.concat(F.lit("time_period="), "Time_Period"), F.concat(F.lit("weather="), "weather_condition")]
    return F.array_sort(F.array_compact(F.array(*named, *(F.when(col_of(f), F.lit(f)) for f in FLAG_COLUMNS))))


def common_patterns(kept: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sets of conditions that at least one row in ``one_in`` meets, and how often those rows are severe.

    Columns: ``conditions`` (ascending), ``n_rows``, ``n_severe``, ``severe_share``
    and ``lift``, the share relative to that of all rows (null if none is severe).

    Patterns grow by one condition at a time. Each step holds, for every common
    pattern, the conditions that rows with it have beyond its last one, and how many
    rows have just these. An addition is followed up only where it is common itself.
    """
    checkpoint_root(kept.sparkSession)
    counts = (F.sum("n_rows").alias("n_rows"), F.sum("n_severe").alias("n_severe"))
    sets = kept.groupBy(_conditions().alias("rest")).agg(F.count(F.lit(1)).alias("n_rows"), _n_severe()).checkpoint()
    total, severe = sets.agg(*counts).first()
    enough = F.col("n_rows") * one_in >= F.lit(total or 0)

    # At most one_in conditions of a kind are common; the others can be in no pattern.
    single = sets.select(F.explode("rest").alias("condition"), "n_rows", "n_severe").groupBy("condition").agg(*counts).where(enough)
    known = F.array(*(F.lit(r["condition"]) for r in single.select("condition").collect())).cast("array<string>")
    step = sets.select(F.array().cast("array<string>").alias("conditions"), F.array_intersect("rest", known).alias("rest"), "n_rows", "n_severe")
    found = None
    while found is None or not step.isEmpty():
        longer = step.select("conditions", F.posexplode("rest").alias("at", "next"), "rest", "n_rows", "n_severe").select(
            F.array_append("conditions", F.col("next")).alias("conditions"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), "n_rows", "n_severe",
        ).groupBy("conditions", "rest").agg(*counts).checkpoint()
        common = longer.groupBy("conditions").agg(*counts).where(enough).checkpoint()
        found = common if found is None else found.unionByName(common)
        step = longer.where(F.size("rest") > 0).join(common.select("conditions"), "conditions", "left_semi")
    share = F.col("n_severe") / F.col("n_rows")
    overall = F.lit(severe / total if severe else None).cast("double")
    return found.select("conditions", "n_rows", "n_severe", share.alias("severe_share"), (share / overall).alias("lift"))
