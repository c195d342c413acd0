"""The eight accident count datasets published together, edition by edition.

An edition is written to a folder of its own. It counts only once the folder has
its success mark, which is set in one step after all eight datasets are complete.
Readers choose the newest marked edition and read all datasets from it, so they
never see a mix, whatever is being written or was left by a stopped run. Earlier
editions stay. One process publishes to a folder at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.operators.metrics import COUNT
from crashframe.plans import job
from crashframe.streaming import versioned


def _next_edition(spark: SparkSession, path: str) -> int:
    """A number above all that have a folder, so leftovers of a stopped run are never written to."""
    fs, root = versioned._fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(n.removeprefix(versioned.PREFIX)) for n in names if n.startswith(versioned.PREFIX)), default=0) + 1


def publish(spark: SparkSession, raw: DataFrame, path: str) -> int:
    """Compute the datasets of ``raw``, publish them as the newest edition and return its number."""
    edition = _next_edition(spark, path)
    folder = versioned.folder(path, edition)
    job.run_metrics(spark, raw, folder)
    fs, mark = versioned._fs(spark, f"{folder}/_SUCCESS")
    fs.create(mark).close()
    return edition


def read(spark: SparkSession, path: str, edition: int | None = None) -> DataFrame:
    """metric, label and Total_Accidents of one edition, by default the newest.

    Raises ValueError if it was never published.
    """
    published = versioned.versions(spark, path)
    chosen = edition if edition is not None else max(published, default=None)
    if chosen not in published:
        raise ValueError(f"{path} has no edition {'yet' if edition is None else edition}")
    return job.read_metrics(spark, versioned.folder(path, chosen))


def compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each label of either edition with both totals and their difference; null where an edition lacks the label."""
    both = old.withColumn("newer", F.lit(False)).unionByName(new.withColumn("newer", F.lit(True)))
    totals = both.groupBy("metric", "label").agg(
        F.max(F.when(~F.col("newer"), F.col(COUNT))).alias("old_total"), F.max(F.when(F.col("newer"), F.col(COUNT))).alias("new_total"))
    return totals.withColumn("change", F.col("new_total") - F.col("old_total"))
