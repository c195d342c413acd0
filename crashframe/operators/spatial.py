"""Accident hotspots on a map grid.

``hotspot_cells`` groups busy 0.01-degree cells into connected hotspots: cells
that touch are linked, and each hotspot is a connected component of the links,
named by its smallest cell.

``kmeans_centres`` clusters accident positions with Spark ML's k-means.

``tile_counts`` counts accidents on the tiles of a zoomable web map.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.operators.components import connected_components
from crashframe.session import checkpoint_root

CELL = ["cell_lat", "cell_lng"]
#: Closest zoom of the map tiles, and the latitude where the square map ends.
CLOSEST_ZOOM = 12
MAP_EDGE = 85.0511


def busy_cells(df: DataFrame, min_rows: int = 10, scale: float = 100.0) -> DataFrame:
    """(cell_lat, cell_lng, n_rows) of cells holding at least ``min_rows`` rows."""
    cells = df.select(
        F.floor(F.col("start_lat") * scale).cast("bigint").alias("cell_lat"),
        F.floor(F.col("start_lng") * scale).cast("bigint").alias("cell_lng"),
    ).where(F.col("cell_lat").isNotNull() & F.col("cell_lng").isNotNull())
    return cells.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= min_rows)


def _neighbour_edges(cells: DataFrame) -> DataFrame:
    """(cell, neighbour) pairs of touching busy cells, each cell with itself."""
    offsets = F.array(*[
        F.struct(F.lit(a).alias("da"), F.lit(b).alias("db"))
        for a in (-1, 0, 1) for b in (-1, 0, 1)
    ])
    probes = cells.select(*CELL, F.explode(offsets).alias("o")).select(
        *CELL,
        (F.col("cell_lat") + F.col("o.da")).alias("n_lat"),
        (F.col("cell_lng") + F.col("o.db")).alias("n_lng"),
    )
    targets = cells.select(F.col("cell_lat").alias("n_lat"), F.col("cell_lng").alias("n_lng"))
    return probes.join(targets, on=["n_lat", "n_lng"])


def connected_hotspots(cells: DataFrame, on_round: Callable[[int], None] | None = None) -> DataFrame:
    """Per busy cell, the smallest cell (by lat, then lng) of its hotspot."""
    edges = _neighbour_edges(cells).select(F.struct(*CELL).alias("cell"), F.struct(
        F.col("n_lat").alias("cell_lat"), F.col("n_lng").alias("cell_lng")).alias("touching"))
    groups = connected_components(edges, on_round)
    return cells.select(*CELL, F.struct(*CELL).alias("node")).join(groups, "node", "left").select(
        *CELL, F.coalesce("component", "node").alias("label"))


def hotspot_cells(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Busy cells with their hotspot's smallest cell, size and rows."""
    checkpoint_root(df.sparkSession)
    cells = busy_cells(df, min_rows).checkpoint(eager=True)
    labels = connected_hotspots(cells)
    joined = cells.join(labels, on=CELL)
    per_spot = joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("hotspot_cells"), F.sum("n_rows").alias("hotspot_rows")
    )
    return joined.join(per_spot, on="label").select(
        *CELL,
        "n_rows",
        F.col("label.cell_lat").alias("hotspot_lat"),
        F.col("label.cell_lng").alias("hotspot_lng"),
        "hotspot_cells",
        "hotspot_rows",
    )


def hotspot_severity(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per hotspot, its rows by severity category and the share of severe ones."""
    spots = hotspot_cells(df, min_rows).select(*CELL, "hotspot_lat", "hotspot_lng")
    kinds = ["LOW", "MODERATE", "HIGH", "SEVERE", "UNKNOWN"]
    per_cell = df.select(
        F.floor(F.col("start_lat") * 100.0).cast("bigint").alias("cell_lat"),
        F.floor(F.col("start_lng") * 100.0).cast("bigint").alias("cell_lng"), "Severity_Category",
    ).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("hotspot_rows"), *(F.count_if(F.col("Severity_Category") == k).alias(f"n_{k.lower()}") for k in kinds))
    counts = ["hotspot_rows", *(f"n_{k.lower()}" for k in kinds)]
    return per_cell.join(spots, CELL).groupBy("hotspot_lat", "hotspot_lng").agg(*(F.sum(c).alias(c) for c in counts)).withColumn(
        "severe_share", F.col("n_severe") / F.col("hotspot_rows"))


def kmeans_centres(df: DataFrame, k: int = 12, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """(cluster, centre_lat, centre_lng, n_accidents) of k-means over positions; no rows without positions."""
    points = df.select("start_lat", "start_lng").where(
        F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
        & ~F.isnan("start_lat") & ~F.isnan("start_lng")
    )
    if points.isEmpty():
        return df.sparkSession.createDataFrame([], "cluster int, centre_lat double, centre_lng double, n_accidents bigint")
    features = VectorAssembler(inputCols=["start_lat", "start_lng"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    counts = model.transform(features).groupBy("cluster").agg(F.count(F.lit(1)).alias("n_accidents"))
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    spark = df.sparkSession
    centre_df = spark.createDataFrame(centres, "cluster int, centre_lat double, centre_lng double")
    return centre_df.join(counts, on="cluster", how="left").fillna(0, subset=["n_accidents"])


def tile_counts(df: DataFrame, closest: int = CLOSEST_ZOOM) -> DataFrame:
    """(zoom, tile_x, tile_y, n_rows, n_severe) for every map tile with accidents, from zoom 0 to ``closest``.

    Accidents are counted once, on the smallest tiles; larger tiles add up the four
    they split into. Rows without a position on the map are left out.
    """
    angle = F.radians("start_lat")
    side = float(2**closest)
    x = F.floor((F.col("start_lng") + 180) / 360 * side)
    y = F.floor((1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2 * side)
    on_map = F.col("start_lat").between(-MAP_EDGE, MAP_EDGE) & (F.col("start_lng") >= -180) & (F.col("start_lng") < 180)
    smallest = df.where(on_map).groupBy(x.alias("x"), y.alias("y")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Severity_Category") == "SEVERE").alias("n_severe"))
    zooms = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(closest))))
    at_zoom = [F.expr(f"cast(shiftright({c}, {closest} - zoom) as int)").alias(f"tile_{c}") for c in ("x", "y")]
    return zooms.groupBy("zoom", *at_zoom).agg(F.sum("n_rows").alias("n_rows"), F.sum("n_severe").alias("n_severe"))
