"""Nearest turbines by position, and scores against them.

Wind farms differ in size and border on each other, so the turbines that share
a turbine's weather are those that stand nearest, whatever farm they belong to.

Positions become points in space, in metres from the centre of the earth. This
needs no special case at the poles or at the 180th meridian, and orders turbines
by distance as the great circle does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.values import guarded_zscore
from windward.operators import peers
from windward.operators.registry import KEY, current_registry
from windward.sinks.partitions import stage

EARTH_RADIUS_M = 6_371_000
#: Edge of the first grid's cells, and how much larger each next grid's are.
FIRST_CELL_M, GROWTH = 2_000, 4
AXES = ("x", "y", "z")


def turbine_points(registry: DataFrame) -> DataFrame:
    """``turbine_id``, ``x``, ``y`` and ``z`` of each turbine's current position.

    Turbines without a valid latitude and longitude are left out.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return (
        current_registry(registry)
        .where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .select(
            KEY,
            (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
            (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
            (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
        )
    )


def nearest_turbines(points: DataFrame, folder: str, count: int = 8) -> DataFrame:
    """``turbine_id``, ``neighbour_id`` and ``distance_m`` of the ``count`` nearest others.

    Distances are whole metres, and equal ones go to the smaller id. Each turbine
    meets only those in its own and the adjacent cells of a grid. These hold every
    turbine within one cell's edge, so the search is over once ``count`` are found
    nearer than that; the others look again in a coarser grid.
    """
    points = stage(points, folder, "points")
    searching, edge, settled = points, FIRST_CELL_M, []
    while True:
        ranked = stage(_nearest_in_grid(searching, points, edge, count), folder, "nearest")
        if edge > 2 * EARTH_RADIUS_M:
            settled.append(ranked)
            break
        done = (
            ranked.groupBy(KEY)
            .agg(F.count("*").alias("found"), F.max("distance_m").alias("farthest"))
            .where((F.col("found") == count) & (F.col("farthest") < edge))
            .select(KEY)
        )
        settled.append(ranked.join(done, KEY, "left_semi"))
        searching = stage(searching.join(done, KEY, "left_anti"), folder, "searching")
        if searching.isEmpty():
            break
        edge *= GROWTH
    return reduce(DataFrame.unionByName, settled)


def _nearest_in_grid(searching: DataFrame, points: DataFrame, edge: int, count: int) -> DataFrame:
    def cell(axis: str, step: int = 0) -> Column:
        return F.floor(F.col(axis) / edge) + step

    others = points.select(
        F.col(KEY).alias("neighbour_id"),
        *(F.col(axis).alias(f"other_{axis}") for axis in AXES),
        *(cell(axis).alias(f"cell_{axis}") for axis in AXES),
    )
    around = searching
    for axis in AXES:
        steps = F.array(*(cell(axis, step) for step in (-1, 0, 1)))
        around = around.withColumn(f"cell_{axis}", F.explode(steps))
    squares = sum(F.pow(F.col(axis) - F.col(f"other_{axis}"), 2) for axis in AXES)
    order = Window.partitionBy(KEY).orderBy("distance_m", "neighbour_id")
    return (
        around.join(others, [f"cell_{axis}" for axis in AXES])
        .where(F.col(KEY) != F.col("neighbour_id"))
        .select(KEY, "neighbour_id", F.round(F.sqrt(squares)).cast("long").alias("distance_m"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= count)
        .drop("place")
    )


def score_against_neighbours(
    summary: DataFrame, nearest: DataFrame, threshold: float = peers.DEFAULT_THRESHOLD
) -> DataFrame:
    """Each turbine-period against the mean and spread of its neighbours' power in it.

    The scored turbine is not part of its baseline. ``neighbours`` counts those that
    reported in the period; with fewer than two, or without spread, ``z_score`` is
    NULL and nothing is flagged. Turbines without neighbours are left out.
    """
    peers.check_threshold(threshold)
    theirs = summary.select(
        F.col(KEY).alias("neighbour_id"), "period_start", F.col("avg_power_mw").alias("power")
    )
    baseline = (
        nearest.join(theirs, "neighbour_id")
        .groupBy(KEY, "period_start")
        .agg(
            F.count("power").cast("int").alias("neighbours"),
            F.avg("power").alias("neighbour_avg_power_mw"),
            F.stddev_samp("power").alias("neighbour_stddev_mw"),
        )
    )
    z = guarded_zscore(
        "avg_power_mw", "neighbour_avg_power_mw", "neighbour_stddev_mw", otherwise=None
    )
    return (
        summary.join(nearest.select(KEY).distinct(), KEY, "left_semi")
        .join(baseline, [KEY, "period_start"], "left")
        .select(
            KEY,
            "period_start",
            "avg_power_mw",
            F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
            "neighbour_avg_power_mw",
            "neighbour_stddev_mw",
            z.alias("z_score"),
            F.coalesce(F.abs(z) > threshold, F.lit(False)).alias("is_anomaly"),
        )
    )
