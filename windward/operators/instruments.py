"""Checks of a turbine's instruments and master data against its own readings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.time import bucket_start
from windward.functions.values import finite_non_negative, null_outside
from windward.operators.quality import DIRECTION_RANGE, KEY, broadcast_if_bounded
from windward.operators.registry import current_registry

#: A sum of unit vectors shorter than this has no direction.
SHORTEST_SUM = 1e-9


def direction(east: str, north: str) -> Column:
    """Direction of a vector in degrees, in (-180, 180]; NULL if it is too short."""
    x, y = F.col(north), F.col(east)
    degrees = F.degrees(F.atan2(y, x))
    degrees = F.when(degrees <= -180, F.lit(180.0)).otherwise(degrees)
    return F.when(F.hypot(x, y) >= SHORTEST_SUM, degrees)


def vector_sums(degrees: str) -> tuple[Column, Column]:
    """Sums of the unit vectors of some directions: east and north."""
    angle = F.radians(degrees)
    return F.sum(F.sin(angle)).alias("east"), F.sum(F.cos(angle)).alias("north")


def vane_offsets(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """How far each turbine's wind direction is off from the rest of its wind farm.

    Directions are averaged as unit vectors: per turbine and hour, over the other
    turbines of the site in the same hour, and over the hourly differences. What the
    others show is the site's sum without the turbine's own vector, so no pairs are
    formed. Hours in which either side has no direction are left out.
    """
    hour = bucket_start("event_ts", 1).alias("hour")
    shown = readings.select(
        KEY, hour, "event_ts", null_outside("wind_direction", *DIRECTION_RANGE, high_inclusive=False).alias("shown")
    )
    # A turbine's hour meets in one task: copies are dropped and the rest added up there.
    gathered = shown.where("shown is not null").repartition(KEY, "hour")
    hourly = gathered.distinct().groupBy(KEY, "hour").agg(*vector_sums("shown"))
    sites = broadcast_if_bounded(current_registry(registry).select(KEY, "site_code").where("site_code is not null"))
    own = (
        hourly.select(KEY, "hour", direction("east", "north").alias("own")).where("own is not null").join(sites, KEY)
    )
    site = Window.partitionBy("site_code", "hour")
    east, north = F.sin(F.radians("own")), F.cos(F.radians("own"))
    rest = own.select(
        KEY, "own", (F.sum(east).over(site) - east).alias("east"), (F.sum(north).over(site) - north).alias("north")
    )
    differences = rest.select(KEY, (F.col("own") - direction("east", "north")).alias("off")).where("off is not null")
    totals = differences.groupBy(KEY).agg(F.count("*").alias("hours"), *vector_sums("off"))
    return totals.select(KEY, "hours", direction("east", "north").alias("offset_deg"))


def exact_medians(values: DataFrame, value: str) -> DataFrame:
    """``readings`` and ``median`` per turbine: the middle value, or the mean of two.

    Distinct values are counted first. Running counts over them find the middle, with
    a sort that can spill, so one turbine may hold any share of the rows.
    """
    counts = values.groupBy(KEY, value).count()
    ordered = Window.partitionBy(KEY).orderBy(value)
    ranked = counts.select(
        KEY,
        value,
        F.sum("count").over(ordered).alias("until"),
        F.sum("count").over(Window.partitionBy(KEY)).alias("readings"),
    )
    low, high = F.floor((F.col("readings") + 1) / 2), F.floor(F.col("readings") / 2) + 1
    middle = ranked.groupBy(KEY, "readings").agg(
        F.min(F.when(F.col("until") >= low, F.col(value))).alias("low"),
        F.min(F.when(F.col("until") >= high, F.col(value))).alias("high"),
    )
    return middle.select(KEY, "readings", ((F.col("low") + F.col("high")) / 2).alias("median"))


def likely_models(readings: DataFrame, registry: DataFrame, models: DataFrame) -> DataFrame:
    """The model that fits the power each turbine reaches in strong wind.

    Between the greatest rated speed and the smallest cut-out speed, every model
    runs at its rated power. ``models`` is the catalogue, a handful of rows.
    """
    catalogue = models.select("model_code", "rated_power_mw", "rated_speed", "cut_out_speed").collect()
    strongest = max((m.rated_speed for m in catalogue), default=math.inf)
    weakest = min((m.cut_out_speed for m in catalogue), default=-math.inf)
    strong = (
        readings.where(F.col("wind_speed").between(strongest, weakest) & finite_non_negative("power_output_mw"))
        .groupBy(KEY, "event_ts")
        .agg(F.min("power_output_mw").alias("power"))
    )
    fits = [
        F.struct(
            F.abs(F.col("median") - m.rated_power_mw).alias("off"),
            F.lit(m.rated_power_mw).alias("rated"),
            F.lit(m.model_code).alias("code"),
        )
        for m in catalogue
    ]
    likely = F.array_min(F.array(*fits)).code if fits else F.lit(None).cast("string")
    registered = current_registry(registry).select(KEY, F.col("model_code").alias("registered_model_code"))
    return exact_medians(strong, "power").join(registered, KEY).select(
        KEY,
        "registered_model_code",
        "readings",
        F.col("median").alias("observed_power_mw"),
        likely.alias("likely_model_code"),
        F.coalesce(F.col("registered_model_code") == likely, F.lit(False)).alias("agrees"),
    )
