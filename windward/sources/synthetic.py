"""Synthetic raw telemetry for load tests, generated in parallel by Spark.

Hourly readings for a fleet of ``turbines`` over ``days`` days from
2026-01-01T00:00Z, in the raw CSV schema. The model:

* each reading is missing with probability 0.025;
* wind speed is normal with mean 11 m/s and stddev 3, floored at 0;
* wind direction is 180 + 80 * sin(2 * pi * hour / 24), modulo 360, the
  same for every turbine;
* power is 0.004 * speed^3 capped at 8 MW, plus normal noise with stddev
  0.12; the last turbine is weak and delivers 0.30 of that, noise included;
* after power is computed the speed is blanked with probability 0.01;
  power is floored at 0 and values are rounded to 3 decimals.

Random draws are hashes of (seed, turbine, hour, draw), not a stateful
generator, so the rows do not depend on how the range is partitioned and
any slice can be regenerated on its own. Normal draws use Box-Muller.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START_EPOCH_SECONDS = 1767225600  # 2026-01-01T00:00:00Z
GAP_PROBABILITY = 0.025
BLANK_SPEED_PROBABILITY = 0.01
SPEED_MEAN, SPEED_STDDEV = 11.0, 3.0
POWER_COEFFICIENT, POWER_CAP, POWER_NOISE = 0.004, 8.0, 0.12
WEAK_FACTOR = 0.30
_UNIT = float(2**53)


def _uniform(seed: int, draw: int) -> Column:
    """A uniform draw in (0, 1) hashed from the seed, the slot and the draw."""
    h = F.xxhash64(F.lit(seed), F.lit(draw), F.col("id"))
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_UNIT)


def _normal(seed: int, draw: int) -> Column:
    u1, u2 = _uniform(seed, draw), _uniform(seed, draw + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def synthetic_readings(
    spark: SparkSession,
    turbines: int = 15,
    days: int = 30,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """Raw readings: timestamp text, turbine_id, wind_speed, wind_direction,
    power_output; one row per kept (turbine, hour) slot."""
    if turbines < 1 or days < 1:
        raise ValueError("turbines and days must be positive")
    hours = days * 24
    slots = spark.range(0, turbines * hours, numPartitions=partitions)
    turbine = (F.col("id") % F.lit(turbines)).cast("int")
    hour = (F.col("id") / F.lit(turbines)).cast("long")
    width = max(2, len(str(turbines)))
    speed = F.greatest(F.lit(0.0), F.lit(SPEED_MEAN) + F.lit(SPEED_STDDEV) * _normal(seed, 10))
    base_power = F.least(F.lit(POWER_COEFFICIENT) * F.pow(speed, 3), F.lit(POWER_CAP))
    power = base_power + F.lit(POWER_NOISE) * _normal(seed, 20)
    power = F.when(turbine == F.lit(turbines - 1), power * F.lit(WEAK_FACTOR)).otherwise(power)
    direction = F.pmod(
        F.lit(180.0) + F.lit(80.0) * F.sin(F.lit(2 * math.pi) * (hour % 24) / F.lit(24.0)),
        F.lit(360.0),
    )
    ts = F.timestamp_seconds(F.lit(START_EPOCH_SECONDS) + hour * F.lit(3600))
    rows = slots.where(_uniform(seed, 1) >= F.lit(GAP_PROBABILITY)).select(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("timestamp"),
        F.format_string(f"T%0{width}d", turbine + 1).alias("turbine_id"),
        F.when(_uniform(seed, 30) >= F.lit(BLANK_SPEED_PROBABILITY), F.round(speed, 3)).alias(
            "wind_speed"
        ),
        F.round(direction, 3).alias("wind_direction"),
        F.round(F.greatest(power, F.lit(0.0)), 3).alias("power_output"),
    )
    return rows
