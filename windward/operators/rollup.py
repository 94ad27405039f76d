"""Tumbling and sliding periods and the per-turbine power statistics.

Periods are half-open ``[start, start + h)`` and aligned to the Unix epoch
in UTC whatever the session zone; only the date columns follow the
session zone. Statistics are hash aggregates with a partial step before
the shuffle, so a high-rate turbine is pre-summed in every map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.time import MICROS_PER_HOUR, bucket_start, shift_hours
from windward.operators import quality
from windward.operators.quality import DIRECTION, KEY, POWER, SPEED, TIME

SUMMARY_COLUMNS = (
    "turbine_id",
    "period_start",
    "period_end",
    "min_power_mw",
    "max_power_mw",
    "avg_power_mw",
    "power_stddev_mw",
    "reading_count",
    "period_date",
)


def check_hours(hours: int) -> int:
    if isinstance(hours, bool) or not isinstance(hours, int) or hours <= 0:
        raise ValueError(f"period length must be a positive whole number of hours, got {hours!r}")
    return hours


def assign_period(df: DataFrame, hours: int = 24, time_col: str = TIME) -> DataFrame:
    """Add ``period_start`` and ``period_end`` of the reading's tumbling period."""
    check_hours(hours)
    return _with_end(df.withColumn("period_start", bucket_start(time_col, hours)), hours)


def _with_end(df: DataFrame, hours: int) -> DataFrame:
    return df.withColumn("period_end", shift_hours("period_start", hours))


def power_stats(value: str = POWER) -> list:
    return [
        F.min(value).alias("min_power_mw"),
        F.max(value).alias("max_power_mw"),
        F.avg(value).alias("avg_power_mw"),
        F.stddev_samp(value).alias("power_stddev_mw"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


def valid_wind_counts() -> list[Column]:
    """How many readings of a group have a valid speed and a valid direction."""
    return [F.count(SPEED).alias("_speeds"), F.count(DIRECTION).alias("_directions")]


def keep_fillable(groups: DataFrame) -> DataFrame:
    """Groups of turbines with some valid speed and some valid direction.

    ``groups`` are aggregates per turbine and something else that include
    ``valid_wind_counts``. Cleaning drops exactly the other turbines, so an
    aggregate that needs no wind values is right without filling any.
    """
    own = Window.partitionBy(KEY)
    return (
        groups.withColumns(
            {c: F.sum(c).over(own) for c in ("_speeds", "_directions")}
        )
        .where("_speeds > 0 and _directions > 0")
        .drop("_speeds", "_directions")
    )


def summarise_fillable(df: DataFrame, hours: int = 24) -> DataFrame:
    """The summary of cleaned readings, straight from readings whose wind is
    not filled yet."""
    return keep_fillable(summarise(df, hours, valid_wind_counts()))


# The longest period whose readings of one turbine are gathered in one task.
LONGEST_GATHERED_HOURS = 168


def summarise_raw(
    raw: DataFrame, hours: int = 24, finite_only: bool = False, extra: Sequence[Column] = ()
) -> DataFrame:
    """``summarise_fillable`` of raw readings. With periods of up to a week, readings
    are shuffled once, for dropping copies and for the summary."""
    check_hours(hours)
    gathered = hours <= LONGEST_GATHERED_HOURS
    standard = quality.standardise_by_period(raw, hours) if gathered else quality.standardise(raw)
    valued = quality.apply_value_rules(standard, finite_only=finite_only)
    return keep_fillable(summarise(valued, hours, [*extra, *valid_wind_counts()], assigned=gathered))


def summarise(
    df: DataFrame, hours: int = 24, extra: Sequence[Column] = (), assigned: bool = False
) -> DataFrame:
    """One row per turbine and period holding a reading.

    Min, max, mean and sample stddev (NULL for one reading) of power and
    the reading count; ``period_date`` is the date of ``period_start`` in
    the session time zone. Empty periods produce no row. ``assigned`` readings
    have their ``period_start`` already.
    """
    periods = _with_end(df, hours) if assigned else assign_period(df, hours)
    summary = periods.groupBy(KEY, "period_start", "period_end").agg(*power_stats(), *extra)
    more = summary.columns[3 + len(power_stats()) :]
    return summary.withColumn("period_date", F.to_date("period_start")).select(
        *SUMMARY_COLUMNS, *more
    )


def sliding_summary(df: DataFrame, width_hours: int = 24, step_hours: int = 1) -> DataFrame:
    """Rolling statistics over windows ``[start, start + width)`` starting on
    every ``step``.

    Readings are first folded into one partial row per turbine and step
    bucket (count, sum, min, max and the sum of squared deviations), and
    only those partials are copied into the ``width / step`` windows that
    cover them, so the fan-out is per bucket, not per reading. Squares are
    taken of distances to the turbine's least value, which keeps them small.
    With columns for wind, turbines whose wind cannot be filled are left out.
    """
    check_hours(width_hours)
    check_hours(step_hours)
    if width_hours % step_hours:
        raise ValueError("window width must be a multiple of the step")
    copies = width_hours // step_hours
    step_micros = step_hours * MICROS_PER_HOUR
    p = F.col(POWER)
    partial = (
        df.withColumn("bucket", bucket_start(TIME, step_hours))
        .groupBy(KEY, "bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(p).alias("s"),
            F.min(p).alias("lo"),
            F.max(p).alias("hi"),
            (F.var_pop(p) * F.count(p)).alias("m2"),
            *(valid_wind_counts() if SPEED in df.columns else ()),
        )
    )
    if SPEED in df.columns:
        partial = keep_fillable(partial)
    partial = partial.withColumn("base", F.min("lo").over(Window.partitionBy(KEY)))
    fanned = partial.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).withColumn(
        "window_start",
        F.timestamp_micros(F.unix_micros("bucket") - F.col("k") * F.lit(step_micros)),
    )
    above = F.col("s") / F.col("n") - F.col("base")
    merged = fanned.groupBy(KEY, "window_start").agg(
        F.sum("n").alias("reading_count"),
        F.sum("s").alias("total"),
        F.min("lo").alias("min_power_mw"),
        F.max("hi").alias("max_power_mw"),
        F.sum(F.col("n") * above).alias("above"),
        F.sum(F.col("m2") + F.col("n") * above * above).alias("sq"),
    )
    n = F.col("reading_count")
    mean = F.col("total") / n
    # Rounding must not give equal values a spread; NaN and infinite ones have none to tell.
    equal = (F.col("min_power_mw") == F.col("max_power_mw")) & (F.abs("max_power_mw") < float("inf"))
    m2 = F.when(equal, 0.0).otherwise(
        F.col("sq") - F.col("above") * F.col("above") / n
    )
    return merged.select(
        KEY,
        "window_start",
        shift_hours("window_start", width_hours).alias("window_end"),
        "min_power_mw",
        "max_power_mw",
        mean.alias("avg_power_mw"),
        F.when(n > 1, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1))).alias("power_stddev_mw"),
        n.alias("reading_count"),
    )
