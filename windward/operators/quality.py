"""Cleaning rules: keys, duplicates, physical ranges, power and the median fill.

The steps follow a fixed order, because the order changes results:
parse keys -> drop bad keys -> deduplicate -> null bad wind -> drop bad
power -> fill wind with the turbine's median -> drop unfillable rows.
Medians are taken after deduplication, the bounds and the power filter,
so rejected rows never contribute to them.

Scale notes. Deduplication shuffles on ``(turbine_id, event_ts)``, a key
that stays spread out even when one turbine sends a third of all rows.
The per-turbine medians are a partial-then-final aggregate (a mergeable
sketch per map task), never a window over a whole turbine, and they are
joined back as a table with one row per turbine: broadcast when its
measured row count is within a fixed bound, otherwise a sort-merge join
whose hot partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.functions.time import bucket_start, parse_event_time
from windward.functions.values import (
    finite_non_negative,
    non_negative,
    null_outside,
    trim_spaces,
)
from windward.sources.csv_ingest import require_columns

KEY = "turbine_id"
TIME = "event_ts"
SPEED = "wind_speed"
DIRECTION = "wind_direction"
POWER = "power_output_mw"
SOURCE = "source_file"

# Physical ranges of the wind profile: speed in [0, 75] m/s, direction in
# [0, 360) degrees.
SPEED_RANGE = (0.0, 75.0)
DIRECTION_RANGE = (0.0, 360.0)

# Default accuracy of the approximate median: the rank error is at most
# n / accuracy.
MEDIAN_ACCURACY = 10000


def parse_keys(df: DataFrame, raw_time: str = "timestamp") -> DataFrame:
    """Replace the raw time text by ``event_ts`` and trim the turbine id.

    The time comes out of a generator of one row, behind which Spark cannot pull its
    expression into later filters. The text, costly to parse, is so parsed once.
    """
    time = F.inline(F.array(F.struct(parse_event_time(raw_time).alias(TIME))))
    return df.select("*", time).withColumn(KEY, trim_spaces(KEY)).drop(raw_time)


def has_valid_key(time_col: str = TIME, key_col: str = KEY) -> Column:
    """A parsed event time and a non-empty id; a NULL id fails."""
    return F.col(time_col).isNotNull() & (F.length(F.col(key_col)) > 0)


def keep_valid_keys(df: DataFrame) -> DataFrame:
    return df.where(has_valid_key())


def value_order() -> list[Column]:
    """Copies with usable power first, then the lowest power, speed and direction,
    NULLs last."""
    power = F.col(POWER)
    return [
        F.when(non_negative(power), F.lit(0)).otherwise(F.lit(1)),
        power.asc_nulls_last(),
        F.col(SPEED).asc_nulls_last(),
        F.col(DIRECTION).asc_nulls_last(),
    ]


def survivor_order(tiebreak: Sequence[str] = ()) -> list[Column]:
    """Which copy of a reading wins: usable power first, then the lowest
    power, speed, direction and source file, NULLs last.

    Reproducible, and always a copy the unordered deduplication could have
    kept.
    """
    return [*value_order(), *(F.col(c).asc_nulls_last() for c in (SOURCE, *tiebreak))]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """One row per key, the first in ``order``.

    The first is the one without a row before it. With ``row_number() == 1``
    Spark would also sort, and spill, all rows before the shuffle to drop
    copies there, which costs more than moving the few copies there are.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_copy_before", F.lag(F.lit(True)).over(w))
        .where(F.col("_copy_before").isNull())
        .drop("_copy_before")
    )


def dedup_readings(df: DataFrame, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One reading per ``(turbine_id, event_ts)``; retransmissions count once."""
    return first_per_key(df, [KEY, TIME], survivor_order(tiebreak))


def standardise(df: DataFrame) -> DataFrame:
    """Column check, time parse, id trim, key filter and deduplication.

    Columns other than the raw five pass through unchanged.
    """
    require_columns(df)
    return dedup_readings(keep_valid_keys(parse_keys(df)))


# Groups of turbines whose readings of one day may go to different tasks.
DAY_GROUPS = 8


def turbine_group() -> Column:
    return F.pmod(F.hash(KEY), F.lit(DAY_GROUPS))


def dedup_by_day(df: DataFrame) -> DataFrame:
    """``dedup_readings``, where the readings of a day (in the session's zone) end up in a
    few tasks and in the order of days.

    They can then be written by day without another shuffle. A task must be able to hold
    a busy turbine's readings of one day.
    """
    dealt = df.withColumns({"_day": F.to_date(TIME), "_group": turbine_group()})
    gathered = dealt.repartition("_day", "_group")
    return first_per_key(gathered, ["_day", "_group", KEY, TIME], survivor_order()).drop("_day", "_group")


def standardise_by_period(df: DataFrame, hours: int) -> DataFrame:
    """The values of standardised readings, with the ``period_start`` of each.

    Readings of a turbine and period meet in one task, where their copies are dropped.
    Aggregates per turbine and period then need no other shuffle. Periods must be short
    enough for one task to hold a busy turbine's readings. Copies that differ in their
    source file only have the same values, so the file's name stays behind.
    """
    require_columns(df)
    period = bucket_start(TIME, hours).alias("period_start")
    keyed = keep_valid_keys(parse_keys(df)).select(KEY, period, TIME, SPEED, DIRECTION, POWER)
    return first_per_key(keyed.repartition(KEY, "period_start"), [KEY, "period_start", TIME], value_order())


def bound_wind(df: DataFrame) -> DataFrame:
    """Null wind speeds outside [0, 75] and directions outside [0, 360).

    The reading stays; 360 is not wrapped to 0.
    """
    return df.withColumns(
        {
            SPEED: null_outside(SPEED, *SPEED_RANGE, high_inclusive=True),
            DIRECTION: null_outside(DIRECTION, *DIRECTION_RANGE, high_inclusive=False),
        }
    )


def keep_valid_power(df: DataFrame, finite_only: bool = False) -> DataFrame:
    """Drop NULL and negative power; power is never imputed.

    NaN and +Infinity pass the plain rule (NaN orders above every number);
    ``finite_only`` rejects them too.
    """
    rule = finite_non_negative(POWER) if finite_only else non_negative(POWER)
    return df.where(rule)


def apply_value_rules(df: DataFrame, finite_only: bool = False) -> DataFrame:
    return keep_valid_power(bound_wind(df), finite_only=finite_only)


def lower_medians(
    df: DataFrame,
    columns: Sequence[str] = (SPEED, DIRECTION),
    exact: bool = False,
    accuracy: int = MEDIAN_ACCURACY,
) -> DataFrame:
    """Per turbine, the lower median of each column over its non-NULL values.

    The approximate form is ``percentile_approx`` (always an observed
    value, rank error at most n / accuracy). The exact form is the value at
    ascending rank ceil(n / 2), ``percentile_disc(0.5)``. Both aggregate
    partially on the map side, so a turbine with a huge history is merged
    from per-task summaries rather than sorted in one task. Directions are
    treated as plain numbers, not angles.
    """
    aggs = []
    for c in columns:
        if exact:
            med = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")
        else:
            med = F.percentile_approx(c, 0.5, accuracy)
        aggs.append(med.alias(f"median_{c}"))
        aggs.append(F.count(c).alias(f"valid_{c}"))
    return df.groupBy(KEY).agg(*aggs)


# Largest per-turbine median table that is broadcast once its row count has
# been measured: about 100 MB of (id, two doubles) rows.
MAX_BROADCAST_TURBINES = 2_000_000


def broadcast_if_bounded(small: DataFrame, max_rows: int = MAX_BROADCAST_TURBINES) -> DataFrame:
    """Hint a broadcast of ``small`` only when its measured row count is
    within ``max_rows``; beyond that the planner's shuffle join (with
    adaptive skew splitting) is kept.

    ``small`` should be stored (staged) data, so counting it is a metadata
    read rather than a recomputation.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def fill_wind(
    df: DataFrame,
    exact: bool = False,
    drop_unfillable: bool = True,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Fill NULL wind with the turbine's lower median over its remaining rows.

    With ``drop_unfillable`` (the default) a turbine with no valid speed or
    no valid direction loses every row, which is exactly the set of rows
    still missing wind after the fill; the join is then an inner join on
    turbines that have both medians. ``medians`` may be passed in when they
    were computed (and sized) beforehand.
    """
    if medians is None:
        medians = lower_medians(df, exact=exact)
    if drop_unfillable:
        medians = medians.where(
            F.col(f"median_{SPEED}").isNotNull() & F.col(f"median_{DIRECTION}").isNotNull()
        )
        how = "inner"
    else:
        how = "left"
    medians = medians.select(KEY, f"median_{SPEED}", f"median_{DIRECTION}")
    joined = df.join(medians, on=KEY, how=how)
    return joined.withColumns(
        {
            SPEED: F.coalesce(F.col(SPEED), F.col(f"median_{SPEED}")),
            DIRECTION: F.coalesce(F.col(DIRECTION), F.col(f"median_{DIRECTION}")),
        }
    ).drop(f"median_{SPEED}", f"median_{DIRECTION}")


def clean_measurements(
    df: DataFrame, finite_only: bool = False, exact_median: bool = False
) -> DataFrame:
    """Bounds, power filter, median fill and the completeness filter on
    standardised readings."""
    valued = apply_value_rules(df, finite_only=finite_only)
    return fill_wind(valued, exact=exact_median, drop_unfillable=True)


def clean_readings(
    raw: DataFrame, finite_only: bool = False, exact_median: bool = False
) -> DataFrame:
    """Raw readings (``power_output_mw`` named) to cleaned readings."""
    return clean_measurements(
        standardise(raw), finite_only=finite_only, exact_median=exact_median
    )
