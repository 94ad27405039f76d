"""Value rules: trimming, physical ranges, power validity and z-scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(text: str | Column) -> Column:
    """Strip outer U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(text))


def null_outside(
    value: str | Column, low: float, high: float, high_inclusive: bool = True
) -> Column:
    """The value when ``low <= value <= high`` (or ``< high``), else NULL.

    Spark orders NaN above every number, so NaN always fails the upper
    bound and becomes NULL.
    """
    c = _col(value)
    upper = c <= F.lit(high) if high_inclusive else c < F.lit(high)
    return F.when((c >= F.lit(low)) & upper, c)


def non_negative(value: str | Column) -> Column:
    """``value >= 0``: false for NULL and negatives, true for NaN and +Infinity."""
    return _col(value) >= F.lit(0.0)


def finite_non_negative(value: str | Column) -> Column:
    """A finite number at least zero: NaN and both infinities fail."""
    c = _col(value)
    return (c >= F.lit(0.0)) & (c < F.lit(float("inf")))


def guarded_zscore(
    value: str | Column,
    mean: str | Column,
    stddev: str | Column,
    floor: float = 0.0,
    inclusive_floor: bool = False,
    otherwise: float | None = 0.0,
) -> Column:
    """``(value - mean) / stddev`` when the spread passes the guard.

    The default guard is ``stddev > 0``; NaN passes it (NaN orders above
    every number), NULL and zero do not and give ``otherwise`` (NULL when
    ``otherwise`` is None). With ``inclusive_floor`` the guard is
    ``stddev >= floor``.
    """
    sd = _col(stddev)
    ok = sd >= F.lit(floor) if inclusive_floor else sd > F.lit(floor)
    z = (_col(value) - _col(mean)) / sd
    expr = F.when(ok, z)
    return expr.otherwise(F.lit(float(otherwise))) if otherwise is not None else expr
