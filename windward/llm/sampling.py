"""Bounded training samples drawn by a hash of the row's key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at the very most, or all if there are fewer.

    The same keys are drawn on every run. No row is moved: each task keeps the
    rows whose hash falls below the share that is wanted.
    """
    total = rows.count()
    if total <= most:
        return rows
    share = int(BUCKETS * most / total)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(BUCKETS)) < share)
