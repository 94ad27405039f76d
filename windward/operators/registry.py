"""Turbine master data: current rows, as-of lookups and id matching.

The registry holds one row per turbine version, with exact repeats from
exports. It grows with the fleet, not with the readings, and every
operator here joins it to data that is already aggregated per turbine
(and period or day), never to raw readings, so the joins stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "turbine_id"

# Tie order when two different registry rows share the latest valid_from.
STATUS_PRIORITY = ("decommissioned", "curtailed", "active")


def _status_rank() -> Column:
    rank = F.lit(len(STATUS_PRIORITY))
    for i, status in reversed(list(enumerate(STATUS_PRIORITY))):
        rank = F.when(F.col("status") == F.lit(status), F.lit(i)).otherwise(rank)
    return rank


def distinct_versions(registry: DataFrame) -> DataFrame:
    """Registry rows with exported repeats counted once."""
    return registry.dropDuplicates()


def current_registry(registry: DataFrame) -> DataFrame:
    """The latest row per turbine by ``valid_from``, with ``versions``.

    Ties on ``valid_from`` prefer decommissioned, then curtailed, then
    active, then the smallest site code.
    """
    rows = distinct_versions(registry)
    per = Window.partitionBy(KEY)
    order = Window.partitionBy(KEY).orderBy(
        F.col("valid_from").desc_nulls_last(), _status_rank(), F.col("site_code").asc_nulls_last()
    )
    ranked = rows.withColumn("versions", F.count(F.lit(1)).over(per)).withColumn(
        "_r", F.row_number().over(order)
    )
    return ranked.where(F.col("_r") == 1).drop("_r")


def as_of(
    facts: DataFrame,
    registry: DataFrame,
    at: str,
    columns: list[str],
    fact_keys: list[str],
) -> DataFrame:
    """Attach registry ``columns`` from the turbine's latest row with
    ``valid_from <= at``; NULL when there is none.

    An equi-join on the turbine id followed by a per-fact pick of the
    latest qualifying version: each fact meets only its own turbine's few
    versions.

    ``fact_keys`` must identify a fact row (for example turbine and period).
    """
    versions = distinct_versions(registry).select(
        F.col(KEY).alias("_reg_id"),
        F.col("valid_from").alias("_valid_from"),
        F.col("status").alias("_status"),
        F.col("site_code").alias("_site"),
        *[F.col(c).alias(f"_reg_{c}") for c in columns],
    )
    fact_cols = facts.columns
    cond = (F.col(KEY) == F.col("_reg_id")) & (F.col("_valid_from") <= F.col(at))
    joined = facts.join(versions, cond, "left")
    order = Window.partitionBy(*fact_keys).orderBy(
        F.col("_valid_from").desc_nulls_last(),
        F.when(F.col("_status") == "decommissioned", 0)
        .when(F.col("_status") == "curtailed", 1)
        .otherwise(2),
        F.col("_site").asc_nulls_last(),
    )
    picked = joined.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
    return picked.select(*fact_cols, *[F.col(f"_reg_{c}").alias(c) for c in columns])


def normalise_id(c: str | Column) -> Column:
    """Upper case with tabs, spaces and no-break spaces removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, "[\\t \\u00A0]", ""))
