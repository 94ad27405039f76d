"""Core queries against the reference SQL in DuckDB, on real and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare, duck
from windward.plans import core, core_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaned_rows_match_apart_from_the_approximate_fill(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    cols = ["turbine_id", "power_output_mw", "source_file", "event_ts", "event_date"]
    assert compare(core.cleaned_measurements(spark, data), duck(data), core_sql.CLEANED_READINGS_SQL, cols) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_fill_matches_reference_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    filled = core.exact_median_fill(spark, data).where(
        F.col("wind_speed").isNotNull() & F.col("wind_direction").isNotNull()
    )
    cols = ["turbine_id", "event_ts", "wind_speed", "wind_direction"]
    assert compare(filled, duck(data), core_sql.CLEANED_READINGS_SQL, cols) == []


def test_approximate_fill_stays_within_rank_tolerance(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    approx = core.fill_wind_speed(spark, data).alias("a")
    exact = core.exact_median_fill(spark, data).alias("e")
    medians = core.turbine_median_wind(spark, data)
    diff = approx.join(exact, ["turbine_id", "event_ts"]).where(
        ~F.col("a.wind_speed").eqNullSafe(F.col("e.wind_speed"))
    )
    # any disagreement must come from a turbine long enough for the sketch to round
    long_ids = {r.turbine_id for r in medians.where(F.col("valid_speeds") > 10000).collect()}
    assert {r.turbine_id for r in diff.select("turbine_id").distinct().collect()} <= long_ids
