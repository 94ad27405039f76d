import datetime as dt
import os

import pytest
from windward.operators import instruments
from windward.sinks.partitions import overwrite_partitions
NOON = dt.datetime(2026, 1, 1, 12)


def registry(spark, *ids):
    rows = [(i, "S", NOON, "active", "M") for i in ids]
    return spark.createDataFrame(
        rows, "turbine_id string, site_code string, valid_from timestamp, status string, model_code string"
    )


def test_directions_meet_across_north(spark):
    shown = [("A", 350.0), ("A", 10.0), ("B", 340.0), ("C", 20.0), ("C", 20.0), ("C", 360.0), ("D", None)]
    readings = spark.createDataFrame([(t, NOON, d) for t, d in shown], "turbine_id string, event_ts timestamp, wind_direction double")
    found = {r.turbine_id: r for r in instruments.vane_offsets(readings, registry(spark, *"ABCD")).collect()}
    assert {t: (r.hours, round(r.offset_deg, 6)) for t, r in found.items()} == {
        "A": (1, 0.0),
        "B": (1, -30.0),
        "C": (1, 30.0),
    }
    alone = readings.where("turbine_id = 'A'")
    assert instruments.vane_offsets(alone, registry(spark, "A")).collect() == []


def test_directions_are_shuffled_by_turbine_and_by_site_only(spark):
    fields = "turbine_id string, event_ts timestamp, wind_direction double"
    offsets = instruments.vane_offsets(spark.createDataFrame([], fields), registry(spark, "A"))
    plan = offsets._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len([s for s in shuffles if "hour#" in s]) == 2
    assert not [s for s in shuffles if "event_ts#" in s]
