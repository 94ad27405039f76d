"""The approximate reports against exact results."""

import math
import os
from collections import defaultdict

from windward.functions.values import finite_non_negative
from windward.operators import quality
from windward.plans import fleet
from windward.sources import tables


def test_power_quantiles_are_at_most_one_rank_off(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    values = defaultdict(list)
    kept = quality.standardise(tables.raw_readings(spark, data)).where(finite_non_negative("power_output_mw"))
    for r in kept.select("turbine_id", "event_ts", "power_output_mw").collect():
        values[r.turbine_id, r.event_ts.date()].append(r.power_output_mw)
    found = fleet.approx_power_quantiles(spark, data).collect()
    assert found
    for r in found:
        exact = sorted(values[r.turbine_id, r.day])
        assert r.readings == len(exact)
        for share, value in ((0.5, r.p50_power_mw), (0.9, r.p90_power_mw)):
            at = math.ceil(share * len(exact)) - 1
            assert value in exact[max(0, at - 1) : at + 2]


def test_active_turbines_are_counted_within_three_percent(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    active, readings = defaultdict(set), defaultdict(int)
    keyed = quality.keep_valid_keys(quality.parse_keys(tables.raw_readings(spark, data)))
    for r in keyed.select("turbine_id", "event_ts").toLocalIterator():
        active[r.event_ts.date()].add(r.turbine_id)
        readings[r.event_ts.date()] += 1
    found = fleet.approx_active_turbines(spark, data).collect()
    assert {r.day for r in found} == set(active)
    for r in found:
        exact = len(active[r.day])
        assert r.readings == readings[r.day]
        assert abs(r.active_turbines - exact) <= max(1, 0.03 * exact)
