import datetime as dt
import math
import os
import random

import pytest

from compare import compare, duck
from rows import fleet as fleet_summary
from windward.operators import neighbours
from windward.plans import core_sql, fleet

START = dt.datetime(2026, 1, 1)


def registry(spark, positions):
    rows = [(i, "S", START, "active", lat, lon) for i, lat, lon in positions]
    return spark.createDataFrame(
        rows,
        "turbine_id string, site_code string, valid_from timestamp, status string, latitude double, longitude double",
    )


def nearest(spark, positions, scratch, count):
    points = neighbours.turbine_points(registry(spark, positions))
    found = neighbours.nearest_turbines(points, scratch, count).collect()
    result = {}
    for row in sorted(found, key=lambda r: (r.turbine_id, r.distance_m, r.neighbour_id)):
        result.setdefault(row.turbine_id, []).append(row.neighbour_id)
    return result


def all_pairs(positions, count):
    def distance(a, b):
        (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p[1:])) for p in (a, b))
        half = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
        return round(2 * 6_371_000 * math.sqrt(half))

    return {
        p[0]: [i for _, i in sorted((distance(p, q), q[0]) for q in positions if q is not p)[:count]]
        for p in positions
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found = fleet.nearest_neighbour_baseline(spark, data)
    assert not found.isEmpty()
    assert compare(found, duck(data), core_sql.NEAREST_NEIGHBOURS_SQL) == []


def test_neighbours_equal_all_pairs(spark, scratch):
    draw = random.Random(5)
    farms = [(52.0, 3.0), (52.02, 3.05), (-17.0, 179.999), (89.99, 10.0)]
    positions = [
        (f"T{n:03d}", min(lat + draw.gauss(0, 0.01), 90.0), min(lon + draw.gauss(0, 0.01), 180.0))
        for n, (lat, lon) in enumerate(farms * 12)
    ]
    positions += [("east", -17.0, -179.999), ("alone", 0.0, -90.0)]
    positions += [("twin1", 52.0, 3.0), ("twin2", 52.0, 3.0), ("twin3", 52.0, 3.0)]
    assert nearest(spark, positions, scratch, 5) == all_pairs(positions, 5)


def test_invalid_positions_and_small_fleets(spark, scratch):
    positions = [("A", 1.0, 1.0), ("B", 1.0, 1.1), ("C", None, 1.0), ("D", float("nan"), 1.0), ("E", 91.0, 1.0)]
    assert nearest(spark, positions, scratch, 8) == {"A": ["B"], "B": ["A"]}
    assert nearest(spark, positions[:1], scratch, 8) == {}
    assert nearest(spark, [], scratch, 8) == {}


def test_the_scored_turbine_is_not_in_its_baseline(spark):
    summary = fleet_summary(spark, [9.0, 1.0, 2.0, 3.0])
    pairs = [("T01", "T02"), ("T01", "T03"), ("T01", "T04"), ("T02", "T01"), ("T03", "silent")]
    near = spark.createDataFrame(pairs, "turbine_id string, neighbour_id string")
    found = {r.turbine_id: r for r in neighbours.score_against_neighbours(summary, near).collect()}
    assert {t: (r.neighbours, r.z_score, r.is_anomaly) for t, r in found.items()} == {
        "T01": (3, 7.0, True),
        "T02": (1, None, False),
        "T03": (0, None, False),
    }
