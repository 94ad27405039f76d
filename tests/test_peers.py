import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from rows import SUMMARY_MIN_SCHEMA, fleet
from windward.operators import peers


def _scores(df):
    return {r.turbine_id: r for r in peers.score(peers.group_baseline(df)).collect()}


def test_strong_turbine_in_a_spread_fleet_is_flagged(spark):
    means = [1.0, 1.2, 0.8, 1.1, 0.9, 1.0, 1.3, 0.7, 4.0]
    out = _scores(fleet(spark, means))
    m, s = statistics.fmean(means), statistics.stdev(means)
    assert [t for t, r in out.items() if r.is_anomaly] == ["T09"]
    for i, x in enumerate(means):
        assert out[f"T{i + 1:02d}"].z_score == pytest.approx((x - m) / s)


def test_equal_peers_give_no_score(spark):
    out = {r.turbine_id: r for r in peers.leave_one_out(fleet(spark, [0.1] * 4 + [5.0])).collect()}
    assert out["T05"].z_score is None and not out["T05"].is_anomaly


def test_small_fleets_cannot_flag_and_six_can(spark):
    five = _scores(fleet(spark, [5.0] * 4 + [0.0]))
    six = _scores(fleet(spark, [5.0] * 5 + [0.0]))
    assert five["T05"].z_score == pytest.approx(-1.788854, abs=1e-6) and not five["T05"].is_anomaly
    assert six["T06"].z_score == pytest.approx(-2.041241, abs=1e-6) and six["T06"].is_anomaly


def test_zero_and_null_spread_give_zero(spark):
    one = _scores(fleet(spark, [3.0]))
    same = _scores(fleet(spark, [5.0] * 6))
    assert one["T01"].z_score == 0.0 and one["T01"].fleet_stddev_mw is None
    assert all(r.z_score == 0.0 and not r.is_anomaly for r in same.values())


def test_equality_is_not_an_anomaly(spark):
    df = peers.score(peers.group_baseline(fleet(spark, [1.0, 2.0, 3.0])), threshold=1.0)
    out = sorted((r.z_score, r.is_anomaly) for r in df.collect())
    assert out == [(-1.0, False), (0.0, False), (1.0, False)]


def test_threshold_must_be_positive():
    for bad in (0, -1, float("nan")):
        with pytest.raises(ValueError):
            peers.check_threshold(bad)


def _brute_loo(values):
    out = {}
    for k, x in values.items():
        others = [v for j, v in values.items() if j != k]
        if len(others) < 2:
            out[k] = None
            continue
        m, s = statistics.fmean(others), statistics.stdev(others)
        out[k] = (x - m) / s if s > 0 else None
    return out


def test_leave_one_out_matches_brute_force(spark):
    rng = random.Random(7)
    start = dt.datetime(2026, 1, 1)
    rows, expected = [], {}
    for p in range(4):
        ps = start + dt.timedelta(days=p)
        n = [1, 2, 3, 12][p]
        vals = {f"T{i:02d}": round(rng.uniform(0, 5), 3) for i in range(n)}
        if p == 3:
            vals.update({f"T{i:02d}": 5.0 for i in range(11)})
        for k, v in vals.items():
            rows.append((k, ps, ps + dt.timedelta(days=1), v))
        for k, z in _brute_loo(vals).items():
            expected[(k, ps)] = z
    df = spark.createDataFrame(rows, SUMMARY_MIN_SCHEMA)
    got = {(r.turbine_id, r.period_start): r for r in peers.leave_one_out(df).collect()}
    assert set(got) == set(expected)
    for key, z in expected.items():
        if z is None:
            assert got[key].z_score is None and got[key].is_anomaly is False
        else:
            assert got[key].z_score == pytest.approx(z, rel=1e-9, abs=1e-9)


def _brute_trim(vals, threshold=2.0):
    base = set(vals)
    rounds = 0
    while True:
        rounds += 1
        b = [vals[k] for k in base]
        m = statistics.fmean(b)
        s = statistics.stdev(b) if len(b) > 1 else None
        z = {k: ((v - m) / s if s and s > 0 else 0.0) for k, v in vals.items()}
        drop = {k for k in base if abs(z[k]) > threshold}
        base -= drop
        if not drop or len(base) < 3:
            return z, rounds


def test_iterative_trim_matches_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2026, 1, 1)
    rows, expected = [], {}
    for p in range(3):
        ps = start + dt.timedelta(days=p)
        vals = {f"T{i:02d}": 5.0 + rng.gauss(0, 0.1) for i in range(20)}
        vals["T90"], vals["T91"] = 0.0, 0.5 + p
        for k, v in vals.items():
            rows.append((k, ps, ps + dt.timedelta(days=1), v))
        z, rounds = _brute_trim(vals)
        for k in vals:
            expected[(k, ps)] = (z[k], rounds)
    df = spark.createDataFrame(rows, SUMMARY_MIN_SCHEMA)
    got = {(r.turbine_id, r.period_start): r for r in peers.iterative_trim(spark, df).collect()}
    for key, (z, rounds) in expected.items():
        assert got[key].z_score == pytest.approx(z, rel=1e-9, abs=1e-9)
        assert got[key].rounds == rounds
        assert got[key].is_anomaly == (abs(z) > 2.0)


def test_runs_of_flagged_periods(spark):
    start = dt.datetime(2026, 1, 1)
    flags = {0: True, 1: True, 2: False, 3: True, 5: True, 6: True}
    rows = [
        ("T01", start + dt.timedelta(days=d), start + dt.timedelta(days=d + 1), -3.0 if f else 0.0, f)
        for d, f in flags.items()
    ]
    df = spark.createDataFrame(
        rows, "turbine_id string, period_start timestamp, period_end timestamp, z_score double, is_anomaly boolean"
    )
    runs = sorted((r.run_start.day, r.run_end.day, r.periods) for r in peers.flag_runs(df).collect())
    assert runs == [(1, 3, 2), (4, 5, 1), (6, 8, 2)]


def test_weakest_puts_nan_last(spark):
    df = spark.createDataFrame(
        [("A", float("nan")), ("B", -1.0), ("C", -1.0), ("D", 0.5)], "turbine_id string, z_score double"
    )
    out = [(r.rank, r.turbine_id) for r in peers.weakest(df, 3).collect()]
    assert out == [(1, "B"), (2, "C"), (3, "D")]


def test_nan_mean_flags_its_whole_period(spark):
    out = _scores(fleet(spark, [1.0, 2.0, float("nan")]))
    assert all(math.isnan(r.fleet_stddev_mw) and r.is_anomaly for r in out.values())


def test_threshold_sweep_counts_strictly(spark):
    df = spark.createDataFrame(
        [("A", 1.0), ("A", -2.5), ("B", 2.0), ("C", 3.5)], "turbine_id string, z_score double"
    )
    out = {r.threshold: (r.flagged, r.turbines) for r in peers.threshold_sweep(df, [1.0, 2.0, 3.0, 4.0]).collect()}
    assert out == {1.0: (3, 3), 2.0: (2, 2), 3.0: (1, 1), 4.0: (0, 0)}
    assert F is not None


def test_leaving_one_out_of_a_fleet_that_is_not_finite(spark):
    for power in (float("nan"), float("inf")):
        out = {r.turbine_id: r for r in peers.leave_one_out(fleet(spark, [power, power, 1.0])).collect()}
        assert str(out["T03"].others_stddev) == "nan"


def test_trimming_stores_baselines_and_no_turbines(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(peers, "stage", lambda df, *_: stored.append(df.columns) or df.localCheckpoint())
    rows = [(f"T{n}", dt.datetime(2026, 1, 1), float(n % 3)) for n in range(20)] + [("X", dt.datetime(2026, 1, 1), 99.0)]
    summary = spark.createDataFrame(rows, "turbine_id string, period_start timestamp, avg_power_mw double")
    found = {r.turbine_id: (r.is_anomaly, r.rounds) for r in peers.iterative_trim(spark, summary).collect()}
    assert found.pop("X") == (True, 2) and set(found.values()) == {(False, 2)}
    assert len(stored) == 3 and all("turbine_id" not in columns for columns in stored)
