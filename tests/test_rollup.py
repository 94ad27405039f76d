import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import raw, std, ts
from windward.operators import quality, rollup
from windward.plans.workspace import session_zone


def test_midnight_splits_periods(spark):
    df = std(
        spark,
        [
            ("T01", dt.datetime(2026, 1, 1, 23, 59, 59, 999999), 1.0, 1.0, 1.0),
            ("T01", dt.datetime(2026, 1, 2), 1.0, 1.0, 2.0),
        ],
    )
    assert rollup.summarise(df).count() == 2


def test_five_hour_periods_start_before_midnight(spark):
    r = rollup.summarise(std(spark, [("T01", ts(0), 1.0, 1.0, 1.0)]), 5).first()
    assert r.period_start == dt.datetime(2025, 12, 31, 23) and r.period_end == dt.datetime(2026, 1, 1, 4)


def test_new_york_dates_with_utc_periods(spark):
    with session_zone(spark, "America/New_York"):
        df = std(spark, [("T01", dt.datetime(2026, 1, 1, 17), 1.0, 1.0, 1.0)])
        out = rollup.summarise(df)
    r = out.first()
    # 12:00 in New York; the UTC-aligned period starts 19:00 local the day before
    assert r.period_start == dt.datetime(2026, 1, 1) and r.period_date == dt.date(2025, 12, 31)


def test_period_hours_validated():
    for bad in (0, -5, 1.5, True):
        with pytest.raises(ValueError):
            rollup.check_hours(bad)


def test_sliding_summary_matches_explicit_windows(spark):
    rows = []
    for h in range(0, 60, 3):
        for m in (0, 20):
            rows.append(("T01", dt.datetime(2026, 1, 1) + dt.timedelta(hours=h, minutes=m), 1.0, 1.0, 0.5 + (h * 7 + m) % 5))
    rows.append(("T02", ts(5), 1.0, 1.0, 2.0))
    df = std(spark, rows)
    got = rollup.sliding_summary(df, 24, 1)
    # every reading copied into the 24 hourly windows that hold it
    expl = df.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn(
        "window_start",
        F.timestamp_micros(
            F.unix_micros(rollup.bucket_start("event_ts", 1)) - F.col("k") * F.lit(3_600_000_000)
        ),
    )
    want = expl.groupBy("turbine_id", "window_start").agg(
        F.min("power_output_mw").alias("mn"),
        F.max("power_output_mw").alias("mx"),
        F.avg("power_output_mw").alias("av"),
        F.stddev_samp("power_output_mw").alias("sd"),
        F.count(F.lit(1)).alias("n"),
    )
    g = {(r.turbine_id, r.window_start): r for r in got.collect()}
    w = {(r.turbine_id, r.window_start): r for r in want.collect()}
    assert set(g) == set(w)
    for k, r in w.items():
        x = g[k]
        assert (x.min_power_mw, x.max_power_mw, x.reading_count) == (r.mn, r.mx, r.n)
        assert x.avg_power_mw == pytest.approx(r.av)
        if r.sd is None:
            assert x.power_stddev_mw is None
        else:
            assert x.power_stddev_mw == pytest.approx(r.sd, rel=1e-9, abs=1e-12)
        assert x.window_end - x.window_start == dt.timedelta(hours=24)


def test_spread_of_equal_but_not_finite_readings(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("T1", ts(h), 1.0, 1.0, nan) for h in (1, 2)] + [("T2", ts(h), 1.0, 1.0, inf) for h in (1, 2)]
    rows += [("T3", ts(h), 1.0, 1.0, 0.1) for h in (1, 2, 3)]
    found = rollup.sliding_summary(std(spark, rows), 24, 1).where("reading_count > 1").collect()
    assert {(r.turbine_id, str(r.power_stddev_mw)) for r in found} == {("T1", "nan"), ("T2", "nan"), ("T3", "0.0")}


def test_raw_readings_are_shuffled_once_for_their_summary(spark):
    readings = raw(
        spark,
        [(f"2026-01-0{1 + h % 3}T0{h}:00:00Z", f" T{t}", 5.0 if t else None, 90.0, p) for t in range(4) for h in range(6) for p in (2.0 + h, 1.0 + h, None)],
    )
    for hours in (5, 24, 1000):
        summary = rollup.summarise_raw(readings, hours)
        expected = rollup.summarise_fillable(quality.apply_value_rules(quality.standardise(readings)), hours)
        assert expected.schema == summary.schema
        assert sorted(summary.collect()) == sorted(expected.collect()) != []
    plan = rollup.summarise_raw(readings, 24)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # readings, then turbines' days
