import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rows import raw, std, ts
from windward.operators import quality, rollup
from windward.sources.csv_ingest import require_columns


def test_retransmitted_reading_counts_once_and_junk_times_go(spark):
    sent = ("2026-03-04T17:30:00Z", "NORTH-7", 6.5, 12.0, 0.8)
    other_offset = ("2026-03-04T19:30:00+02:00", "NORTH-7", 6.5, 12.0, 0.8)
    junk = ("yesterday", "NORTH-8", 6.5, 12.0, 0.8)
    left = quality.standardise(raw(spark, [sent, other_offset, sent, junk])).collect()
    assert [(r.turbine_id, r.event_ts) for r in left] == [
        ("NORTH-7", dt.datetime(2026, 3, 4, 17, 30))
    ]


def test_copies_are_not_sorted_out_before_the_shuffle(spark):
    rows = raw(spark, [("2026-03-04T17:30:00Z", "NORTH-7", 6.5, 12.0, 0.8)])
    plan = quality.standardise(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "WindowGroupLimit" not in plan


def test_invalid_wind_takes_the_turbines_lower_median(spark):
    speeds = [4.0, 7.0, 9.0, 99.9, -1.0]
    rows = [("S3", ts(h), v, 30.0 * h, 0.4) for h, v in enumerate(speeds)]
    rows.append(("S3", ts(9), 70.0, 350.0, None))  # no power: neither kept nor part of the median
    out = {r.event_ts: r.wind_speed for r in quality.clean_measurements(std(spark, rows)).collect()}
    assert [out[ts(h)] for h in range(5)] == [4.0, 7.0, 9.0, 7.0, 7.0]
    assert len(out) == 5


def test_summary_splits_at_midnight_and_skips_turbines_without_wind(spark):
    powers = [0.25, 0.5, 1.5]
    rows = [("K1", ts(21 + i), None if i else 5.0, 10.0, p) for i, p in enumerate(powers)]
    rows += [("K1", ts(0, day=2), None, None, 9.0), ("K2", ts(3), None, 10.0, 1.0)]
    by_day = {r.period_start: r for r in rollup.summarise_fillable(std(spark, rows)).collect()}
    assert sorted(by_day) == [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)]
    first = by_day[dt.datetime(2026, 1, 1)]
    assert (first.turbine_id, first.reading_count, first.avg_power_mw) == ("K1", 3, 0.75)
    assert first.power_stddev_mw == pytest.approx(math.sqrt(0.4375))
    assert by_day[dt.datetime(2026, 1, 2)].power_stddev_mw is None


def test_sliding_spread_of_constant_power_is_zero(spark):
    rows = [("K1", ts(h), 5.0, 10.0, 1_000_000.1) for h in range(6)]
    assert {r.power_stddev_mw for r in rollup.sliding_summary(std(spark, rows)).collect()} <= {0.0, None}


def test_one_reading_has_null_stddev(spark):
    r = rollup.summarise(std(spark, [("T01", ts(2), 10.0, 180.0, 1.0)])).first()
    assert r.power_stddev_mw is None and r.reading_count == 1


def test_required_columns_listed_sorted(spark):
    df = spark.createDataFrame([("x", "T", 1.0, 2.0)], "timestamp string, turbine_id string, wind_direction double, power_output double")
    with pytest.raises(ValueError, match="power_output_mw, wind_speed"):
        require_columns(df)
    with pytest.raises(ValueError):
        quality.standardise(df)


def test_ids_trimmed_and_blank_ids_dropped(spark):
    df = raw(
        spark,
        [
            ("2026-01-01T01:00:00Z", " T01 ", 1.0, 1.0, 1.0),
            ("2026-01-01T01:00:00Z", "   ", 1.0, 1.0, 1.0),
            ("2026-01-01T01:00:00Z", None, 1.0, 1.0, 1.0),
            ("2026-01-01T01:00:00Z", "\t", 1.0, 1.0, 1.0),
            ("2026-01-01T01:00:00Z", "t01", 1.0, 1.0, 1.0),
        ],
    )
    ids = sorted(r.turbine_id for r in quality.standardise(df).collect())
    assert ids == ["\t", "T01", "t01"]


def test_offsets_collide_into_one_key(spark):
    df = raw(
        spark,
        [
            ("2026-01-01T01:00:00Z", "T01", 1.0, 1.0, 1.0),
            ("2026-01-01T03:00:00+02:00", "T01", 1.0, 1.0, 1.0),
        ],
    )
    assert quality.standardise(df).count() == 1


@pytest.mark.parametrize("powers", [(-1.0, 2.0), (2.0, -1.0), (None, 2.0), (float("nan"), 2.0)])
def test_usable_then_lowest_power_survives(spark, powers):
    df = raw(spark, [("2026-01-01T01:00:00Z", "T01", 1.0, 1.0, p) for p in powers])
    assert quality.standardise(df).first().power_output_mw == 2.0


def test_survivor_tie_breaks(spark):
    df = raw(
        spark,
        [
            ("2026-01-01T01:00:00Z", "T01", 5.0, 10.0, 1.0, "file:/b", 1),
            ("2026-01-01T01:00:00Z", "T01", 5.0, 10.0, 1.0, "file:/a", 1),
            ("2026-01-01T01:00:00Z", "T01", None, 10.0, 1.0, "file:/0", 1),
        ],
    )
    r = quality.standardise(df).first()
    assert r.source_file == "file:/a" and r.wind_speed == 5.0


def test_median_is_lower_and_observed(spark):
    rows = [("T01", ts(h), s, 100.0, 1.0) for h, s in enumerate([1.0, 2.0, 3.0, 10.0])]
    rows.append(("T01", ts(5), None, 100.0, 1.0))
    out = quality.fill_wind(std(spark, rows), drop_unfillable=False)
    assert out.where(F.col("event_ts") == ts(5)).first().wind_speed == 2.0
    exact = quality.fill_wind(std(spark, rows), exact=True, drop_unfillable=False)
    assert exact.where(F.col("event_ts") == ts(5)).first().wind_speed == 2.0


def test_rejected_rows_do_not_count_in_median(spark):
    rows = [
        ("T01", ts(0), 10.0, 100.0, 1.0),
        ("T01", ts(1), None, 100.0, 1.0),
        ("T01", ts(2), 1.0, 100.0, -1.0),
    ]
    out = quality.clean_measurements(std(spark, rows))
    assert out.where(F.col("event_ts") == ts(1)).first().wind_speed == 10.0


def test_turbine_without_valid_direction_loses_every_row(spark):
    rows = [
        ("T01", ts(0), 10.0, 400.0, 1.0),
        ("T01", ts(1), 10.0, None, 1.0),
        ("T02", ts(0), 10.0, 100.0, 1.0),
    ]
    out = quality.clean_measurements(std(spark, rows))
    assert [r.turbine_id for r in out.collect()] == ["T02"]


def test_nan_power_passes_plain_rule_but_not_finite(spark):
    rows = [("T01", ts(0), 10.0, 100.0, float("nan")), ("T01", ts(1), 10.0, 100.0, float("inf"))]
    assert quality.clean_measurements(std(spark, rows)).count() == 2
    assert quality.clean_measurements(std(spark, rows), finite_only=True).count() == 0


def test_odd_rows_keep_their_keys_unique(spark, data_root):
    raw_df = spark.read.parquet(f"{data_root}/odd/turbine_readings.parquet").withColumnRenamed(
        "power_output", "power_output_mw"
    )
    cleaned = quality.clean_readings(raw_df)
    assert cleaned.count() == cleaned.select("turbine_id", "event_ts").distinct().count()
    assert cleaned.where(F.col("wind_speed").isNull() | F.col("wind_direction").isNull()).count() == 0


def test_days_stay_together_when_copies_are_dropped(spark):
    days = 30
    readings = spark.range(days * 200).selectExpr(
        "concat('T', id % 50) as turbine_id",
        f"timestamp_seconds(1767225600 + id % {days} * 86400 + id div 1500 * 3600) as event_ts",
        "1.0d as wind_speed",
        "2.0d as wind_direction",
        "cast(id as double) as power_output_mw",
        "'f' as source_file",
    )
    expected = {tuple(r) for r in quality.dedup_readings(readings).collect()}
    kept = quality.dedup_by_day(readings)
    assert {tuple(r) for r in kept.collect()} == expected and kept.count() == len(expected) < days * 200
    placed = kept.selectExpr("spark_partition_id() as task", "date(event_ts) as day").collect()
    by_task = {}
    for r in placed:
        by_task.setdefault(r.task, []).append(r.day)
    assert all(found == sorted(found) for found in by_task.values())
    assert max(len({r.task for r in placed if r.day == day}) for day in {r.day for r in placed}) <= quality.DAY_GROUPS
