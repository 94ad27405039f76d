import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from windward.functions import parse_event_time, trim_spaces
from windward.functions.time import bucket_start, utc_date
from windward.functions.values import finite_non_negative, guarded_zscore, non_negative, null_outside

ONE_AM = dt.datetime(2026, 1, 1, 1, 0)
MIDNIGHT = dt.datetime(2026, 1, 1, 0, 0)


def _parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r.t for r in df.select(parse_event_time("s").alias("t")).collect()]


@pytest.mark.parametrize(
    "text",
    [
        "2026-01-01T01:00:00Z",
        "2026-01-01T03:00:00+02:00",
        "2026-01-01 01:00:00",
        "2026-1-1 1:0:0",
        "  2026-01-01T01:00:00Z  ",
        "2025-12-31T20:00:00-05:00",
    ],
)
def test_iso_forms_parse_to_the_same_instant(spark, text):
    assert _parse(spark, [text]) == [ONE_AM]


def test_dates_and_years_parse_to_midnight(spark):
    assert _parse(spark, ["2026-01-01", "2026", "2026-01"]) == [MIDNIGHT] * 3


@pytest.mark.parametrize(
    "text",
    [
        "",
        "junk",
        "not-a-time",
        "2026-02-30T00:00:00Z",
        "01/02/2026 01:00",
        "20260101T010000Z",
        "1767229200",
        "2026-01-01T24:00:00Z",
        "01:00:00",
        "2026-01-01T01:00:00 UTC",
        "2026-01-01T01:00:00+0200",
        "NaN",
        None,
        "2026-01-0\x00\x00ERR",
    ],
)
def test_bad_text_gives_null_not_an_error(spark, text):
    assert _parse(spark, [text]) == [None]


def test_fractions_keep_microseconds(spark):
    out = _parse(spark, ["2026-01-01T05:00:19.594Z", "2026-01-01T05:00:19.1234567Z"])
    assert out == [dt.datetime(2026, 1, 1, 5, 0, 19, 594000), dt.datetime(2026, 1, 1, 5, 0, 19, 123456)]


def test_trim_removes_spaces_only(spark):
    df = spark.createDataFrame([(v,) for v in ["  T1 ", "\tT1", "T1 ", "   ", None]], "s string")
    out = [r.t for r in df.select(trim_spaces("s").alias("t")).collect()]
    assert out == ["T1", "\tT1", "T1 ", "", None]


def test_range_rules(spark):
    speeds = [-0.001, 0.0, 75.0, 75.001, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in speeds], "x double")
    out = [r.y for r in df.select(null_outside("x", 0.0, 75.0).alias("y")).collect()]
    assert out == [None, 0.0, 75.0, None, None, None]
    dirs = [-1.0, 0.0, 359.999, 360.0]
    df = spark.createDataFrame([(v,) for v in dirs], "x double")
    out = [r.y for r in df.select(null_outside("x", 0.0, 360.0, high_inclusive=False).alias("y")).collect()]
    assert out == [None, 0.0, 359.999, None]


def test_power_rules(spark):
    vals = [None, -0.001, 0.0, 1e6, float("nan"), float("inf"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in vals], "p double")
    plain = [r.k for r in df.select(non_negative("p").alias("k")).collect()]
    finite = [r.k for r in df.select(finite_non_negative("p").alias("k")).collect()]
    assert plain == [None, False, True, True, True, True, False]
    assert finite == [None, False, True, True, False, False, False]


def test_bucket_start_is_epoch_aligned(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 23, 59, 59, 999999),), (dt.datetime(2026, 1, 2),), (MIDNIGHT,)],
        "t timestamp",
    )
    out = df.select(bucket_start("t", 24).alias("d"), bucket_start("t", 5).alias("f")).collect()
    assert out[0].d == MIDNIGHT and out[1].d == dt.datetime(2026, 1, 2)
    assert out[2].f == dt.datetime(2025, 12, 31, 23, 0)


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1767229200,)], "s long").select(
            utc_date(F.timestamp_seconds("s")).alias("d")
        )
        assert df.first().d == dt.date(2026, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_guarded_zscore(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0, None), (1.0, 0.0, 0.0), (1.0, 0.0, 2.0), (1.0, 0.0, float("nan"))],
        "x double, m double, s double",
    )
    out = [r.z for r in df.select(guarded_zscore("x", "m", "s").alias("z")).collect()]
    assert out[:3] == [0.0, 0.0, 0.5] and math.isnan(out[3])
