"""Small hand-built inputs shared by the tests."""

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("turbine_id", T.StringType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.DoubleType()),
        T.StructField("power_output_mw", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
    ]
)

STD_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.DoubleType()),
        T.StructField("power_output_mw", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SUMMARY_MIN_SCHEMA = T.StructType(
    [
        T.StructField("turbine_id", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("avg_power_mw", T.DoubleType()),
    ]
)


def ts(h, m=0, s=0, day=1):
    return dt.datetime(2026, 1, day, h, m, s)


def raw(spark, rows):
    """Rows of (timestamp, id, speed, direction, power[, file, line])."""
    full = []
    for i, r in enumerate(rows):
        r = tuple(r)
        if len(r) == 5:
            r = r + ("file:/land/2026-01-01/a.csv", i + 2)
        full.append(r)
    return spark.createDataFrame(full, RAW_SCHEMA)


def std(spark, rows):
    """Rows of (id, event_ts, speed, direction, power[, file])."""
    full = [tuple(r) + (("f",) if len(r) == 5 else ()) for r in rows]
    return spark.createDataFrame(full, STD_SCHEMA)


def fleet(spark, means, start=None):
    start = start or dt.datetime(2026, 1, 1)
    end = start + dt.timedelta(hours=24)
    return spark.createDataFrame(
        [(f"T{i + 1:02d}", start, end, float(m)) for i, m in enumerate(means)], SUMMARY_MIN_SCHEMA
    )
