import os

from pyspark.sql import functions as F

from rows import raw
from windward.plans import core, fleet

NAN = float("nan")


def _landing(spark, folder, rows):
    df = raw(spark, rows).withColumnRenamed("power_output_mw", "power_output")
    df.write.mode("overwrite").parquet(os.path.join(folder, "turbine_readings.parquet"))
    return folder


def test_conflicting_copies_treat_null_and_nan_like_values(spark, scratch):
    rows = [
        ("2026-01-01T00:00:00Z", "A", NAN, 1.0, 1.0),
        ("2026-01-01T00:00:00Z", "A", NAN, 1.0, 1.0),
        ("2026-01-01T01:00:00Z", "B", None, 1.0, 1.0),
        ("2026-01-01T01:00:00Z", "B", 2.0, 1.0, 1.0),
        ("2026-01-01T02:00:00Z", "C", 2.0, 1.0, 1.0),
        ("2026-01-01T02:00:00+00:00", "C", 2.0, 1.0, 1.0),
        ("2026-01-01T03:00:00Z", "D", 2.0, 1.0, NAN),
        ("2026-01-01T03:00:00Z", "D", 2.0, 1.0, 5.0),
        ("2026-01-01T04:00:00Z", "E", 2.0, 1.0, 5.0),
    ]
    folder = _landing(spark, scratch, rows)
    out = {r.turbine_id: (r.copies, r.conflicting) for r in fleet.duplicate_key_report(spark, folder).collect()}
    assert out == {"A": (2, False), "B": (2, True), "C": (2, False), "D": (2, True)}


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_readings_are_shuffled_once_to_find_copies(spark, scratch):
    folder = _landing(spark, scratch, [("2026-01-01T00:00:00Z", "A", 1.0, 1.0, 1.0)] * 2)
    report = fleet.duplicate_key_report(spark, folder)
    assert _shuffles(report) == 1
    assert [tuple(r)[2:] for r in report.collect()] == [(2, 1, False)]


def test_lines_are_not_shuffled_again_for_turbines_without_wind(spark, scratch):
    rows = [("2026-01-01T00:00:00Z", "A", 1.0, None, 1.0), ("2026-01-01T00:00:00Z", "B", 1.0, 1.0, 1.0)]
    folder = _landing(spark, scratch, rows)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    try:
        rejected = fleet.quarantine_frame(spark, folder)
        assert "SortMergeJoin" not in rejected._jdf.queryExecution().executedPlan().toString()
        assert [(r.turbine_id, r.reason) for r in rejected.collect()] == [("A", "no_wind")]
    finally:
        spark.conf.set(limit, before)


def test_quarantine_and_cleaned_rows_add_up(spark, data_root):
    data = os.path.join(data_root, "odd")
    quarantined = fleet.quarantine_frame(spark, data).count()
    cleaned = core.cleaned_measurements(spark, data).count()
    total = spark.read.parquet(f"{data}/turbine_readings.parquet").count()
    assert quarantined + cleaned == total


def test_quality_report_counts_every_line_once(spark, data_root):
    data = os.path.join(data_root, "odd")
    report = fleet.data_quality_report(spark, data)
    sums = report.agg(
        F.sum("lines").alias("lines"),
        F.sum(F.col("bad_time") + F.col("bad_id") + F.col("duplicate") + F.col("bad_power") + F.col("kept")).alias("parts"),
    ).first()
    assert sums.lines == sums.parts == spark.read.parquet(f"{data}/turbine_readings.parquet").count()


def test_delivery_latency_counts_first_landings_and_redeliveries(spark, scratch):
    import datetime as dt

    # made-up delivery records for three files, one delivered twice
    rows = [
        ("file:/land/2026-01-01/a.csv", dt.datetime(2026, 1, 2, 2), 10, 100, "gw-1"),
        ("file:/land/2026-01-01/b.csv", dt.datetime(2026, 1, 2, 6), 10, 100, "gw-1"),
        ("file:/land/2026-01-01/b.csv", dt.datetime(2026, 1, 9, 6), 10, 100, "gw-1"),
        ("file:/land/2026-01-02/c.csv", dt.datetime(2026, 1, 3, 1), 10, 100, "gw-2"),
    ]
    spark.createDataFrame(
        rows, "source_file string, landed_at timestamp, line_count long, byte_size long, gateway string"
    ).write.mode("overwrite").parquet(os.path.join(scratch, "file_deliveries.parquet"))
    out = {
        (r.gateway, r.landing_day.isoformat()): (r.files, r.redeliveries, r.median_latency_hours, r.max_latency_hours)
        for r in fleet.delivery_latency_report(spark, scratch).collect()
    }
    assert out == {
        ("gw-1", "2026-01-02"): (2, 0, 2.0, 6.0),
        ("gw-1", "2026-01-09"): (0, 1, None, None),
        ("gw-2", "2026-01-03"): (1, 0, 1.0, 1.0),
    }
