import os

from pyspark.sql import functions as F

from windward.operators import quality
from windward.sources.synthetic import synthetic_readings


def test_rows_do_not_depend_on_partitioning(spark):
    a = synthetic_readings(spark, turbines=7, days=3, seed=5, partitions=1)
    b = synthetic_readings(spark, turbines=7, days=3, seed=5, partitions=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() > 0.9 * 7 * 72


def test_model_shape(spark):
    df = synthetic_readings(spark, turbines=15, days=20, seed=42)
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("wind_speed").alias("speed"),
        F.min("power_output").alias("pmin"),
        F.max("power_output").alias("pmax"),
        F.count_if(F.col("wind_speed").isNull()).alias("blank"),
    ).first()
    slots = 15 * 20 * 24
    assert 0.95 * slots < stats.n < 0.995 * slots
    assert 10.5 < stats.speed < 11.5
    assert stats.pmin >= 0 and stats.pmax <= 8.6
    assert 0 < stats.blank < 0.03 * stats.n
