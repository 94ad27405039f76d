import datetime as dt
import os
from windward.operators import peers, quality, rollup
from windward.sinks.partitions import overwrite_partitions


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "source_file string, landed_at timestamp")


def _batch_tables(df):
    cleaned = quality.clean_readings(df)
    summary = rollup.summarise(cleaned, 24)
    return summary, peers.identify_anomalies(summary)


def test_rows_of_one_partition_are_written_without_a_shuffle(spark, scratch):
    rows = spark.range(0, 30, 1, 3).selectExpr("id", "1 as day")
    overwrite_partitions(rows, f"{scratch}/table", "day", gather=False)
    overwrite_partitions(rows, f"{scratch}/table", "day", gather=False)
    stored = spark.read.parquet(f"{scratch}/table")
    assert len(stored.inputFiles()) == 3 and stored.count() == 30
