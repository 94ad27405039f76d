import os

import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from compare import compare, duck
from rows import raw
from windward.plans import recall, recall_sql
from windward.sources import tables

TABLES = (recall.CLEANED, recall.SUMMARY, recall.ANOMALIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changed_days_match_reference_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    found = recall.delivery_recall(spark, data)
    assert compare(found, duck(data), recall_sql.RECALLED_DAYS_SQL) == []


def contents(spark, root):
    """The rows of all three tables. Sums may be added up in another order."""
    found = []
    for name in TABLES:
        table = spark.read.parquet(f"{root}/{name}").toPandas()
        keys = [c for c in ("turbine_id", "event_ts", "period_start") if c in table]
        found.append(table.sort_values(keys, ignore_index=True).sort_index(axis=1))
    return found


def alike(found, expected):
    for one, other in zip(found, expected, strict=True):
        assert_frame_equal(one, other, rtol=1e-9, atol=1e-9)
    return True


def test_recalled_tables_equal_a_rebuild_also_after_a_stop(spark, data_root, scratch, monkeypatch):
    data = os.path.join(data_root, "odd")
    readings = recall.delivered_readings(spark, data)
    gateway = tables.deliveries(spark, data).groupBy("gateway").count().orderBy(F.desc("count")).first().gateway
    files = recall.delivered_only_by(tables.deliveries(spark, data), gateway)
    recall.store_days(spark, recall.clean(spark, readings), f"{scratch}/stored")
    left = readings.join(files, "source_file", "left_anti")
    recall.store_days(spark, recall.clean(spark, left), f"{scratch}/rebuilt")
    rebuilt = contents(spark, f"{scratch}/rebuilt")
    assert len(contents(spark, f"{scratch}/stored")[0]) > len(rebuilt[0])

    write = recall.overwrite_partitions

    def stop_before_cleaned(rows, path, day):
        if path.endswith(recall.CLEANED):
            raise InterruptedError
        write(rows, path, day)

    monkeypatch.setattr(recall, "overwrite_partitions", stop_before_cleaned)
    with pytest.raises(InterruptedError):
        recall.withdraw_files(spark, readings, files, f"{scratch}/stored")
    monkeypatch.setattr(recall, "overwrite_partitions", write)

    assert not recall.withdraw_files(spark, readings, files, f"{scratch}/stored").isEmpty()
    assert alike(contents(spark, f"{scratch}/stored"), rebuilt)
    assert recall.withdraw_files(spark, readings, files, f"{scratch}/stored").isEmpty()
    assert alike(contents(spark, f"{scratch}/stored"), rebuilt)


def test_days_without_any_readings_left_are_emptied(spark, scratch):
    sent = [
        ("2026-01-01T05:00:00Z", "A", 5.0, 10.0, 1.0, "first.csv", 2),
        ("2026-01-02T05:00:00Z", "A", 5.0, 10.0, 3.0, "second.csv", 2),
        ("2026-01-01T05:00:00Z", "A", 5.0, 10.0, 0.5, "second.csv", 3),
    ]
    readings = raw(spark, sent).withColumn("ingested_at", F.lit("2026-01-03").cast("timestamp"))
    recall.store_days(spark, recall.clean(spark, readings), scratch)
    files = spark.createDataFrame([("second.csv",)], "source_file string")
    changed = sorted(map(tuple, recall.withdraw_files(spark, readings, files, scratch).drop("day").collect()))
    assert changed == [("A", 1, 0, 3.0, None), ("A", 1, 1, 0.5, 1.0)]
    assert [len(table) for table in contents(spark, scratch)] == [1, 1, 1]
    assert recall.withdraw_files(spark, readings, files, scratch).isEmpty()
