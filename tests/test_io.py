import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rows import raw
from windward.operators import quality
from windward.plans.workspace import folders_listed_together
from windward.sources import csv_ingest
from windward.sources.csv_ingest import header_report, read_raw, scan_raw_csv

HEADER = "timestamp,turbine_id,wind_speed,wind_direction,power_output\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_binds_by_position_and_nulls_bad_fields(spark, scratch):
    _write(
        scratch,
        "a.csv",
        HEADER
        + "2026-01-01T00:00:00Z,T01,abc,10,1.5\n"
        + "2026-01-01T01:00:00Z,T01,5,10\n"
        + "2026-01-01T02:00:00Z,T01,5,10,2.5,extra\n"
        + "\n"
        + "2026-01-01T03:00:00Z, T02 ,NaN,Infinity,-1\n",
    )
    rows = scan_raw_csv(spark, f"{scratch}/*.csv").orderBy("timestamp").collect()
    assert len(rows) == 4
    assert rows[0].wind_speed is None and rows[0].power_output_mw == 1.5
    assert rows[1].power_output_mw is None
    assert rows[2].power_output_mw == 2.5
    assert rows[3].turbine_id == " T02 " and rows[3].wind_direction == float("inf")


def test_csv_path_matching_nothing_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        scan_raw_csv(spark, f"{scratch}/none/*.csv").collect()


def test_header_check(spark, scratch):
    _write(scratch, "good.csv", HEADER + "2026-01-01T00:00:00Z,T01,5,10,1\n")
    _write(
        scratch,
        "swapped.csv",
        "timestamp,turbine_id,wind_direction,wind_speed,power_output\n2026-01-01T00:00:00Z,T01,10,5,1\n",
    )
    report = {os.path.basename(r.source_file): r.header_ok for r in header_report(spark, f"{scratch}/*.csv").collect()}
    assert report == {"good.csv": True, "swapped.csv": False}
    loose = scan_raw_csv(spark, f"{scratch}/*.csv").where(F.col("wind_speed") == 10).count()
    assert loose == 1
    with pytest.raises(Exception):
        scan_raw_csv(spark, f"{scratch}/swapped.csv", check_header=True).collect()


def test_folders_of_small_files_give_the_same_rows_without_a_list_of_files(spark, scratch, monkeypatch):
    # Deliberately malformed lines, made up for this test.
    odd = "\n\r\n,,,,\n x ,\"a,b\",1e3,-Infinity,NaN,extra\r2026,T1,abc,5\n   \n\"open,1,2,3\n\u00e9, ,\t7,8,9\"\n\"\",\"\",1,2,3"
    texts = {"a b.csv": HEADER + odd, "empty.csv": "", "head.csv": HEADER, "late.csv": "\n \n" + HEADER + "t,T2,1,2,3\n",
             "marked.csv": "\ufeff" + HEADER + "u,T3,1,2,3", ".hidden.csv": HEADER + "v,T4,1,2,3", "long.csv": HEADER + "w,T5,1,2,3\n" * 99,
             "other.txt": HEADER + "y,T6,1,2,3\n"}
    for day in ("d1", "d2"):
        for name, text in texts.items():
            _write(os.path.join(scratch, day), name, text)
    monkeypatch.setattr(csv_ingest, "SMALL_FILE_BYTES", 500)

    def rows(df):
        return sorted(map(repr, df.drop("ingested_at").collect()))

    listed = read_raw(spark, f"file:{scratch}/*")
    whole = read_raw(spark, f"{scratch}/*")  # without a scheme: Spark's file source
    assert rows(listed) == rows(whole) and len(rows(whole)) > 200
    # Only files that are too large to be read whole are listed by name.
    assert {os.path.basename(f) for f in listed.inputFiles()} >= {"long.csv"}
    assert "a%20b.csv" not in {os.path.basename(f) for f in listed.inputFiles()}
    assert rows(scan_raw_csv(spark, f"file:{scratch}/d1")) == rows(scan_raw_csv(spark, f"{scratch}/d1"))
    assert rows(header_report(spark, f"file:{scratch}/*")) == rows(header_report(spark, f"{scratch}/*"))
    for name in ("a b.csv", "empty.csv", "late.csv", "marked.csv"):
        _write(os.path.join(scratch, "kept"), name, texts[name])
    assert rows(header_report(spark, f"file:{scratch}/kept")) == rows(header_report(spark, f"{scratch}/kept"))


def test_provenance_and_single_stamp(spark, scratch):
    for d in ("2026-01-01", "2026-01-02"):
        _write(os.path.join(scratch, d), "grp-1.csv", HEADER + "2026-01-01T00:00:00Z,T01,5,10,1\n")
    df = read_raw(spark, f"{scratch}/*/*.csv")
    rows = df.collect()
    assert sorted(r.source_file.split("/")[-2] for r in rows) == ["2026-01-01", "2026-01-02"]
    assert all(r.source_file.startswith("file:") for r in rows)
    assert df.select(F.count_distinct("ingested_at")).first()[0] == 1


def _landing(spark, folder, rows):
    df = raw(spark, rows).withColumnRenamed("power_output_mw", "power_output").drop("line_number")
    df.write.mode("overwrite").parquet(os.path.join(folder, "turbine_readings.parquet"))


def test_lines_and_times_are_parsed_once(spark, scratch, capsys):
    with open(f"{scratch}/day.csv", "w") as file:
        file.write("timestamp,turbine_id,wind_speed,wind_direction,power_output\n2026-01-05, A,7,x,3\nno time,B,1,1,1\n")
    keyed = quality.keep_valid_keys(quality.parse_keys(read_raw(spark, f"file:{scratch}")))
    row = keyed.first()
    assert (row.turbine_id, row.wind_speed, row.wind_direction, row.power_output_mw) == ("A", 7.0, None, 3.0)
    assert keyed.count() == 1
    capsys.readouterr()
    keyed.explain()
    plan = capsys.readouterr().out
    # Columns and filters must not repeat the expressions that make them.
    assert plan.count("from_csv(") == 1
    assert plan.count("RLIKE(timestamp") == 1


def test_folders_are_listed_by_few_tasks(spark, scratch):
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key, None)
    spark.range(40).selectExpr("id", "id as shard").write.partitionBy("shard").csv(f"{scratch}/shards")
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    try:
        with folders_listed_together(spark):
            table = spark.read.schema("id long, shard long").csv(f"{scratch}/shards")
        tracker = context.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("listing")]
        tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 4 * context.defaultParallelism < 40
    assert table.where("id = shard").count() == 40
    assert spark.conf.get(key, None) == before
