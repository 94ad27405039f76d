"""Recall of deliveries: withdraw files from the stored tables of the daily job.

The cleaned readings, the daily summary and the fleet scores are stored by UTC day.
Withdrawing a file can change more than its own lines: another copy of a reading
comes to count, and the turbine's median wind, which fills gaps on any day, moves.
So all readings of the turbines in the withdrawn files are cleaned again, and the
days on which a row of theirs differs are replaced in all three tables.

The cleaned readings are written last. They show which days are left to do when a
recall stopped halfway and is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.functions.values import trim_spaces
from windward.operators import peers, quality, rollup
from windward.plans.core import CLEANED_COLUMNS, staged_clean
from windward.plans.incremental import first_deliveries
from windward.plans.workspace import run_folder, session_zone
from windward.sinks.partitions import clear_partitions, overwrite_partitions, stage
from windward.sources import tables

KEY, DAY = "turbine_id", "event_date"
CLEANED, SUMMARY, ANOMALIES = "cleaned_measurements", "turbine_summary", "turbine_anomalies"


def clean(spark: SparkSession, readings: DataFrame) -> DataFrame:
    """Cleaned readings with exact medians, which do not depend on how rows are dealt."""
    cleaned = staged_clean(spark, readings.drop("line_number"), exact_median=True)
    return cleaned.withColumn(DAY, F.to_date(quality.TIME)).select(*CLEANED_COLUMNS)


def store_days(spark: SparkSession, cleaned: DataFrame, root: str, emptied: list | None = None) -> None:
    """Replace the days of ``cleaned``, which holds all their readings, in the three
    tables. The days ``emptied`` have no readings any more."""
    summary = stage(rollup.summarise(cleaned, 24), run_folder(spark, "days"), "summary")
    scored = peers.identify_anomalies(summary, broadcast_max_rows=peers.MAX_BROADCAST_GROUPS)
    for rows, name, day in (
        (scored, ANOMALIES, "period_date"),
        (summary, SUMMARY, "period_date"),
        (cleaned, CLEANED, DAY),
    ):
        clear_partitions(spark, f"{root}/{name}", day, rows.schema, emptied or [])
        overwrite_partitions(rows, f"{root}/{name}", day)


def day_figures(cleaned: DataFrame, side: str) -> DataFrame:
    """Per turbine and day the number and mean power of its readings, with marks that
    change with any reading's power and with any value. Rounding leaves them alone."""
    return cleaned.groupBy(KEY, DAY).agg(
        F.count("*").alias(f"readings_{side}"),
        F.avg(quality.POWER).alias(f"avg_power_{side}_mw"),
        F.bit_xor(F.xxhash64(quality.TIME, quality.POWER)).alias(f"powers_{side}"),
        F.bit_xor(F.xxhash64(*CLEANED_COLUMNS)).alias(f"rows_{side}"),
    )


def withdraw_files(spark: SparkSession, readings: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Withdraw ``files`` (``source_file``) from the tables under ``root``.

    ``readings`` holds all raw lines with the time ``ingested_at``, those of ``files``
    included. Returns the turbines' days on which a reading disappears or changes its
    power, with figures from before and after. Repeating a recall changes nothing and
    returns no rows; after a stop it goes on with the days that are left.
    """
    work = run_folder(spark, "recall")
    withdrawn = readings.join(files, "source_file", "left_semi")
    turbines = stage(quality.keep_valid_keys(quality.parse_keys(withdrawn)).select(KEY).distinct(), work, "turbines")
    rest = readings.join(files, "source_file", "left_anti").withColumn(KEY, trim_spaces(KEY))
    own = clean(spark, rest.join(turbines, KEY, "left_semi"))
    stored = spark.read.schema(own.schema).parquet(f"{root}/{CLEANED}").select(*CLEANED_COLUMNS)

    before = day_figures(stored.join(turbines, KEY, "left_semi"), "before")
    both = before.join(day_figures(own, "after"), [KEY, DAY], "full_outer")
    changed = stage(both.where("not rows_before <=> rows_after"), work, "changed")
    days = [r[0] for r in changed.select(DAY).distinct().collect()]
    if days:
        of_days = F.col(DAY).isin(days)
        others = stored.where(of_days).join(turbines, KEY, "left_anti")
        cleaned = stage(others.unionByName(own.where(of_days)), work, "cleaned")
        left = {r[0] for r in cleaned.select(DAY).distinct().collect()}
        store_days(spark, cleaned, root, [day for day in days if day not in left])
    return changed.where("readings_before > 0 and not powers_before <=> powers_after").select(
        KEY,
        F.col(DAY).alias("day"),
        "readings_before",
        F.coalesce("readings_after", F.lit(0)).cast("long").alias("readings_after"),
        "avg_power_before_mw",
        "avg_power_after_mw",
    )


def delivered_only_by(deliveries: DataFrame, gateway: str) -> DataFrame:
    """Files that no other gateway delivered as well."""
    return deliveries.groupBy("source_file").agg(F.every(F.col("gateway") == gateway).alias("only")).where(
        "only"
    ).select("source_file")


def delivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of all delivered files, taken in when their file first landed."""
    landed = first_deliveries(tables.deliveries(spark, data_dir))
    return tables.raw_readings(spark, data_dir).join(
        landed.select("source_file", F.col("landed_at").alias("ingested_at")), "source_file"
    )


FAULTY_GATEWAY = "gw-00-07"


def delivery_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily job's tables, then withdraw what one gateway delivered; returns
    the turbines' days that change."""
    with session_zone(spark, "UTC"):
        root = run_folder(spark, "recall-tables")
        readings = delivered_readings(spark, data_dir)
        store_days(spark, clean(spark, readings), root)
        files = delivered_only_by(tables.deliveries(spark, data_dir), FAULTY_GATEWAY)
        return withdraw_files(spark, readings, files, root)
