"""Readers for the landing-zone tables stored as Parquet.

A data directory holds ``turbine_readings``, ``file_deliveries``,
``turbine_registry`` and ``turbine_models``, one Parquet dataset each.
Only the columns a caller selects are read: Catalyst prunes the scan and
pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS = "turbine_readings"
DELIVERIES = "file_deliveries"
REGISTRY = "turbine_registry"
MODELS = "turbine_models"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with ``power_output`` renamed ``power_output_mw``.

    Every other column is kept as delivered, including ``source_file`` and
    ``line_number``, the provenance of each line.
    """
    return readings_table(spark, data_dir).withColumnRenamed("power_output", "power_output_mw")


def readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERIES)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY)


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turbine model catalogue: a fixed handful of rows, safe to broadcast."""
    return F.broadcast(read_table(spark, data_dir, MODELS))
