"""Partition-level table maintenance: read-if-present, staged partition rewrite.

Incremental jobs never rewrite a whole table. They compute the new content
of the affected partitions, stage it in a fresh folder (which also cuts
the lineage, so a lost executor recomputes from the staged files), and then
replace just those partitions with dynamic partition overwrite. Replaying
the same step writes the same partitions again, so a retried step after a
failure leaves no duplicates.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``, or an empty frame if
    nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stage(df: DataFrame, root: str, label: str) -> DataFrame:
    """Write ``df`` to a fresh staging folder under ``root`` and read it back."""
    path = f"{root.rstrip('/')}/_staging/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition: str, gather: bool = True) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Rows are gathered by partition first, or every task would write a small file for
    every partition. Rows of few partitions, or in their order, need no such shuffle.
    """
    (
        (df.hint("rebalance", partition) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def clear_partitions(spark: SparkSession, path: str, partition: str, schema: StructType, values) -> None:
    """Replace partitions of ``path`` by empty ones.

    Dynamic overwrite leaves partitions alone that the new data lacks, so a
    rewrite that takes the last row of one has to name it here.
    """
    fields = [f for f in schema if f.name != partition]
    for value in values:
        spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(
            f"{path}/{partition}={value}"
        )


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
