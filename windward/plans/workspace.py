"""Shared scratch space for jobs that store intermediate or output tables.

Jobs that must write (published tables, checkpoints of iterative steps,
streaming state) place their files under the folder the cluster names in
``spark.checkpoint.dir``: a folder every executor can reach. Each run takes
a fresh uniquely named subfolder, so concurrent or repeated runs never
share or delete each other's files.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if it is missing.

    A cluster must name a shared folder. Only a local session without one
    gets a private temporary folder, which is what tests run with.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="windward-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of one job under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/windward/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Change one of the session's settings and restore it afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if previous is None else spark.conf.set(key, previous)


def folders_listed_together(spark: SparkSession):
    """Tables opened inside have their folders listed by a few tasks for each core.

    By default Spark starts a task for every folder (up to 10,000), which takes longer
    than listing it.
    """
    tasks = 4 * spark.sparkContext.defaultParallelism
    return setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))


@contextlib.contextmanager
def session_zone(spark: SparkSession, zone: str):
    """Build plans under ``zone`` and restore the caller's zone afterwards.

    Spark resolves the zone of time expressions when a DataFrame is
    analysed, which happens as it is defined, so plans built inside this
    block keep the zone when they run later.
    """
    with setting(spark, "spark.sql.session.timeZone", zone):
        yield
