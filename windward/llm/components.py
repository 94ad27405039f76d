"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for linked ids.

    ``links`` has the columns ``a`` and ``b``. Links are rewired towards the
    smallest known neighbour, first from each id's larger neighbours, then from
    its smaller ones, until every id hangs on the root of its component. The
    number of links never grows and each id sends few rows, so a component of
    any size is spread over all tasks.
    """
    folder = run_folder(links.sparkSession, "components")
    edges = stage(
        links.filter("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        folder,
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        outward = (
            both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), "root").distinct()
        )
        least = outward.groupBy("a").agg(F.min("root").alias("least"))
        inward = outward.join(least, "a")
        edges = stage(
            inward.select("a", F.col("least").alias("b"))
            .unionByName(inward.select(F.col("root").alias("a"), F.col("least").alias("b")))
            .filter("a <> b")
            .distinct(),
            folder,
            "links",
        )
