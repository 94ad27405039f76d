"""Mixing the documents of several sources in proportion to target weights.

The documents of a source are dealt into blocks. Its i-th block is released
when the weight has earned it, at i / w, and is due when the next one is
earned, at (i + 1) / w; of all released blocks, the one due first takes the next
slot. Under this schedule, known as Pfair, no source is ever a whole block
ahead of its weight or behind it, as long as all sources last.

Weights are taken exactly, so no error adds up however long the mixture is. The
order of the blocks is planned on the driver, from the weights and the sizes of
the sources, and stored piece by piece. Every document then finds its slot by its
place within its source.

Nothing is dropped or repeated: where a source ends, the others go on in the
same proportions. Within a source the order is by a hash of the id, which
shuffles it the same way on every run.

Defined results: documents without a source form a source of their own. A
source without a weight, or with a weight of 0 or less, follows after all
others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

#: Documents in a block, and blocks that are planned before they are stored.
BLOCK, PIECE = 64, 1_000_000
#: Documents of a source that are put in order together, about.
CHUNK = 20_000


def exact_shares(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Whole numbers in exactly the proportions of the weights above 0."""
    exact = {s: Fraction(w) for s, w in weights.items() if w > 0}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def schedule(
    shares: Mapping[str | None, int], blocks: Mapping[str | None, int]
) -> Iterator[tuple[str | None, int]]:
    """Source and number of each block, in the order of the mixture."""
    total = sum(shares.values())
    waiting = [(0, -(-total // n), i, s, 0) for i, (s, n) in enumerate(shares.items()) if blocks[s]]
    heapq.heapify(waiting)
    due: list[tuple] = []
    time = 0
    while waiting or due:
        if not due:  # only where a source has ended
            time = max(time, waiting[0][0])
        while waiting and waiting[0][0] <= time:
            _, deadline, i, source, block = heapq.heappop(waiting)
            heapq.heappush(due, (deadline, i, source, block))
        _, i, source, block = heapq.heappop(due)
        yield source, block
        time, block, n = time + 1, block + 1, shares[source]
        if block < blocks[source]:
            release, deadline = block * total // n, -(-(block + 1) * total // n)
            heapq.heappush(waiting, (release, deadline, i, source, block))


def stored_plan(
    spark: SparkSession, shares: Mapping[str | None, int], blocks: Mapping[str | None, int]
) -> DataFrame:
    """The schedule as ``key``, ``block`` and ``slot``, with few of its rows in memory at a time."""
    folder = run_folder(spark, "mixing")
    plan = spark.createDataFrame([], "key string, block long, slot long")
    steps = enumerate(schedule(shares, blocks))
    while piece := [("" if s is None else f"={s}", block, slot) for slot, (s, block) in islice(steps, PIECE)]:
        table = pa.table(dict(zip(plan.columns, map(pa.array, zip(*piece)))))
        plan = plan.unionByName(stage(spark.createDataFrame(table), folder, "plan"))
    return plan


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict[str | None, float]:
    """A weight for each source: its number of documents to a power below 1,
    which favours small sources."""
    return {r.source: r["count"] ** power for r in docs.groupBy("source").count().collect()}


def numbered_within_source(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``place`` from 0, with no source in one task.

    Ids are hashed into equal chunks. Counts per source and chunk tell where
    each chunk begins, and only the rows of a chunk are sorted together.
    """
    chunks = max(1, docs.count() // CHUNK)
    keyed = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.xxhash64("doc_id").alias("hash"),
    ).withColumn("chunk", F.pmod("hash", F.lit(chunks)))
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("key", "chunk").count()
    starts = counts.select("key", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = Window.partitionBy("key", "chunk").orderBy("hash", "doc_id")
    return (
        keyed.withColumn("number", F.row_number().over(own))
        .join(starts, ["key", "chunk"])
        .select("doc_id", "source", "key", (F.col("start") + F.col("number") - 1).alias("place"))
    )


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``slot`` and ``offset``: the order of the mixture.

    Documents in order of ``slot`` and then ``offset`` are the mixture. Documents
    outside the weights have no slot and come last.
    """
    shares = exact_shares(tempered_weights(docs) if weights is None else weights)
    counts = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    blocks = {s: -(-counts.get(s, 0) // BLOCK) for s in shares}
    plan = stored_plan(docs.sparkSession, shares, blocks)
    placed = numbered_within_source(docs).withColumn("block", F.floor(F.col("place") / BLOCK))
    offset = F.when(F.col("slot").isNotNull(), F.col("place") % BLOCK).otherwise(F.col("place"))
    return placed.join(plan, ["key", "block"], "left").select(
        "doc_id", "source", "slot", offset.alias("offset")
    )


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """``docs`` sorted into the mixture, columns unchanged."""
    order = stage(mix_sources(docs, weights), run_folder(docs.sparkSession, "mixing"), "order")
    order = order.select("doc_id", F.col("slot").alias("_slot"), F.col("offset").alias("_offset"))
    mixed = docs.join(order, "doc_id").orderBy(F.asc_nulls_last("_slot"), "_offset", "doc_id")
    return mixed.select(docs.columns)
