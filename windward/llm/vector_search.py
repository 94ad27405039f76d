"""Exact top-k search by inner product over a distributed forest of M-trees.

Every vector goes to the nearest of a few pivots, and the vectors of a pivot
form one tree, or several if they are many. A query first searches one tree of
its own pivot. Its k-th score so far, with the trees' covering radii, then rules
out whole trees; the others are searched with that score as the limit. A task
holds one tree and one block of queries, both of bounded size.

Defined results: vectors that are NULL or hold a NULL, NaN or infinite component
take no part, neither as queries nor as candidates. Vectors are compared as far
as both go; the shorter counts as filled up with zeros. Ties go to the smaller
id. With fewer than k candidates, all are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windward.llm.metric_tree import MetricTree
from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

#: Vectors in a tree and queries in a block, about, and pivots at most.
TREE_SIZE, QUERY_BLOCK, PIVOTS = 8_000, 4_000, 256


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale``, rounded down."""
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(F.col("embedding").isNotNull() & finite).select(
        "vec_id", whole.alias("v")
    )


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    rows = column.to_pylist()
    return np.array([r + [0] * (width - len(r)) for r in rows], np.int64).reshape(-1, width)


def search(trees: DataFrame, queries: DataFrame, k: int, width: int, longest: float) -> DataFrame:
    """The best candidates that each query has in each tree it was sent to.

    ``trees`` has ``tree``, ``vec_id`` and ``v``; ``queries`` has ``tree``,
    ``query_id``, ``q`` and ``least``, a score that results should reach.
    """
    blocks = max(1, -(-queries.select("query_id").distinct().count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    asked_for = queries.select("tree", block.alias("asking")).distinct()

    def run(members: pa.Table, asked: pa.Table) -> pa.Table:
        rows = []
        if members.num_rows and asked.num_rows:
            tree = MetricTree(
                members["vec_id"].to_numpy(), matrix(members["v"], width), longest
            )
            for query, q, least in zip(
                asked["query_id"].to_pylist(), matrix(asked["q"], width), asked["least"].to_pylist()
            ):
                limit = -np.inf if least is None else least
                rows += [(query, i, s) for s, i in tree.search(q, query, k, limit)]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table(
            [pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"]
        )

    return (
        trees.join(asked_for, "tree")
        .groupBy("tree", "asking")
        .cogroup(queries.withColumn("block", block).groupBy("tree", "block"))
        .applyInArrow(run, "query_id long, vec_id long, score long")
    )


def top_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both inputs come from ``whole_vectors``; a candidate with the query's own id
    is passed over.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    stored = stage(vectors.withColumn("square", square), folder, "whole")
    size = stored.agg(F.count("*"), F.max("square"), F.max(F.size("v"))).first()
    n, longest, width = size[0], size[1] or 0.0, size[2] or 1

    wanted = min(PIVOTS, max(1, n // TREE_SIZE))
    pivots = matrix(
        pa.array(
            [r.v for r in stored.orderBy(F.xxhash64("vec_id")).select("v").limit(wanted).collect()]
            or [[0]]
        ),
        width,
    ).astype(float)
    lifts = np.sqrt(np.maximum(0, longest - (pivots**2).sum(axis=1)))

    @F.arrow_udf("struct<pivot:int,away:double>")
    def nearest(rows: pa.Array) -> pa.Array:
        x = matrix(rows, width).astype(float)
        lift = np.sqrt(np.maximum(0, longest - (x**2).sum(axis=1)))
        squares = 2 * longest - 2 * (x @ pivots.T + np.outer(lift, lifts))
        at = squares.argmin(axis=1)
        away = np.sqrt(np.maximum(0, squares[np.arange(len(x)), at]))
        return pa.StructArray.from_arrays(
            [pa.array(at, pa.int32()), pa.array(away)], names=["pivot", "away"]
        )

    placed = stored.select("vec_id", "v", nearest.asNondeterministic()("v").alias("near"))
    placed = stage(placed.select("vec_id", "v", "near.*"), folder, "placed")
    cells = placed.groupBy("pivot").agg(F.count("*").alias("n"), F.max("away").alias("radius"))
    cells = {c.pivot: (-(-c.n // (2 * TREE_SIZE)), c.radius) for c in cells.collect()}
    parts = F.element_at(
        F.create_map(*(F.lit(x) for p, (n_parts, _) in cells.items() for x in (p, n_parts)))
        if cells
        else F.create_map(F.lit(0), F.lit(1)),
        F.col("pivot"),
    )
    tree = F.concat_ws("-", "pivot", F.pmod(F.xxhash64("vec_id"), parts))
    trees = placed.select(tree.alias("tree"), "vec_id", "v")

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    own = placed.select(F.col("vec_id").alias("query_id"), "pivot")
    home = asked.join(own, "query_id", "left").select(
        "query_id",
        "q",
        F.concat_ws("-", F.coalesce("pivot", F.lit(next(iter(cells), 0))), F.lit(0)).alias("tree"),
    )
    first = stage(
        search(trees, home.withColumn("least", F.lit(None).cast("long")), k, width, longest),
        folder,
        "first",
    )
    reached = first.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("low"))
    least = F.when(F.col("found") >= k, F.col("low"))

    @F.arrow_udf("array<string>")
    def open_trees(rows: pa.Array, limits: pa.Array, done: pa.Array) -> pa.Array:
        q = matrix(rows, width).astype(float)
        reach = (q**2).sum(axis=1) + longest
        away = np.sqrt(np.maximum(0, reach[:, None] - 2 * (q @ pivots.T)))
        low = limits.to_numpy(zero_copy_only=False).astype(float)
        limit = np.where(np.isnan(low), np.inf, np.sqrt(np.maximum(0, reach - 2 * np.nan_to_num(low))))
        slack = 1e-6 * (1 + np.sqrt(longest))
        return pa.array(
            [
                [
                    name
                    for pivot, (n_parts, radius) in cells.items()
                    if away[i, pivot] - radius <= limit[i] + slack
                    for name in (f"{pivot}-{p}" for p in range(n_parts))
                    if name != searched
                ]
                for i, searched in enumerate(done.to_pylist())
            ],
            pa.list_(pa.string()),
        )

    rest = home.join(reached, "query_id", "left").select(
        "query_id", "q", least.alias("least"), F.explode(open_trees("q", least, "tree")).alias("tree")
    )
    found = first.unionByName(search(trees, rest, k, width, longest))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
