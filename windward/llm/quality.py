"""Quality classifier: boosted trees over statistics of each whole document.

The statistics describe form, not meaning: lengths, shares of character
classes, repeated words and lines. They are computed once per document and
stored; training and scoring read the small stored table.

Defined results: a NULL text counts as empty, and an empty text has a score
like any other. A label that is NULL, or belongs to no document, is ignored.
Without usable labels every score is 0.5.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from windward.llm import boosted_trees
from windward.llm.sampling import bounded_sample
from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

#: Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 40_000

#: A document is kept from this score on.
KEEP_FROM = 0.3

#: Character classes whose share of a text's bytes is a statistic.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"",
    b"!?",
    b"#$%&*+=@^_~\\/",
    b"<>|[](){}",
    bytes(range(128, 256)),
)
_IN_CLASS = np.array([[b in c for c in CLASSES] for b in range(256)], float)


def statistics(text: str) -> list[float]:
    """Numbers that describe the form of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    classes = np.bincount(data, minlength=256) @ _IN_CLASS / max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line]
    return [
        *classes.tolist(),
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / n,
        len(counts) / n,
        len(counts) / n**0.7,
        max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, counts)) / max(1, len(counts)),
        sum(map(str.isalpha, counts)) / max(1, len(counts)),
        len(set(lines)) / max(1, len(lines)),
        len(words) / max(1, len(lines)),
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([statistics(t or "") for t in texts.to_pylist()], pa.list_(pa.float64()))


def in_fold(key: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by the CRC-32 of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality``. Documents of the first of five
    folds are held out: their labels are never learnt from.
    """
    spark = docs.sparkSession
    described = stage(
        docs.select(
            "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), text_statistics("text").alias("x")
        ),
        run_folder(spark, "quality"),
        "statistics",
    )
    usable = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    learnt = bounded_sample(
        described.filter("not held_out").join(usable, "doc_id"), "doc_id", TRAINING_ROWS
    ).toPandas()
    width = len(statistics(""))
    x = np.stack(learnt["x"]) if len(learnt) else np.empty((0, width))
    model = boosted_trees.fit(x, learnt["quality"].to_numpy(float))

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.predict(rows.flatten().to_numpy().reshape(-1, width)))

    scored = described.select("doc_id", "held_out", score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, columns unchanged."""
    good = score_quality(docs, labels).filter("predicted = 1").select("doc_id")
    return docs.join(good, "doc_id", "left_semi")
