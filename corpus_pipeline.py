"""From raw documents to a tokenised training corpus.

Low-quality documents go, one of each group of near copies stays, personal data
is masked, the sources are mixed by weight, and the texts are encoded. Every
stage is written as Parquet and read again, so a lost executor repeats part of
one stage only, and a stopped run leaves whole stages behind.
"""

from __future__ import annotations

import re
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windward.llm import mixing, near_duplicates, personal_data, quality
from windward.llm.byte_bpe import Tokenizer, vocabulary_path
from windward.plans.workspace import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, on 5-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts replaced by its kind."""
    return personal_data.redact(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the order of a mixture that favours small sources."""
    return mixing.in_mixed_order(docs)


def with_position(docs: DataFrame) -> DataFrame:
    """``docs``, read from Parquet, with ``position``: the place of each row as written.

    Spark reads files back in another order than it wrote them. Their names and
    the places of rows within them tell the first one.
    """
    rows = docs.select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    sizes = {r["_file"]: r["count"] for r in rows.groupBy("_file").count().collect()}
    files = sorted(sizes, key=lambda name: (int(re.match(r"part-(\d+)", name)[1]), name))
    starts = list(zip(files, accumulate((sizes[f] for f in files), initial=0)))
    table = docs.sparkSession.createDataFrame(starts, "_file string, _start long")
    placed = rows.join(F.broadcast(table), "_file")
    return placed.select(*docs.columns, (F.col("_start") + F.col("_row")).alias("position"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in place of their texts, and their ``position`` in the mixture."""
    tokenizer = Tokenizer(spark, vocabulary_path())
    encoded = with_position(docs).withColumn("token_ids", tokenizer.encode("text")).drop("text", "n_chars")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_by_weight),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, step) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        step(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
