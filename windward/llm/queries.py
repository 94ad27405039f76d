"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windward.llm.byte_bpe import Tokenizer, token_digests, vocabulary_path
from windward.llm.collocations import collocations
from windward.llm.decontamination import contamination_digests
from windward.llm.fill_in_middle import digests, fill_in_middle
from windward.llm.language import identify_languages
from windward.llm.license_scan import scan_licenses
from windward.llm.mixing import mix_sources
from windward.llm.near_duplicates import near_duplicates
from windward.llm.personal_data import span_digests
from windward.llm.quality import score_quality
from windward.llm.vector_search import top_by_inner_product, whole_vectors


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids."""
    return token_digests(table(spark, sf_dir, "documents"), Tokenizer(spark, vocabulary_path()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    return score_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, on 4-word shingles."""
    return near_duplicates(table(spark, sf_dir, "documents"), words=4, percent=80)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a mixture that favours small sources."""
    return mix_sources(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled ones."""
    return identify_languages(table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return span_digests(table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector."""
    vectors = whole_vectors(table(spark, sf_dir, "embeddings"))
    return top_by_inner_product(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document mentions."""
    return scan_licenses(table(spark, sf_dir, "documents"))


def cut_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-middle text, cut between lines."""
    return digests(fill_in_middle(table(spark, sf_dir, "documents")))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stems from items of the benchmark."""
    return contamination_digests(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def corpus_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of each language."""
    return collocations(table(spark, sf_dir, "documents"))
