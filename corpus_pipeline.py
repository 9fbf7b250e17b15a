"""Clean a corpus of documents and pack it into training sequences.

Five stages, each over everything its predecessor kept: drop documents whose
language is not recognised, drop lines that many documents repeat, keep one of
each group of near copies, drop documents that contain benchmark items, and pack the
rest.  Each stage's output is stored and read back before the next one
starts, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.benchmark_leaks import drop_leaks
from bazaar.llm.languages import fit_languages, identify_languages
from bazaar.llm.line_copies import drop_repeated_lines
from bazaar.llm.near_copies import drop_near_copies
from bazaar.llm.packing import pack_documents
from bazaar.settings import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language the identifier accepts."""
    return identify_languages(docs, fit_languages(docs)).where(F.col("accepted")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    cleaned = drop_repeated_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_copies", without_near_copies),
    ("benchmark_decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
