"""Clean a corpus and pack it for training: each stage reads what the one before it kept.

A stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes each
stage's rows to the shared folder and hands them to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontaminate, lines, quality, simhash
from orderflow.llm.queries import pack_documents
from orderflow.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts go; repeated rows share their verdict."""
    verdicts = quality.quality_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(verdicts.filter("kept").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand elsewhere before; one that loses all its words goes.

    Null and empty texts lose nothing and stay. Of repeated lines the first occurrence stays.
    """
    whole = F.col("n_removed_lines") == 0
    changed = lines.remove_repeated_lines(docs).filter(whole | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(whole, F.col("n_chars")).otherwise(F.length("text")))
    return changed.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate component; all null and empty texts are one component."""
    found = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return docs.join(found.filter(F.col("doc_id") == F.col("component_id")).select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark passage; null and empty texts contain none."""
    found = decontaminate.find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.filter(F.size("spans") == 0).select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences; a null or empty text is one piece of one id."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
