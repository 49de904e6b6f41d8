"""The operators applied to whole tables: each takes (spark, folder) and reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontaminate, exact_copies, html_text, language, lines, packing, phrases, quality, ranked_search, repeated_bytes, simhash
from orderflow.llm.storage import stored

TOKENIZER_FILE = "word_bpe_49k.json"
TEST_REMAINDER = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated strings of 400 bytes."""
    found = repeated_bytes.remove_repeats(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures, likelihood-ratio score and verdict of each document."""
    found = quality.quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "score")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of each document's tokens in sequences of 2,048."""
    return pack_documents(_table(spark, folder, "documents"), tokenizers)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``; ``tokenizers`` is the folder of tokenizer files, by default $TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack(stored(packing.token_pieces(docs, path), "token-pieces"), ["doc_id", "piece"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of each document without lines that stand, exactly or nearly, elsewhere before."""
    return lines.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_removed_lines")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    found = html_text.extract_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How far benchmark passages cover each document."""
    found = decontaminate.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == TEST_REMAINDER, F.lit(False))
    model = language.fit(docs.filter(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal texts, with the SHA-256 of each text."""
    digest = {"text_sha256": F.sha2("text", 256)}
    return exact_copies.mark_copies(_table(spark, folder, "documents"), carry=digest)


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by a lexical score."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.collocations(_table(spark, folder, "documents"))
