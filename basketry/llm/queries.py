"""Jobs over a folder of text tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    attention_lm,
    credentials,
    decontamination,
    divergence,
    exact_dedup,
    language_id,
    main_text,
    packing,
    repeated_strings,
    simhash,
    token_counts,
    token_store,
)
from basketry.llm.common import shared_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(parts: int) -> Column:
    """A document's fold, 0 to ``parts`` - 1, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and linked credential parts in every document."""
    return credentials.find_secrets(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the latest document of each group stays."""
    return exact_dedup.copy_groups(documents(spark, data_dir), keep="largest")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as compressed blocks and reads every document back from them."""
    path = shared_folder(spark, "tokens")
    token_store.write_tokens(documents(spark, data_dir), path, end_id=1)
    return token_store.read_tokens(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), end_id=2, capacity=4096)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fold."""
    docs, held_out = documents(spark, data_dir), fold(4) == 2
    trees = language_id.learn_languages(docs.where(~held_out))
    return language_id.predict_language(docs, trees, "text", F.col("doc_id"), held_out.alias("held_out"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir), radius=3, width=3, seed=42)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also an edited one, with the item."""
    return decontamination.find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by the attention model and by word counts; one fold in seven is held out."""
    return attention_lm.score_texts(documents(spark, data_dir), fold(7) == 2)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return main_text.extract_main_text(pages, "html", F.col("page_id"), F.col("url"))


def long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once."""
    return repeated_strings.remove_repeats(documents(spark, data_dir)).drop("kept")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.count_tokens(documents(spark, data_dir), limit=512)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the typical terms of each."""
    return divergence.source_divergence(documents(spark, data_dir))
