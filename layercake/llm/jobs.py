"""The text operators with production settings, each over its whole table in a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import (decontaminate, disclosure, divergence, packing, piece_counts, quality_ledger, resampling, shared,
                           simhash_trie, substring_factors, token_planes, warc_archives, whitening)
from layercake.llm.tokens import byte_tokenizer, default_tokenizer


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judges all documents by the standard policy, with the ledger's measurements and failure bits.

    Which words are abuse is learned from the documents labelled toxic.
    """
    docs = shared.documents(spark, source_dir)
    abuse = quality_ledger.abusive_words(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    ledger = quality_ledger.ledger(docs, abuse)
    base = quality_ledger.passes("base-1")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~base).alias("base_failed"), (base & quality_ledger.passes("standard-1")).alias("kept"),
                         "failures")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the token files of all documents and returns each document's place and checksum read back from them."""
    path = shared.new_folder(spark, "token-planes")
    token_planes.write(shared.documents(spark, source_dir), path, default_tokenizer(), end_id=2)
    return token_planes.read_documents(spark, path)


def personal_data_found(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and disclosing words in all documents: counts, and spans as kind:start:end."""
    found = disclosure.personal_data(shared.documents(spark, source_dir))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = (F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in disclosure.KINDS)
    patterns = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(joined(patterns), 256).alias("base_sha256"), joined("spans").alias("spans"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 4096 tokens."""
    return packing.pack(shared.documents(spark, source_dir), default_tokenizer(), end_id=1, capacity=4096)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to web archives and returns what the archives hold."""
    files = warc_archives.write(spark.read.parquet(f"{source_dir}/pages.parquet"), shared.new_folder(spark, "archives"))
    return warc_archives.read(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that contain a benchmark item, with the edits between them."""
    return decontaminate.contaminated(shared.documents(spark, source_dir),
                                      spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples all documents by how much they resemble those labelled good."""
    return resampling.resample(shared.documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removes passages of 35 words or more that occur elsewhere, with a digest of the text that is left."""
    left = substring_factors.remove_repeats(shared.documents(spark, source_dir), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups all documents whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash_trie.near_duplicates(shared.documents(spark, source_dir), shingle_words=3, max_bits=3)


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts the tokens of all documents and marks those of more than 512."""
    counts = piece_counts.token_counts(shared.documents(spark, source_dir), byte_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on the four components that explain most of their variance."""
    rows = whitening.whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"), components=4)
    return rows.withColumn("deviation", F.col("deviation").cast("long"))


def source_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words, by language."""
    return divergence.audit(shared.documents(spark, source_dir), least_docs=3, limit=200)
