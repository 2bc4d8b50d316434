"""Prepares a training corpus: every stage takes the documents that the one before it kept.

``STAGES`` lists (name, function) pairs; each function takes (spark, docs, source_dir) and returns
a DataFrame. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layercake.llm import decontaminate, disclosure, packing, resampling, shared, simhash_trie
from layercake.llm.tokens import default_tokenizer


def select_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents unlike those labelled good."""
    return resampling.keep_resampled(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash_trie.keep_one_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Generalises personal data and the words that give it away."""
    return disclosure.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    return packing.pack(docs, default_tokenizer(), end_id=1, capacity=4096)


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("remove_personal_data", remove_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over all documents, each stage's result stored as Parquet and read again by the next."""
    docs = shared.documents(spark, source_dir)
    folder = shared.new_folder(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
