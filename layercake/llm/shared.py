"""What the text operators share: input columns, checkpoints, output folders and batch slicing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def texts_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, a NULL text read as empty; other columns can't clash with an operator's own."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, or a new temporary folder where that is unset."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return named or f"file://{tempfile.mkdtemp(prefix='layercake-')}"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so that losing an executor repeats nothing before it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def checkpointed_in_place(df: DataFrame) -> DataFrame:
    """The same for a result that was shuffled by some keys, so that later joins on these need no shuffle of their own.

    Spark remembers how the rows lie only if adaptive execution is off while it stores them.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        return checkpointed(df.select("*"))
    finally:
        conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder, whose size lets Spark send it to all tasks while it is small."""
    df.write.parquet(path := new_folder(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: So many small rows are sent to all tasks, some 100 bytes each in memory at most.
MOST_SENT = 5_000_000


def beside_texts(small: DataFrame) -> DataFrame:
    """``small``, a stored table of a few numbers a row, to be joined to texts: sent to all tasks, so that no text is shuffled.

    With more than ``MOST_SENT`` rows it is left to Spark how to join it.
    """
    return F.broadcast(small) if small.count() <= MOST_SENT else small


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text each, to bound what a task works on at once.

    ``column`` holds the texts or their lengths.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch[column]
        lengths = texts if pa.types.is_integer(texts.type) else pc.binary_length(texts).fill_null(0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
