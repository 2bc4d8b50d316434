"""Repeated passages across a corpus, by parsing documents into factors relative to blocks of reference text.

A window is ``window`` consecutive words; every word in a window whose words
occur in the same order anywhere else is removed. Comparing every document
with every block of the corpus, as relative Lempel-Ziv parsing does with one
reference, would be quadratic. Here the text itself says which block to look in:
each window picks the smallest hash among its short word sequences as its
anchor, so equal windows have equal anchors, and windows in a row with one
anchor form a factor. The factors of an anchor are that anchor's reference
block.

1. Anchors are counted over the whole corpus. Those that occur twice or more
   are marked in a bitmap of fixed size, and those with different factors in
   another; where marks collide, later steps merely see more factors.
2. Marked factors that occur whole elsewhere are duplicates from end to end.
3. Where one anchor has different factors, the boundaries are checked: the
   windows of each different factor are compared one by one.

Words are compared by 64-bit hashes under a 64-bit hash of the window. A text
without words, NULL included, has nothing to remove. Repeated rows repeat each
other's windows. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layercake.llm import shared

ANCHOR_WORDS = 8
BITMAP_BITS = 1 << 26
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, dtype=np.uint64)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A scrambled copy, so that the smallest hash is a random one."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)


class Factors:
    """The factors of one text: first window, number of windows and anchor of each."""

    def __init__(self, text: str, window: int):
        words = text.encode().split()
        self.n_windows = max(0, len(words) - window + 1)
        self.starts = self.counts = self.anchors = np.zeros(0, dtype=np.int64)
        if not self.n_windows:
            return
        hashes = np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * powers(BASE, len(words) - 1))]
        self.window = window
        grams = self._hashes(0, len(words) - ANCHOR_WORDS + 1, ANCHOR_WORDS)
        span = window - ANCHOR_WORDS + 1
        at = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(self.n_windows)
        self.starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        self.counts = np.diff(np.r_[self.starts, self.n_windows])
        self.anchors = grams[at[self.starts]].view(np.int64)

    def _hashes(self, start: int, n: int, size: int) -> np.ndarray:
        """Hashes of the ``n`` sequences of ``size`` words from ``start`` on."""
        places = slice(start, start + n)
        return mixed((self.sums[size:][places] - self.sums[places]) * powers(INVERSE, start + n - 1)[places])

    def contents(self) -> np.ndarray:
        """A hash of all the words under each factor."""
        if not self.n_windows:
            return self.anchors
        ends = self.starts + self.counts + self.window - 1
        scale = powers(INVERSE, self.n_windows)[self.starts]
        return mixed((self.sums[ends] - self.sums[self.starts]) * scale).view(np.int64)

    def windows(self) -> np.ndarray:
        return self._hashes(0, self.n_windows, self.window).view(np.int64)


def anchor_counts(texts: DataFrame, window: int) -> DataFrame:
    """How often each anchor occurs, with the least and the greatest hash of its factors' contents."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            own = [Factors(t, window) for t in batch["text"].to_pylist()]
            found = pa.table({"anchor": np.concatenate([f.anchors for f in own]),
                              "content": np.concatenate([f.contents() for f in own])})
            counted = found.group_by("anchor").aggregate([("content", k) for k in ("count", "min", "max")])
            yield from counted.rename_columns(["anchor", "n", "low", "high"]).to_batches()

    return texts.select("text").mapInArrow(anchors, "anchor long, n long, low long, high long").groupBy("anchor").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def bitmaps(anchors: DataFrame) -> np.ndarray:
    """Two bitmaps of 8 MB each, whatever the number of ``anchors``: one marks all, one those with different factors."""
    slot = F.shiftright(F.pmod("anchor", F.lit(BITMAP_BITS)), 6)
    bit = F.expr(f"shiftleft(1L, cast(pmod(anchor, {BITMAP_BITS}) % 64 AS int))")
    slots = anchors.groupBy(slot.alias("slot")).agg(
        F.bit_or(bit).alias("all"), F.bit_or(F.when(F.col("low") != F.col("high"), bit).otherwise(0)).alias("several")).toArrow()
    out = np.zeros((2, BITMAP_BITS // 64), dtype=np.int64)
    out[:, slots["slot"].to_numpy()] = slots["all"].to_numpy(), slots["several"].to_numpy()
    return out


def marked_factors(texts: DataFrame, marks: np.ndarray, window: int) -> DataFrame:
    """The factors with a marked anchor; those whose anchor has different factors carry the hashes of their windows."""
    sent = texts.sparkSession.sparkContext.broadcast(marks)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            rows, sizes, columns = [], [], ([], [], [], [], [])
            for k, text in enumerate(batch["text"].to_pylist()):
                own = Factors(text, window)
                bits = own.anchors % BITMAP_BITS
                marked, several = (sent.value[:, bits >> 6] >> (bits & 63) & 1).astype(bool)
                if marked.any():
                    rows.append(np.full(marked.sum(), k))
                    sizes.append((own.counts * several)[marked])
                    hashes = own.windows()[np.repeat(several, own.counts)]
                    found = (c[marked] for c in (own.anchors, own.contents(), own.starts, own.counts))
                    for column, values in zip(columns, (*found, hashes)):
                        column.append(values)
            if rows:
                *found, hashes = (pa.array(np.concatenate(c)) for c in columns)
                ends = pa.array(np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32))
                own = batch.select(["doc_id", "text_key"]).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *found, pa.ListArray.from_arrays(ends, hashes)],
                    names=["doc_id", "text_key", "anchor", "content", "start", "n_windows", "windows"])

    return texts.mapInArrow(find, "doc_id long, text_key long, anchor long, content long, start long, n_windows long, "
                                  "windows array<long>")


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Runs of repeated windows by document: first window and number of windows."""
    spark = texts.sparkSession
    path = shared.new_folder(spark, "factors")
    marks = bitmaps(anchor_counts(texts, window).where("n > 1"))
    marked_factors(texts, marks, window).write.parquet(path)
    factors = spark.read.parquet(path)
    # One factor stands for all with its content, so that copies are put together before anything is joined.
    contents = factors.groupBy("anchor", "content").agg(F.count("*").alias("n"),
                                                        F.min(F.struct("doc_id", "text_key", "start")).alias("f"))
    whole = factors.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "doc_id", "text_key", "start", F.col("n_windows").alias("n"))
    several = contents.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1").select("anchor")
    different = contents.join(several, "anchor").select("anchor", "content", "f.*")
    each = factors.where(F.size("windows") > 0).join(different, different.columns, "left_semi").select(
        "anchor", "doc_id", "text_key", "start", F.posexplode("windows").alias("k", "hash"))
    each = each.repartition("anchor", "hash")
    again = each.groupBy("anchor", "hash").agg(F.count("*").alias("m")).where("m > 1").select("anchor", "hash")
    parts = each.join(again, ["anchor", "hash"]).select(
        "doc_id", "text_key", (F.col("start") + F.col("k")).alias("start"), F.lit(1).cast("long").alias("n"))
    return whole.union(parts)


def compressed(texts: DataFrame) -> DataFrame:
    """The texts as zstandard frames with their length in bytes, to be sent through a shuffle at less than half the size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in shared.slices(batches):
            raw = [t.encode() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(map(len, raw), pa.int64()),
                 pa.array([codec.compress(t, asbytes=True) for t in raw], pa.binary())],
                names=["doc_id", "text_key", "size", "packed"])

    return texts.select("doc_id", "text_key", "text").mapInArrow(
        pack, "doc_id long, text_key long, size long, packed binary")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Each document's words, how many of them lie in repeated windows, and the text that is left.

    Returns doc_id, n_words, n_removed and kept, the other words joined by one space.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window needs {ANCHOR_WORDS} words at least")
    texts = shared.texts_of(docs).withColumn("text_key", F.xxhash64("text"))
    runs = repeated_windows(texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(0))), window)
    runs = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    joined = compressed(texts).withColumn("own_id", F.col("doc_id")).withColumn("doc_id", F.coalesce("doc_id", F.lit(0))).join(
        runs, ["doc_id", "text_key"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in shared.slices(batches, "size"):
            out = []
            for size, packed, own in zip(batch["size"].to_pylist(), batch["packed"].to_pylist(), batch["runs"]):
                words = codec.decompress(packed, size, asbytes=True).split()
                steps = np.zeros(len(words) + 1, dtype=np.int64)
                if own.is_valid:
                    start, n = (own.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(steps, start, 1)
                    np.add.at(steps, start + n + window - 1, -1)
                kept = [w for w, c in zip(words, np.cumsum(steps).tolist()) if not c]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch["own_id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary())))],
                names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.select("own_id", "size", "packed", "runs").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))
