"""Token files in bit planes: a tokenized corpus written as compressed planes, with an index of its documents.

Documents are tokenized in ascending order and their ids cut into blocks of a
fixed size. Each block is transposed: plane k holds bit (or byte) k of every
id, so that the nearly constant high planes compress to almost nothing. Every
plane is compressed with zstandard. A block is one row of a Parquet table,
whose other columns are the index: the block's place, and the documents that
have ids in it. Readers find a document, or split the work, from the index
alone.

A text that is NULL or empty has only its end id. Documents with the same id
are ordered by a hash of their texts; both stay. An empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm import shared, tokens

INDEX = ("shard long, block long, first long, n_ids long, "
         "doc_ids array<long>, doc_starts array<long>, doc_tokens array<long>")
BLOCK = f"{INDEX}, plane_bits int, planes array<binary>"
PIECE = "shard long, doc_id long, local_start long, n_tokens long, place long, ids binary, ids_crc32 long"


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The planes of unsigned 32-bit ``ids``, lowest first, without the high ones that are all zero."""
    if plane_bits not in (1, 8):
        raise ValueError("plane_bits must be 1 or 8")
    rows = ids.astype("<u4").view(np.uint8).reshape(len(ids), 4)
    rows = rows[:, :max(1, -(-int(ids.max()).bit_length() // 8))]
    if plane_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little").T, axis=1)
    else:
        rows = np.ascontiguousarray(rows.T)
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(plane.tobytes()) for plane in rows]


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    decompressor = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(decompressor.decompress(plane), dtype=np.uint8) for plane in planes])
    if plane_bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids).T, axis=1, bitorder="little")
    else:
        rows = rows.T
    out = np.zeros((n_ids, 4), dtype=np.uint8)
    out[:, :rows.shape[1]] = rows
    return out.view("<u4").ravel()


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 65_536,
          plane_bits: int = 8) -> None:
    """Writes the ids of ``docs`` (doc_id, text), ``end_id`` after each document, to a new folder ``path``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        left, docs_left, done, block, shard = np.zeros(0, np.uint32), [], 0, 0, None

        def cut(size: int) -> pa.RecordBatch:
            """A block of the first ``size`` ids; what follows stays in ``left``."""
            nonlocal left, docs_left, done, block
            own = [d for d in docs_left if d[1] < done + size]
            ids, starts, counts = map(list, zip(*own))
            row = {"shard": shard, "block": block, "first": done, "n_ids": size, "doc_ids": ids,
                   "doc_starts": starts, "doc_tokens": counts, "plane_bits": plane_bits,
                   "planes": to_planes(left[:size], plane_bits)}
            left, done, block = left[size:], done + size, block + 1
            docs_left = [d for d in docs_left if d[1] + d[2] > done]
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()),
                            *((name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_starts", "doc_tokens")),
                            ("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary()))])
        encoder = tokens.encoder(tokenizer)
        for batch in shared.slices(batches):
            shard = batch["shard"][0].as_py()
            ids, starts = tokens.with_end(*encoder.encode(batch["text"]), end_id)
            docs_left += zip(batch["doc_id"].to_pylist(), (starts[:-1] + done + len(left)).tolist(),
                             np.diff(starts).tolist())
            left = np.concatenate([left, ids])
            while len(left) >= block_ids:
                yield cut(block_ids)
        if len(left):
            yield cut(len(left))

    own = shared.texts_of(docs).withColumn("tie", F.xxhash64("text"))
    ordered = own.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    rows = ordered.select("doc_id", "text", F.spark_partition_id().cast("long").alias("shard"))
    rows.mapInArrow(pack, BLOCK).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document read back from ``path``: where its ids start in the corpus, how many, and their CRC-32."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = from_planes(row["planes"], row["n_ids"], row["plane_bits"]).tobytes()
                out = []
                for doc_id, start, count in zip(row["doc_ids"], row["doc_starts"], row["doc_tokens"]):
                    a, b = max(0, start - row["first"]), min(row["n_ids"], start + count - row["first"])
                    own, whole = data[4 * a:4 * b], b - a == count
                    out.append((row["shard"], doc_id, start, count, row["block"],
                                None if whole else own, zlib.crc32(own) if whole else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 5, pa.binary(), pa.int64()))],
                    names=["shard", "doc_id", "local_start", "n_tokens", "place", "ids", "ids_crc32"])

    blocks = spark.read.parquet(path)
    # One row per shard, of which there are as many as tasks wrote.
    sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    bases = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base"))
    pieces = blocks.mapInArrow(unpack, PIECE)
    key = ["shard", "doc_id", "local_start", "n_tokens"]
    split = pieces.where("ids IS NOT NULL").groupBy(*key).agg(
        F.expr("crc32(listagg(ids) WITHIN GROUP (ORDER BY place))").alias("ids_crc32"))
    whole = pieces.where("ids IS NULL").select(*key, "ids_crc32")
    return whole.union(split).join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")
