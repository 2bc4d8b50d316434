"""Best-fit packing of documents into training sequences, after Martello and Toth's dominance reduction.

Lengths are whole numbers up to the sequence length, so the packing problem is
described by how many pieces there are of each length: a table of a few
thousand rows, whatever the size of the corpus. The plan is made on that
table, and every piece then finds its place by its rank among the pieces of
its length.

The reduction fixes sets that some best packing contains: a piece that no
other fits beside; two pieces that fill a sequence exactly; and a piece with
the largest one that fits beside it, where no third would fit. What remains is
placed longest first, each piece where it leaves the least room.

A NULL or empty text has only its end id. Repeated rows are packed as often as
they occur. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm import shared, tokens

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long"


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The token pieces of ``docs``, with their rank among the task's pieces of the same length.

    Only documents longer than ``capacity`` are cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = tokens.encoder(tokenizer), Counter()
        for batch in shared.slices(batches):
            ids, starts = tokens.with_end(*encoder.encode(batch["text"]), end_id)
            data, task, out = ids.astype("<u4").tobytes(), batch["task"][0].as_py(), []
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), starts.tolist(), starts[1:].tolist()):
                for k, at in enumerate(range(a, b, capacity)):
                    length = min(capacity, b - at)
                    out.append((doc_id, k, at - a, length, zlib.crc32(data[4 * at:4 * (at + length)]), task,
                                seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 1 else pa.int64()) for k, c in enumerate(zip(*out))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    own = shared.texts_of(docs).withColumn("task", F.spark_partition_id().cast("long"))
    return own.mapInArrow(cut, PIECES)


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, tuple[int, ...]]], dict[int, int]]:
    """The sets that may be fixed, as (how often, lengths), and the counts that remain."""
    left = {length: n for length, n in counts.items() if n}
    order, fixed = sorted(left), []

    def take(n: int, *lengths: int) -> None:
        fixed.append((n, lengths))
        for length in lengths:
            left[length] -= n
            if not left[length]:
                del left[length]
                order.pop(bisect_left(order, length))

    def often(a: int, b: int) -> int:
        return left[a] // 2 if a == b else min(left[a], left[b])

    for length in sorted(left, reverse=True):
        if (rest := capacity - length) in left and length in left and often(length, rest):
            take(often(length, rest), length, rest)
    for length in sorted(left, reverse=True):
        while length in left:
            left[length] -= 1
            smallest = [x for x in order[:3] if left[x]]
            two = smallest[0] * 2 if smallest and left[smallest[0]] > 1 else sum(smallest[:2])
            left[length] += 1
            rest = capacity - length
            if not smallest or smallest[0] > rest:
                take(left[length] if smallest or left[length] == 1 else 1, length)
            elif len(smallest) == 1 and left[smallest[0]] == 1 or two > rest:
                beside = order[bisect_left(order, rest + 1) - 1]
                if not (n := often(length, beside)):
                    break
                take(n, length, beside)
            else:
                break
    return fixed, left


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit decreasing over counts: (how many sequences, their runs of (length, how many))."""
    rooms: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    order: list[int] = []

    def put(room: int, n: int, runs: list[tuple[int, int]]) -> None:
        if n:
            if room not in rooms:
                rooms[room] = []
                insort(order, room)
            rooms[room].append((n, runs))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(order, length)
            if at < len(order):
                room = order[at]
                n, runs = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], order[at]
            else:
                room, n, runs = capacity, -(-left // (capacity // length)), []
            most = room // length
            full = min(n, left // most)
            put(room - most * length, full, [*runs, (length, most)])
            left -= full * most
            n -= full
            if n and left:  # fewer than fill one more
                put(room - left * length, 1, [*runs, (length, left)])
                left, n = 0, n - 1
            if runs:
                put(room, n, runs)
    return [group for room in order for group in rooms[room]]


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go: rows of (length, first rank, pieces a sequence, first sequence, offset), by length and rank."""
    fixed, left = reduce_by_dominance(counts, capacity)
    groups = [(n, sorted(Counter(lengths).items())) for n, lengths in fixed] + best_fit(left, capacity)
    given, sequence, rows = Counter(), 0, []
    for n, runs in groups:
        offset = 0
        for length, each in runs:
            rows.append((length, given[length], each, sequence, offset))
            given[length] += n * each
            offset += length * each
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Each piece of ``docs`` (doc_id, text) with its sequence and its offset there."""
    cut = shared.checkpointed(pieces(docs, tokenizer, end_id, capacity))
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most one row for each length up to the capacity.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, capacity)
    keys = places[:, 0] << 48 | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
                row = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
                k = rank - row[:, 1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:5], pa.array(row[:, 3] + k // row[:, 2]),
                     pa.array(row[:, 4] + k % row[:, 2] * length)],
                    names=[*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = cut.join(bases, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("base")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
