"""Near-duplicate documents by SimHash: fingerprints joined with themselves through a binary trie.

A document's fingerprint has a bit set where more than half of its shingles'
XXH64 hashes have it. Two fingerprints link at ``max_bits`` differing bits or
fewer, and linked documents form components.

Fingerprints that close agree on at least one of ``max_bits + 1`` blocks of
bits, so each distinct fingerprint goes once to the task of each of its
blocks. There the sorted fingerprints are a binary trie whose nodes are
ranges. Pairs of nodes are traversed together from the shared block down: each
step splits both nodes by their next bit, adds up the differing bits and drops
pairs over the budget. A task returns a spanning forest of the links it finds,
never all pairs, and the forests are joined into components by repeatedly
pointing every fingerprint to its smallest neighbour.

A text without words, NULL included, has fingerprint zero, which links like
any other. Repeated rows come back as often as they occur. A NULL doc_id gets
its component like others and is only a component's id if it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layercake.llm import shared

SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, A to Z in lower case, repeats counted."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())], "<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint, a signed long with the fingerprint's bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            own = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(own.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return shared.texts_of(docs).mapInArrow(compute, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, shared_bits: int, max_bits: int,
                at_once: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs of sorted distinct ``values`` equal in the first ``shared_bits`` and close in the rest."""
    heads = values >> np.uint64(64 - shared_bits)
    starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
    ends = np.r_[starts[1:], len(values)]
    # Pairs of nodes: two ranges of values and the bits in which the paths to them differ.
    todo = [(shared_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > at_once:
            todo += [(depth, part) for part in np.array_split(pairs, -(-pairs.shape[1] // at_once), axis=1)]
            continue
        a, a_end, b, b_end, differ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= max_bits)
        if near.any():
            yield x[near], y[near]
        a, a_end, b, b_end, differ = pairs[:, ~single]
        if not len(a):
            continue
        low = np.uint64(63 - depth)

        def middle(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Where the values with the next bit set begin."""
            return np.clip(np.searchsorted(values, (values[start] >> low | np.uint64(1)) << low), start, end)

        a_mid, b_mid, same = middle(a, a_end), middle(b, b_end), a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ]),
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same]], axis=1)
        kept = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        todo.append((depth + 1, children[:, kept]))


def link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` with the trees of each ``a`` and ``b`` joined under the smaller root."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != (up := root[root])).any():
            root = up


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """A spanning forest of the links between distinct ``fingerprint`` values, as rows (a, b)."""
    blocks = max_bits + 1
    width = 64 // blocks

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = [(b["turn"].to_numpy(), b["value"].to_numpy().view(np.uint64)) for b in batches if b.num_rows]
        if not turned:
            return
        turns, all_values = map(np.concatenate, zip(*turned))
        for turn in np.unique(turns):
            values = np.sort(all_values[turns == turn])
            root = np.arange(len(values))
            for a, b in close_pairs(values, width, max_bits):
                root = link(root, a, b)
            own = np.flatnonzero(root != np.arange(len(values)))
            back = [v << np.uint64(64 - turn) | v >> np.uint64(turn) if turn else v
                    for v in (values[own], values[root[own]])]
            yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in back], names=["a", "b"])

    turned = F.explode(F.array(*(
        F.struct(F.lit(k * width).alias("turn"),
                 F.shiftleft("fingerprint", k * width).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - k * width))
                 .alias("value") if k else F.col("fingerprint").alias("value"))
        for k in range(blocks))))
    rows = prints.select(turned.alias("t")).select("t.*")
    placed = rows.repartition("turn", F.shiftrightunsigned("value", 64 - width))
    return placed.mapInArrow(join, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b) the smallest node that it reaches, as rows (node, root)."""
    edges, before = edges.where("a != b"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        up = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        over = up.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = shared.checkpointed(low.union(over).distinct().toDF("a", "b"))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id in reach."""
    own = shared.checkpointed(fingerprints(docs, shingle_words))
    distinct = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(shared.checkpointed(links(distinct, max_bits)))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest doc_id. Rows without an id stay."""
    found = near_duplicates(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
