"""Benchmark passages in documents, found with a budget of edits.

A passage with at most e edits, cut into e + 1 pieces, has one piece without
any edit. So every benchmark item is cut into that many pieces, all pieces are
searched for at once in each document (Aho-Corasick), and around each hit
Myers' bit-parallel algorithm computes the least edit distance between the
item and any part of the text there.

Texts are compared in lower case with white space runs as one space. Short
items, of under ``exact_below`` characters, are close to many texts by chance. So they
match only without edits, and not inside a word. Items without a letter or digit match nothing,
and neither do NULL or empty documents. Repeated rows come back as often as they occur.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm import shared

FOUND = "doc_id long, item_id long, distance int, match_end long, text_hash long"
#: Scripts up to here set words apart, by spaces or otherwise.
LAST_WITH_WORDS = "\u2e7f"


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of about the same length that make up ``item``, with their places."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_distance(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = defaultdict(int)
    for k, c in enumerate(item):
        places[c] |= 1 << k
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, distance = every, 0, len(item)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & more) + more) ^ more) | same | less
        up, down = (less | ~(diagonal | more)) & every, more & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & every, down << 1 & every
        more, less = (down | ~(diagonal | up)) & every, up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


def between_words(before: str, after: str) -> bool:
    """Whether no word runs from ``before`` on into ``after``."""
    edges = before[-1:] + after[:1]
    return len(edges) < 2 or not edges.isalnum() or max(edges) > LAST_WITH_WORDS


class Matcher:
    """Finds all of ``items`` (item_id, normal text) in a text."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, exact_below: int = 0):
        self.exact_below = exact_below
        self.items = [(item_id, text, 0 if len(text) < exact_below else int(len(text) * error_rate)) for item_id, text in items]
        by_piece = defaultdict(list)
        for k, (_, text, errors) in enumerate(self.items):
            for at, piece in pieces(text, errors):
                by_piece[piece].append((k, at))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in by_piece.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """item_id, distance and end of the closest part within the budget, for each item that has one."""
        near = defaultdict(list)
        for last, (size, uses) in self.automaton.iter(text):
            for k, at in uses:
                _, item, errors = self.items[k]
                if size < self.exact_below and size == len(item) and not (
                        between_words(text[last - size:last + 1 - size], item) and between_words(item, text[last + 1:last + 2])):
                    continue
                start = max(0, last + 1 - size - at - errors)
                end = start + len(item) + 3 * errors
                if near[k] and start <= near[k][-1][1]:
                    near[k][-1][1] = max(end, near[k][-1][1])
                    near[k][-1][0] = min(start, near[k][-1][0])
                else:
                    near[k].append([start, end])
        for k, places in near.items():
            item_id, item, errors = self.items[k]
            found = ((distance, start + end) for start, stop in places
                     for distance, end in [least_distance(item, text[start:stop])])
            distance, end = min(found)
            if distance <= errors:
                yield item_id, distance, end


def contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, exact_below: int = 40,
                 block_chars: int = 1_000_000) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) that it contains, at the least distance.

    The budget is ``error_rate`` edits per character. The benchmark is searched for in blocks of about
    ``block_chars`` characters, each sent to all tasks, with one pass over the documents for each block.
    """
    texts = shared.texts_of(docs).withColumn("text_hash", F.xxhash64("text"))
    items = shared.texts_of(benchmark, "item_id")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))

    def search(own: list[tuple[int, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(own, error_rate, exact_below)
            for batch in shared.slices(batches):
                rows = [(doc_id, *found, text_hash) for doc_id, text, text_hash in zip(*(c.to_pylist() for c in batch.columns))
                        for found in matcher.find(normal(text))]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        names=["doc_id", "item_id", "distance", "match_end", "text_hash"])

        return texts.mapInArrow(find, FOUND)

    out = docs.sparkSession.createDataFrame([], FOUND)
    for k in range(blocks):
        own = [(r["doc_id"], normal(r["text"])) for r in items.where(block == k).collect()]
        if own := [(i, t) for i, t in own if any(map(str.isalnum, t))]:
            out = out.union(search(own))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; another text under the same id stays."""
    found = contaminated(docs, benchmark, **settings).select(F.col("doc_id").alias("found_id"), "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["text_hash"])
    return docs.join(found, same, "left_anti")
