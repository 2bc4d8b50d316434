"""Token counts of whole texts without their token ids.

A byte-level tokenizer first cuts a text into pieces (a word with the space
before it, a number, a run of signs) and then encodes every piece on its own.
So a text has as many tokens as its pieces have together, and a piece needs to
be encoded only once in the whole corpus:

1. The distinct pieces of all texts are counted, and each is encoded once.
2. Every text's pieces are joined to their token counts, and these are summed. The most
   frequent pieces, at most ``common`` of at most ``COMMON_BYTES`` bytes each, go
   to all tasks; a count of pieces by how often they are used tells where to draw the line. Only a text's other pieces are shuffled, so no piece that
   occurs everywhere gathers in one task.

Special strings such as ``<|endoftext|>`` are pieces of one token. For a tokenizer that changes texts
before it cuts them, the whole text is one piece. A NULL text is empty and has no tokens. Every
row gives a row, whether its id is NULL, repeated or not. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layercake.llm import shared

COMMON_BYTES = 200

#: The byte-level tokenizer's own pattern for pieces, with letters and numbers to be filled in.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
#: Latin letters and numbers, for texts in the characters of LATIN_TEXT; the standard library's matcher is the faster one.
LATIN = re.compile(PIECE.format(L="A-Za-zªµºÀ-ÖØ-öø-\u024f", N="0-9²³¹¼-¾"))
LATIN_TEXT = re.compile("[\t\n\r -~\u00a0-\u024f\u2010-\u2027]*")
ANY = regex.compile(PIECE.format(L=r"\p{L}", N=r"\p{N}"))
#: Characters whose kind has been settled for long, so that every Unicode version cuts them alike.
SETTLED_TEXT = re.compile("[\0-\u0557\u0590-\u087f\u0900-\u0c5b\u2000-\u208e\u20a0-\ua7cd\uac00-\ud7ff\uf900-\uffff"
                          "\U0001f000-\U0002b739]*")


class PieceSplitter:
    """Cuts texts into pieces that the tokenizer in the file ``path`` encodes independently."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        cutter, added = parts["pre_tokenizer"] or {}, parts["added_tokens"]
        self.whole = not (parts["normalizer"] is None and cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True)
                          and not cutter["add_prefix_space"]
                          and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))
        special = sorted((re.escape(t["content"]) for t in added), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(special)})") if special else None

    def pieces(self, text: str) -> list[str]:
        if self.whole:
            return [text] if text else []
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str]:
        if LATIN_TEXT.fullmatch(text):
            return LATIN.findall(text)
        if SETTLED_TEXT.fullmatch(text):
            return ANY.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, pieces: list[str]) -> list[int]:
        """How many tokens each piece has."""
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(maxsize=2)
def splitter(path: str) -> PieceSplitter:
    """One splitter per worker process and tokenizer file."""
    return PieceSplitter(path)


def mapped(df: DataFrame, change: Callable[[pa.RecordBatch], list[pa.Array]], schema: str, column: str,
           size: int = 4_000_000) -> DataFrame:
    """``df`` with each slice of its rows, of about ``size`` bytes, replaced by the arrays that ``change`` makes of it."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches, column, size):
            yield pa.RecordBatch.from_arrays(change(batch), names=names)

    return df.mapInArrow(run, schema)


def encoded_pieces(texts: DataFrame, tokenizer: str) -> DataFrame:
    """The distinct pieces of all ``texts``, how often each is used and how many tokens it has."""

    def used(batch: pa.RecordBatch) -> list[pa.Array]:
        uses = Counter(chain.from_iterable(map(splitter(tokenizer).pieces, batch["text"].to_pylist())))
        return [pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())]

    def encoded(batch: pa.RecordBatch) -> list[pa.Array]:
        return [*batch.columns, pa.array(splitter(tokenizer).count(batch["piece"].to_pylist()), pa.int64())]

    # Each task has counted its pieces already, so they are shuffled before Spark sums them.
    distinct = mapped(texts, used, "piece string, uses long", "text", 32_000_000).repartition("piece").groupBy("piece")
    return mapped(distinct.agg(F.sum("uses").alias("uses")), encoded, "piece string, uses long, tokens long", "piece")


def most_used(pieces: DataFrame, common: int) -> DataFrame:
    """The most used of the short ``pieces``, ``common`` at most; all that are used about equally often are in or out together."""
    short = pieces.where(F.octet_length("piece") <= COMMON_BYTES)
    octave = F.floor(8 * F.log2("uses"))
    by_use = short.groupBy(octave.alias("octave")).count().orderBy(F.desc("octave")).collect()
    total, least = 0, None
    for row in by_use:
        total += row["count"]
        if total > common:
            break
        least = row["octave"]
    return short.where(octave >= F.lit(least))


class Known(dict):
    """Token counts by piece; a piece that isn't there counts nothing and is noted in ``others``."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(counts)
        self.others: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.others.append(piece)
        return 0


def token_counts(docs: DataFrame, tokenizer: str, common: int = 400_000) -> DataFrame:
    """doc_id, n_bytes (in UTF-8) and n_tokens of every row of ``docs`` by the tokenizer in the file ``tokenizer``."""
    texts = shared.texts_of(docs)
    pieces = shared.stored(encoded_pieces(texts, tokenizer), "pieces")
    frequent = most_used(pieces, common).select("piece", "tokens").toArrow()
    counts = dict(zip(*(column.to_pylist() for column in frequent.columns)))

    def summed(batch: pa.RecordBatch) -> list[pa.Array]:
        known, cut, sums, others = Known(counts), splitter(tokenizer).pieces, [], []
        for text in batch["text"].to_pylist():
            sums.append(sum(map(known.__getitem__, cut(text))))
            others.append(list(Counter(known.others).items()))
            known.others.clear()
        kind = pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int64())]))
        return [batch["doc_id"], batch["n_bytes"], pa.array(sums, pa.int64()), pa.array(others, kind)]

    sized = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    rows = mapped(sized, summed, "doc_id long, n_bytes long, known long, others array<struct<piece:string,n:long>>", "text")
    # Stored with a number for each row, so that the sums below meet the same numbers even after a lost executor.
    rows = shared.stored(rows.withColumn("row", F.monotonically_increasing_id()), "texts-by-piece")
    rest = (rows.select("row", F.inline("others")).join(pieces.select("piece", "tokens"), "piece")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("rest")))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rest", F.lit(0))).alias("n_tokens"))
