"""Near copies of texts, and how much each text counts if a family of copies is to count once.

A text's sketches are the smallest hashes of its five-word sequences under
different scramblings, which near copies mostly share. Texts that merely quote the same
phrase may share one, so a text counts by one over the number of texts that all but one of its
sketches reach. Sketches keep all 64 bits, so a text without copies counts fully in a corpus of any size,
and they stay in Spark tables. Only the sizes of families, two numbers for each text with copies, are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layercake.llm import shared

SKETCHES = 4
SEQUENCE = 5
SYMBOLS = r"([^\p{L}\p{N}\s]+)"


def scrambled(x: np.ndarray, seed: int) -> np.ndarray:
    x = (x ^ np.uint64(seed) ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and runs of symbols in lower case, and the place of the text that each is from."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), SYMBOLS, r" \1 ")
    split = pc.utf8_split_whitespace(spaced)
    coded = split.flatten().dictionary_encode()
    known = np.array([xxh64_intdigest(w) if w else 0 for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    hashes = known[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    return hashes[hashes != 0], text[hashes != 0]


def sketches(texts: pa.Array) -> np.ndarray:
    """SKETCHES hashes for each text; texts shorter than a sequence are told apart by all their words."""
    hashes, text = words_of(texts)
    out = np.zeros((SKETCHES, len(texts)), dtype=np.uint64)
    if not len(hashes):
        return out
    follows = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(SEQUENCE):
        own = hashes[k:] * np.uint64(2 * k + 1)
        follows[:len(own)] += np.where(text[k:] == text[:len(own)], own, np.uint64(0))
    # Sequences cut short by the text's end count only in its first place.
    first = np.r_[True, text[1:] != text[:-1]]
    whole = first | np.r_[text[SEQUENCE - 1:] == text[:len(text) - SEQUENCE + 1], np.zeros(SEQUENCE - 1, bool)][:len(text)]
    own = text[whole]
    starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
    for k in range(SKETCHES):
        out[k, own[starts]] = np.minimum.reduceat(scrambled(follows[whole], k + 1), starts)
    return out


def family_sizes(texts: DataFrame) -> DataFrame:
    """text_key and family_size of every text that has copies, near or exact."""
    names = [f"s{k}" for k in range(SKETCHES)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            found = sketches(batch["text"]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["text_key"], *map(pa.array, found)], names=["text_key", *names])

    schema = ", ".join(["text_key long", *(f"{name} long" for name in names)])
    # Exact copies become one row before anything is joined.
    distinct = shared.checkpointed(texts.select("text_key", "text").mapInArrow(find, schema).groupBy("text_key", *names).agg(
        F.count("*").alias("n")))
    each = distinct.select("text_key", "n", F.posexplode(F.array(*names)).alias("place", "sketch"))
    common = shared.stored(each.groupBy("place", "sketch").agg(F.sum("n").alias("reach")).where("reach > 1"), "sketches")
    reached = each.join(common, ["place", "sketch"]).groupBy("text_key").agg(
        F.array_sort(F.collect_list("reach")).alias("reach"))
    # A sketch that no other text has reaches one text, and one sketch may reach fewer than the family.
    sizes = reached.where(F.size("reach") >= SKETCHES - 1).select(
        "text_key", F.element_at("reach", F.size("reach") - (SKETCHES - 2)).alias("family_size"))
    return shared.stored(sizes, "families")


def weighted(texts: DataFrame) -> DataFrame:
    """``texts`` with ``text_key``, the text's xxhash64, and ``weight``, one over the size of the text's family."""
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    return texts.join(shared.beside_texts(family_sizes(texts)), "text_key", "left").withColumn(
        "weight", 1 / F.coalesce("family_size", F.lit(1))).drop("family_size")
