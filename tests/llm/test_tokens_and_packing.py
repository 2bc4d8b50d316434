"""Token ids, token files and packing against the tokenizer itself, exact round trips and brute force."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layercake.llm import packing, token_planes
from layercake.llm.shared import new_folder
from layercake.llm.tokens import TextEncoder, default_tokenizer

# Made-up odd texts: control strings, composed letters, white space of several kinds and no words at all.
TEXTS = [None, "", " a  b ", "Don't stop, it's we'll...", "x<|endoftext|>y", "é ́ İstanbul ΑΣ.", "a\x0bb\x1cc\r\n",
         "日本語 12345 a1b2", "word, word. Word ,. WORD", "the same", "the same", "long " * 9000]
ROWS = [(i * 7 % 12, text, "clash") for i, text in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, start string"


@lru_cache
def encoder():
    return TextEncoder(default_tokenizer(), max_words=20)


def expected_ids(text: str | None) -> list[int]:
    return encoder().tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.text(st.sampled_from("aB'sé.,́ \n\t <|1%ß"), max_size=30), max_size=5))
@settings(max_examples=150, deadline=None)
def test_ids_equal_the_tokenizers(texts):
    texts = [*texts, *TEXTS[:-1]]
    ids, starts = encoder().encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [expected_ids(t) for t in texts]


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(bits):
    for top in (1, 200, 49_408, 2**32):
        ids = np.random.default_rng(1).integers(0, top, 1003, dtype=np.uint32)
        assert (token_planes.from_planes(token_planes.to_planes(ids, bits), len(ids), bits) == ids).all()


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_round_trip(spark, bits):
    path = new_folder(spark, "planes")
    token_planes.write(spark.createDataFrame(ROWS, SCHEMA), path, default_tokenizer(), 2, block_ids=50, plane_bits=bits)
    got = [tuple(r) for r in token_planes.read_documents(spark, path).orderBy("start").collect()]
    want, at = [], 0
    for doc_id, text, _ in sorted(ROWS, key=lambda r: r[0]):
        ids = [*expected_ids(text), 2]
        want.append((doc_id, at, len(ids), crc(ids)))
        at += len(ids)
    assert got == want


def test_token_files_of_an_empty_table(spark):
    path = new_folder(spark, "planes")
    token_planes.write(spark.createDataFrame([], SCHEMA), path, default_tokenizer(), 2)
    assert token_planes.read_documents(spark, path).count() == 0


def sequences_of(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int]]]:
    """Every piece's place under the plan, as its sequence's (offset, length) pairs."""
    places, out = packing.plan(counts, capacity), defaultdict(list)
    for length, n in counts.items():
        own = places[places[:, 0] == length]
        for rank in range(n):
            _, first, each, sequence, offset = own[own[:, 1] <= rank][-1]
            k = rank - first
            out[sequence + k // each].append((offset + k % each * length, length))
    return out


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every way."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def go(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= lengths[i] and rooms[k] not in rooms[:k]:
                go(i + 1, [*rooms[:k], rooms[k] - lengths[i], *rooms[k + 1:]])
        go(i + 1, [*rooms, capacity - lengths[i]])

    go(0, [])
    return best


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9), st.integers(20, 30))
@settings(max_examples=200, deadline=None)
def test_plan_is_gapless_and_near_the_optimum(lengths, capacity):
    got = sequences_of(Counter(lengths), capacity)
    assert sorted(x for own in got.values() for _, x in own) == sorted(lengths)
    for own in got.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    optimum = fewest(lengths, capacity)
    assert len(got) <= optimum + (optimum > 2)
    fixed, left = packing.reduce_by_dominance(Counter(lengths), capacity)
    rest = [x for x, n in left.items() for _ in range(n)]
    assert sum(n for n, _ in fixed) + (fewest(rest, capacity) if rest else 0) == optimum


def test_large_plan_is_close_to_the_bound():
    rng = random.Random(3)
    counts = Counter(min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(30_000))
    got = sequences_of(counts, 4096)
    assert len(got) <= 1.01 * sum(k * n for k, n in counts.items()) / 4096 + 1


def test_pack(spark):
    rows = packing.pack(spark.createDataFrame(ROWS, SCHEMA).repartition(3), default_tokenizer(), 1, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, _ in ROWS:
        ids = [*expected_ids(text), 1]
        own = sorted(by_doc[doc_id], key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (a, len(ids[a:a + 64]), crc(ids[a:a + 64])) for a in range(0, len(ids), 64)]
    for own in by_sequence.values():
        assert [a for a, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64


def test_pack_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), default_tokenizer(), 1).count() == 0
