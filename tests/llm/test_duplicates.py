"""SimHash components and repeated passages against brute force over small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from layercake.llm import families, simhash_trie, substring_factors

SCHEMA = "doc_id long, text string, start long, fingerprint string"


def frame(spark, texts, parts=3):
    rows = [(i, t, 7, "clash") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_pairs_equal_brute_force():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 12, 3)).astype(np.uint64)
    values = np.unique(np.r_[centres, (centres[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()])
    got = {tuple(sorted(p)) for a, b in simhash_trie.close_pairs(values, 16, 3, at_once=50) for p in zip(a, b)}
    want = {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
            if int(values[i] ^ values[j]).bit_count() <= 3 and int(values[i] ^ values[j]) >> 48 == 0}
    assert got == want and want


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "one", "One", "one two", "ÉCOLE b c d"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        texts += [" ".join(words)] * 2
        for _ in range(6):
            words[rng.randrange(300)] = "changed"
            texts.append("\n".join(words))
    rows = list(enumerate(texts)) + [(3, "one")]
    prints = [plain_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            root[i] = min(root[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3)
    want = Counter((i, f"{p:016x}", min(rows[j][0] for j in range(len(rows)) if root[j] == root[k]))
                   for k, ((i, _), p) in enumerate(zip(rows, prints)))
    assert Counter(map(tuple, simhash_trie.near_duplicates(frame(spark, rows)).collect())) == want
    assert any(c != i and t for (i, _, c), t in zip(want, texts))
    kept = simhash_trie.keep_one_each(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "start", "fingerprint"]
    assert {r["doc_id"] for r in kept.collect()} == {c for _, _, c in want}


def test_long_chain_is_one_component(spark):
    chain = spark.range(60).selectExpr("id * 7 % 61 AS a", "(id + 1) * 7 % 61 AS b")
    assert {r["root"] for r in simhash_trie.components(chain).collect()} == {0}


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        out.append((len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("window", [8, 12, 35])
def test_removal_equals_brute_force(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice(["the", "of", "é", "A", "b,"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(rng.randrange(window - 3, 3 * window))] for _ in range(8)]
    texts = [None, "", "same " * 100, "few words"]
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [word() for _ in range(rng.randrange(0, 60))]
            words += rng.choice(passages)[rng.randrange(5):]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "edit"
        texts.append(" ".join(words))
    texts += [texts[10], texts[11]]
    got = substring_factors.remove_repeats(frame(spark, list(enumerate(texts))), window).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_removal(texts, window)


def test_empty_tables(spark):
    assert simhash_trie.near_duplicates(frame(spark, [])).count() == 0
    assert substring_factors.remove_repeats(frame(spark, [])).count() == 0


def test_rows_without_id(spark):
    text = " ".join(f"w{k}" for k in range(50))
    got = substring_factors.remove_repeats(frame(spark, [(None, text), (None, text), (0, "x")])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got if r["doc_id"] is None) == [(None, 50)] * 2
    assert simhash_trie.keep_one_each(frame(spark, [(None, text), (None, text), (0, text), (1, text)])).count() == 3


def test_weighing_shuffles_no_texts(spark):
    # Made-up texts, each there twice; Spark itself sends no table to all tasks here.
    texts = spark.createDataFrame([(" ".join(f"w{k}x{i}" for i in range(9)),) for k in range(50)] * 2, "text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = families.weighted(texts)
        assert {r["weight"] for r in found.collect()} == {0.5}
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
