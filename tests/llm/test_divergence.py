"""Differences between sources against a count of every term by itself."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from layercake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, least_docs: int, limit: int) -> set[tuple]:
    uses, held = defaultdict(Counter), defaultdict(Counter)
    for text, *group in rows:
        lang, source = (g or "" for g in group)
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        uses[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for lang, docs in held.items():
        kept = {t for t, n in docs.items() if n >= least_docs}
        sources = sorted(s for other, s in uses if other == lang)
        own = {s: {t: uses[lang, s][t] for t in kept} for s in sources}
        whole = {t: sum(own[s][t] for s in sources) for t in kept}
        share = lambda counts: {t: 1 + 10**9 * (n + 1) // (sum(counts.values()) + len(kept)) for t, n in counts.items()}
        shares, all_shares = {s: share(own[s]) for s in sources}, share(whole)
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            parts = {
                "pair": [(sum(f(shares[s][t], shares[o][t]) for t in kept), o) for o in sources if o != s],
                "term": [(f(shares[s][t], all_shares[t]), t) for t in kept if own[s][t] and shares[s][t] > all_shares[t]],
            }
            for part, found in parts.items():
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit if part == "term" else None]
                out |= {(lang, s, part, item, value, k) for k, (value, item) in enumerate(found, 1)}
    return out


def test_equals_brute_force(spark):
    pick = random.Random(4)
    words = ["the", "The", "été", "ÉTÉ", "a1b", "x-y", "日本", "\U0001f600z", "z", "Ab", "aB", "q", "end.", "_u_", "v", "w"]
    rows = [(" ".join(pick.choices(words, range(1, 17), k=pick.randint(0, 30))), pick.choice(["en", "de", None, ""]),
             pick.choice(["web", "web", "web", "book", "news", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("seul", "fr", "b"), ("12 34", "it", "only")] + rows[:5]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n int, item string")
    for limit in (2, 7, 200):
        got = divergence.audit(docs, least_docs=3, limit=limit).collect()
        assert len(got) == len(set(map(tuple, got)))
        assert set(map(tuple, got)) == brute_force(rows, 3, limit)


def test_many_equal_values_are_cut_in_byte_order(spark):
    common, words = "common " * 50, [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(300)]
    rows = [(" ".join(words), "en", "a")] * 3 + [(common, "en", "b")] * 3
    got = divergence.audit(spark.createDataFrame(rows, "text string, lang string, source string"), limit=10)
    terms = [r["item"] for r in got.where("part = 'term' and source = 'a'").orderBy("rank").collect()]
    assert terms == sorted(words)[:10]


def test_counts_beyond_64_bit_products(spark):
    shares = spark.sql("select 50000000000L as n, 100000000000L as total, 10L as v").select(divergence.share("n", "total")).first()[0]
    assert shares == 1 + 10**9 * (50_000_000_000 + 1) // (100_000_000_000 + 10)


def test_no_rows(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
