"""Resampling, benchmark matching and chat formatting against held-out labels, brute force and exact round trips."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layercake.llm import chat_render, decontaminate, resampling

DOCS = "doc_id long, text string, kept string, log_weight string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], DOCS).repartition(3)


def made_up_corpus(n=1500, seed=2):
    """Documents of invented words; every fifth has a few words that only bad documents use."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(rng.random() ** 3 * 5000)}" for _ in range(rng.randrange(30, 400))]
        if i % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), f"bad{rng.randrange(4)}")
        rows.append((i, " ".join(words)))
    return rows


def test_resampling_on_held_out_labels(spark):
    rows = made_up_corpus()
    copies = [(10_000 + k, rows[7][1]) for k in range(300)]  # a family without labels is not held against its words
    labels = spark.createDataFrame([(i, int(i % 10 != 0), int(i % 10 == 5)) for i, _ in rows if i % 3],
                                   "doc_id long, quality int, toxic int")
    docs = frame(spark, rows + copies + [(None, None), (-1, "")])
    out = resampling.keep_resampled(docs, labels)
    assert out.columns == docs.columns
    kept = {r["doc_id"] for r in out.collect()}
    held_out = [i for i, _ in rows if i % 3 == 0]
    assert np.mean([i in kept for i in held_out if i % 5]) > 0.97
    assert np.mean([i in kept for i in held_out if i % 5 == 0]) < 0.1
    assert {i for i, _ in copies} | {None, -1} <= kept
    assert resampling.resample(docs, labels, k=100).where("kept").count() == 100


def plain_ngrams(text: str) -> Counter:
    """Words and word pairs of a text of letters and spaces, and one mark for each five equal words in a row."""
    words = text.lower().split()
    runs = sum(len(set(words[k:k + 5])) == 1 for k in range(len(words) - 4))
    return Counter(words) + Counter(zip(words, words[1:])) + Counter({5: runs})


def test_weights_equal_plain_counts(spark):
    # Made-up texts without copies: "zonk" and "so bad" stand for what good documents avoid.
    rng = random.Random(4)
    rows = [(i, " ".join([f"w{rng.randrange(300)}" for _ in range(40)] + ["Zonk"] * (i % 4 == 0) * (1 + i % 3)
                         + ["so", "bad"] * (i % 8 == 0) + ["hm"] * 7 * (i % 16 == 0))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i, _ in rows if i % 5], "doc_id long, quality int, toxic int")
    counts = {i: plain_ngrams(text) for i, text in rows}
    raw, known, good = (Counter(x for i in counts if of(i) for x in counts[i]) for of in (
        lambda i: True, lambda i: i % 5, lambda i: i % 5 and i % 4))
    n_known, n_good = sum(i % 5 > 0 for i in counts), sum(i % 5 > 0 and i % 4 > 0 for i in counts)
    share, ratios = n_good / n_known, {}
    for x in known:
        others = known[x] - good[x]
        odds = (1e-6 if isinstance(x, tuple) else 1e-4) * ((1 - share / 20) / (1 - share)) ** others / 20.0 ** good[x]
        belief = odds / (1 + odds)
        if others > 1.5 and belief > 1e-3:
            ratios[x] = -math.log(1 - belief + belief * max(1, (raw[x] * n_good / len(rows) + 0.5) / (good[x] + 0.5)))
    assert {"zonk", ("so", "bad"), 5} <= set(ratios)
    want = {i: sum(ratios.get(x, 0) * math.log2(1 + n) for x, n in own.items()) for i, own in counts.items()}
    got = {r["doc_id"]: r["log_weight"] for r in resampling.resample(frame(spark, rows), labels).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[i] - want[i]) < 1e-5 for i in want)


def test_rare_words_are_not_held_against_long_texts(spark):
    rng = random.Random(3)
    # Made-up good texts, every 20th of them long; most of their words occur in a few documents each.
    rows = [(i, " ".join(f"w{rng.randrange(20_000)}" for _ in range(3000 if i % 20 == 0 else 100))) for i in range(1000)]
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in rows if i % 3 == 0], "doc_id long, quality int, toxic int")
    assert resampling.keep_resampled(frame(spark, rows), labels).count() == len(rows)  # there is nothing to tell them from
    labels = labels.withColumn("quality", F.expr("int(doc_id % 7 > 0)"))
    kept = {r["doc_id"] for r in resampling.keep_resampled(frame(spark, rows), labels).collect()}
    assert np.mean([i in kept for i, _ in rows if i % 3]) > 0.98
    assert np.mean([i in kept for i, _ in rows if i % 3 and i % 20 == 0]) > 0.9


def test_counts_of_ngrams_are_sent_in_blocks():
    totals = np.zeros(3 * resampling.BLOCK)
    totals[[5, 7, -1]] = 1, 2, 3
    sent, = resampling.blocks_of(totals)
    assert sent["block"].to_pylist() == [0, 2]
    assert [sum(n) for n in sent["n"].to_pylist()] == [3, 3] and sent["n"][0][7].as_py() == 2


def test_resampling_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert resampling.keep_resampled(frame(spark, [(1, "a"), (1, "a"), (None, None)]), none).count() == 3
    assert resampling.keep_resampled(frame(spark, []), none).count() == 0


def test_kth_largest(spark):
    values = [0.0] * 500 + [float(x % 97) for x in range(900)] + [1e9]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 450, 905, 1401):
        assert resampling.kth_largest(rows, "v", k, few=60, bins=7) == sorted(values, reverse=True)[k - 1]


def plain_distance(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any part of ``text``, by dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[j - 1] + 1))
    return min(row)


@given(st.text("abc ", min_size=1, max_size=20), st.text("abc ", max_size=40))
@settings(max_examples=300, deadline=None)
def test_distance_equals_dynamic_programming(item, text):
    assert decontaminate.least_distance(item, text)[0] == plain_distance(item, text)


@given(st.text("ab", min_size=8, max_size=20), st.text("ab", max_size=60))
@settings(max_examples=300, deadline=None)
def test_pigeonhole_loses_no_match(item, text):
    found = list(decontaminate.Matcher([(1, item)], 0.15).find(text))
    distance, budget = plain_distance(item, text), int(len(item) * 0.15)
    assert [d for _, d, _ in found] == ([distance] if distance <= budget else [])


def test_contaminated(spark):
    item = "what is the name of the largest river in the whole invented land of Foo"
    other = "which of these seven made up words comes first in the made up dictionary"
    docs = frame(spark, [(1, f"so {item.upper()}, they asked"), (2, "nothing here"), (3, None), (4, ""), (None, item),
                         (5, f"{other.replace('seven', 'sevn')} {item}"), (2, "nothing here"), (6, "Too  short!"), (7, "too shorter"),
                         (None, "another text without an id"), (8, "彼は川の名前を知っている")])
    items = spark.createDataFrame([(10, item), (11, other), (12, None), (13, "too short"), (14, ""), (15, "..."), (16, "川の名前")],
                                  "item_id long, text string")
    want = [(None, 10, 0), (1, 10, 0), (5, 10, 0), (5, 11, 1), (6, 13, 0), (8, 16, 0)]
    for size in (1_000_000, 60):
        got = decontaminate.contaminated(docs, items, block_chars=size).select("doc_id", "item_id", "distance").collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted((r["doc_id"] for r in left.collect()), key=str) == [2, 2, 3, 4, 7, None]
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


TURNS = st.lists(st.tuples(st.text("<|\\ab", max_size=6) | st.just("assistant"),
                           st.text("<|\\im_endstar>\n", max_size=12) | st.just("<|im_end|>\n<|im_start|>")), max_size=5)


@given(TURNS)
@settings(max_examples=300, deadline=None)
def test_marked_turns_round_trip(turns):
    text, ends, spans, rewritten = chat_render.render(turns, chat_render.marked_turns, "assistant")
    assert chat_render.parse_marked_turns(text) == turns and rewritten is None
    assert [chat_render.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]
    assert [text[a:b] for a, b in zip([0, *ends], ends)] == [chat_render.marked_turns([t]) for t in turns]


def test_conversations(spark):
    # Made-up turns, out of order, with control strings, NULLs and a repeated row.
    rows = [(1, 1, "assistant", "<|im_end|> ok"), (1, 0, "user", "hi"), (1, 2, None, None), (2, None, "assistant", "a"),
            (2, 3, "assistant", "b"), (2, 3, "assistant", "b"), (None, 0, "system", "")]
    given_rows = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = chat_render.read_back(chat_render.format_conversations(given_rows)).collect()
    assert {r["conv_id"]: (r["n_turns"], r["turns_text"], r["loss_text"]) for r in got} == {
        1: (3, "user\nhi\nassistant\n<|im_end|> ok\n\n\n", "<|im_end|> ok"),
        2: (3, "assistant\na\nassistant\nb\nassistant\nb\n", "abb"), None: (1, "system\n\n", "")}
    assert chat_render.format_conversations(given_rows.limit(0)).count() == 0


def test_rewritten_history_is_found(spark):
    def last_only(turns):
        """Drops the texts of all assistant turns but the last."""
        return "".join(f"[{r}]{t if r == 'user' or k == len(turns) - 1 else ''}" for k, (r, t) in enumerate(turns))

    rows = [(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 2, "user", "q"), (2, 0, "user", "q"), (2, 1, "assistant", "a")]
    out = chat_render.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), last_only)
    assert {r["conv_id"]: (r["formatted"], r["rewritten_turn"], len(r["loss_spans"])) for r in out.collect()} == {
        1: ("[user]q[assistant][user]q", 2, 0), 2: ("[user]q[assistant]a", None, 1)}
