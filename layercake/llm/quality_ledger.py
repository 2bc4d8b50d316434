"""Quality rules kept in a ledger: every rule is evaluated once, and policies are applied to the stored bits.

``ledger`` measures each text and stores one bit per failed rule. A policy is a
named, versioned set of rules, which is a bit mask: a document passes if it
fails none of them. Changing a policy, or asking what a rule adds to one, reads the
ledger and no text.

Words are ``[^\\x20\\x09-\\x0D]+``. A text that is NULL or has no words has zero for
every measurement and fails ``few_words``. Repeated rows are judged alike, and an
empty table gives an empty ledger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

#: When a document fails each rule. A rule keeps its place for good, since ledgers store places.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
    "abuse": "n_abuse > 0",
}

POLICIES = {
    "base-1": ("few_words", "repeated_words"),
    "standard-1": tuple(RULES),
}


def mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def covered_words(places: str) -> Column:
    """How many words lie in three-word windows that start at the sorted ``places``."""
    steps = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda a, b: a + b)


def abusive_words(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, min_places: int = 10,
                  min_share: float = 0.9) -> tuple[str, ...]:
    """Words that occur almost only in documents labelled toxic, in lower case.

    They are learned from at most ``max_labels`` labels (doc_id, toxic), those
    with the smallest hashes of their ids. A place is a word with the two beside it.
    Near copies of a text repeat its places with an edit here and there, so only
    places count that share neither neighbour with the word's most frequent one.
    A word must have ``min_places`` of them in toxic texts, and these texts must be
    ``min_share`` of all labelled texts that have the word. Without labels there are no such words.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    # At most max_labels small rows are sent to all tasks.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id").select(
        "toxic", F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")).alias("words"))
    counts = texts.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("n"))
    telling = counts.where((F.col("toxic") >= min_places) & (F.col("toxic") >= min_share * F.col("n")))
    words = [r["word"] for r in telling.select("word").collect()]
    beside = F.transform("words", lambda w, k: F.struct(
        w.alias("word"), F.get("words", k - 1).alias("before"), F.get("words", k + 1).alias("after")))
    used = texts.where("toxic = 1").select(F.explode(F.filter(beside, lambda p: p["word"].isin(words))).alias("place"))
    places = used.groupBy("place.word", "place.before", "place.after").agg(F.count("*").alias("n"))
    usual = places.groupBy("word").agg(F.max(F.struct("n", "before", "after")).alias("usual"))
    fresh = places.join(usual, "word").where("before != usual.before AND after != usual.after")
    found = fresh.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_places)
    return tuple(sorted(r["word"] for r in found.select("word").collect()))


def measure(docs: DataFrame, abuse: tuple[str, ...] = ()) -> DataFrame:
    """doc_id and the measurements that rules are written in; ``abuse`` lists the words, letters only, that n_abuse counts."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    after = lambda k, n: F.get("words", k + n)
    # Words hold no spaces, so three of them joined by spaces are equal only if the words are.
    rows = rows.withColumn("windows", F.when(F.size("words") >= 3, F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, k: F.concat_ws(" ", w, after(k, 1), after(k, 2)))))
    # Most texts repeat no window; only the others are sorted to find which.
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda w, k: F.struct(w.alias("w"), k.alias("k"))))))
    beside = lambda k, n: F.get("sorted", k + n)["w"]
    again = F.filter("sorted", lambda x, k: F.coalesce(
        (k > 0) & (F.get("sorted", F.greatest(k - 1, F.lit(0)))["w"] == x["w"]), F.lit(False)) | F.coalesce(
        beside(k, 1) == x["w"], F.lit(False)))
    rows = rows.withColumn("places", F.array_sort(F.transform(again, lambda x: x["k"])))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered_words("places"), F.lit(0)),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_abuse": F.regexp_count("text", F.lit(rf"(?i)\b({'|'.join(abuse)})\b")) if abuse else F.lit(0),
    }
    return rows.select("doc_id", *(c.cast("long").alias(name) for name, c in counts.items()))


def ledger(docs: DataFrame, abuse: tuple[str, ...] = ()) -> DataFrame:
    """The measurements of each document and ``failures``, with bit k set if it fails the k-th rule."""
    bits = (F.when(F.expr(failed), F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(RULES.values()))
    return measure(docs, abuse).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails no rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: how many documents fail it, and how many would pass without it."""
    by_bits = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(
        F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return by_bits.select("bits", "n", rules).groupBy("r.rule").agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"))
