"""Personal data in texts, and words that give it away although they are not personal data themselves.

Emails, IP addresses, card and phone numbers are found by pattern. A word is
disclosing if it keeps company with one of these values: the corpus tells how
much seeing the word says about the value, as their pointwise mutual information over
the value's own information. It is 1 for a word that occurs only in documents with the value.
Words over the threshold are treated as personal data wherever they occur.

Most values occur once, which proves nothing about the words around them. So
all values of a kind, and all mail addresses of a domain, are also taken together as if
they were one value. What chance explains, given how many words are tried, does not count.

Copies of one document say the same thing again, so a family of near copies
counts as one document everywhere, and a word and a value must meet in
``min_contexts`` of them. A NULL or empty text has no spans.
Repeated rows get the same spans. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layercake.llm import families, shared

KINDS = ("email", "ip", "card", "phone", "term")
SLOTS = 1 << 22

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's match always begins at its first digit, so these look nowhere else.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = ".,;:!?()[]{}\"'"

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping matches of a local part before a domain, in one pass from @ to @."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = LOCAL.match(text[free:at][::-1])
        domain = before and DOMAIN.match(text, at)
        if domain:
            yield at - before.end(), domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_spans(text: str) -> list[Span]:
    """Personal data in ``text`` by kind, then place, in code points."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256
                                                                 for p in (x.lstrip("0") for x in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def words_outside(text: str, spans: list[Span]) -> list[tuple[str, int, int]]:
    """Words without the marks around them, in lower case, that touch none of ``spans``."""
    taken = sorted((a, b) for _, a, b in spans)
    out, k = [], 0
    for m in WORD.finditer(text):
        a, b = m.span()
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        word = m[0].strip(MARKS)
        if word and not (k < len(taken) and taken[k][0] < b):
            a += m[0].index(word)
            out.append((word.lower(), a, a + len(word)))
    return out


def slot(word: str) -> int:
    return xxh64_intdigest(word) % SLOTS


def entities(text: str, spans: list[Span]) -> set[str]:
    """The values in ``text``, their kinds, and the domains of mail addresses."""
    values = {(kind, text[a:b].lower()) for kind, a, b in spans}
    return {f"{kind}:{value}" for kind, value in values} | {kind for kind, _ in values} | {
        value[value.index("@"):] for kind, value in values if kind == "email"}


def documents_with_values(texts: DataFrame) -> DataFrame:
    """For each text with personal data its entities, its other words, and how much it counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            found = [(text, find_spans(text)) for text in batch["text"].to_pylist()]
            weights = [weight for weight, (_, spans) in zip(batch["weight"].to_pylist(), found) if spans]
            rows = [row for row in found if row[1]]
            if rows:
                yield pa.RecordBatch.from_arrays([
                    pa.array([sorted(entities(*row)) for row in rows], pa.list_(pa.string())),
                    pa.array([sorted({w for w, _, _ in words_outside(*row)}) for row in rows], pa.list_(pa.string())),
                    pa.array(weights)],
                    names=["entities", "terms", "weight"])

    return texts.select("text", "weight").mapInArrow(find, "entities array<string>, terms array<string>, weight double")


def marked(terms: DataFrame) -> np.ndarray:
    """Which slots hold any of ``terms``: 4 MB whatever their number."""
    to_slot = F.udf(slot, "long")
    out = np.zeros(SLOTS, dtype=bool)
    out[terms.select(to_slot("term").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return out


def document_counts(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """In how many documents each word in a marked slot occurs; the empty word stands for all documents."""
    sent = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            found: dict[str, float] = defaultdict(float)
            for text, weight in zip(batch["text"].to_pylist(), batch["weight"].to_pylist()):
                for word in {x.strip(MARKS).lower() for x in text.split()} | {""}:
                    found[word] += weight
            rows = [(w, n) for w, n in found.items() if not w or sent.value[slot(w)]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["term", "n"])

    return texts.select("text", "weight").mapInArrow(count, "term string, n double").groupBy("term").agg(F.sum("n").alias("n"))


def disclosing_terms(texts: DataFrame, threshold: float, min_contexts: int, chance: float = 0.01) -> DataFrame:
    """Words whose presence tells of some value at least ``threshold`` of the value's information.

    ``chance`` bounds how likely any word at all is found by chance.
    """
    spark = texts.sparkSession
    texts = families.weighted(texts)
    held = shared.checkpointed(documents_with_values(texts))
    # Sums of fractions such as nine ninths may miss a whole number by a little.
    enough = min_contexts - 1e-6
    values = held.select(F.explode("entities").alias("value"), "weight").groupBy("value").agg(
        F.sum("weight").alias("n_value")).where(F.col("n_value") >= enough)
    # Stored as a table, whose size lets Spark send it to all tasks while it is small.
    values.write.parquet(path := shared.new_folder(spark, "repeated-values"))
    values = spark.read.parquet(path)
    met = held.select(F.explode("entities").alias("value"), "terms", "weight").join(values, "value").select(
        "value", "n_value", F.explode("terms").alias("term"), "weight").groupBy("value", "n_value", "term").agg(
        F.sum("weight").alias("both"))
    pairs = shared.checkpointed(met.where(F.col("both") >= enough))
    counts = shared.checkpointed(document_counts(texts, marked(pairs.select("term").distinct())))
    all_documents = counts.where("term = ''").first()
    total = F.lit(float(max(all_documents["n"] if all_documents else 0, 2)))
    n, share = F.greatest("n", "both"), F.least("n_value", total - 1) / total
    told = F.log(F.col("both") / n / share) / -F.log(share)
    # Minus the log of a bound on the chance that so many of the word's documents have the value.
    apart = n - F.col("both")
    surprise = F.col("both") * F.log(F.col("both") / n / share) + F.when(
        apart > 0, apart * F.log(apart / n / (1 - share))).otherwise(0)
    found = pairs.join(counts, "term").where((told >= threshold) & (surprise >= math.log(max(met.count(), 1) / chance)))
    return shared.checkpointed(found.select("term").distinct())


def term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Where ``terms`` occur: doc_id, text_key and an array of (start, end)."""
    spark = texts.sparkSession
    sent = spark.sparkContext.broadcast(marked(terms))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            rows = []
            for doc_id, key, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "text"))):
                if any(sent.value[slot(w)] for w in {x.strip(MARKS).lower() for x in text.split()}):
                    rows += [(doc_id, key, *w) for w in words_outside(text, find_spans(text)) if sent.value[slot(w[0])]]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 2, pa.string(), *[pa.int64()] * 2))],
                    names=["doc_id", "text_key", "term", "start", "end"])

    found = texts.mapInArrow(find, "doc_id long, text_key long, term string, start long, end long")
    spans = found.join(terms, "term").groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("terms"))
    # Stored as a table, whose size lets Spark send it to all tasks while it is small.
    spans.write.parquet(path := shared.new_folder(spark, "term-spans"))
    return spark.read.parquet(path).select(F.col("doc_id").alias("term_id"), F.col("text_key").alias("term_key"), "terms")


def with_terms(docs: DataFrame, threshold: float, min_contexts: int) -> DataFrame:
    """``docs`` with the column ``terms``: where disclosing words are."""
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    texts = shared.texts_of(docs).withColumn("text_key", F.xxhash64("text"))
    spans = term_spans(texts, disclosing_terms(texts, threshold, min_contexts))
    match = docs["doc_id"].eqNullSafe(spans["term_id"]) & (key == spans["term_key"])
    return docs.join(spans, match, "left").drop("term_id", "term_key")


def all_spans(text: str, terms: list[dict] | None) -> list[Span]:
    return find_spans(text) + [("term", t["start"], t["end"]) for t in terms or []]


def personal_data(docs: DataFrame, threshold: float = 0.95, min_contexts: int = 3) -> DataFrame:
    """doc_id and the spans of each document, an array of (kind, start, end) by kind and place."""
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(text, terms)]
                     for text, terms in zip(batch["text"].to_pylist(), batch["terms"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, schema.field("spans").type)], schema=schema)

    rows = with_terms(shared.texts_of(docs), threshold, min_contexts)
    return rows.select("doc_id", "text", "terms").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def sanitised(text: str, spans: list[Span]) -> str:
    """``text`` with each span generalised to its kind; where spans overlap, the first kind found covers both."""
    out, at = [], 0
    for a, b, kind in sorted((a, b, kind) for kind, a, b in spans):
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, threshold: float = 0.95, min_contexts: int = 3) -> DataFrame:
    """``docs`` with personal data and disclosing words in ``text`` generalised to their kinds. NULL stays NULL."""

    @F.arrow_udf("string")
    def clean(text: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array([t if t is None else sanitised(t, all_spans(t, own))
                         for t, own in zip(text.to_pylist(), terms.to_pylist())], pa.string())

    plain = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    rows = with_terms(plain, threshold, min_contexts).withColumn("clean", clean("text", "terms"))
    return rows.select(*(F.col("clean").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
