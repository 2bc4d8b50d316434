"""Quality selection by importance resampling with hashed n-gram models.

Two generative models are counted over the same hashed words and word pairs: one of the
target text (documents labelled good), one of the raw text (all documents). A
document's log weight says how much likelier the target model makes it, and
documents are sampled without replacement by weight: each gets its log weight
plus Gumbel noise, and the largest k are kept.

Most n-grams are rare, and their ratios are noise that would drown what a few tell.
So each ratio is weighed by the belief that it is real: labelled documents say how much better
their counts fit an n-gram that good documents avoid than one they use as all others do, and
``WORD_PRIOR`` and ``PAIR_PRIOR`` say how few n-grams are like that. Many weakly
supported n-grams thereby add up, and a long text isn't blamed for having many rare ones.
An n-gram that returns in a text counts again, by the logarithm of how often.

Copies would repeat one text's words, so every document counts by one over the size
of its family of near copies. One extra feature stands for any word said five times in a row.

At most ``max_labels`` good labels and as many others are read, those with the smallest hashes of
their ids. N-grams are told apart by 64-bit hashes. Those with any belief need two labelled documents that
aren't good, so their number, and what is sent to all tasks, is bounded by ``max_labels`` and not by the
corpus. A NULL or empty text has weight zero: nothing speaks against it. Rows with the same id and text
are kept or dropped together. Unless there are labels of both kinds all documents are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layercake.llm import families, shared

REPEATS = 5
REPEATED = np.uint64(xxh64_intdigest("one word many times in a row"))
#: The share of words, and of word pairs, that good documents are expected to avoid.
WORD_PRIOR, PAIR_PRIOR = 1e-4, 1e-6
#: How many times rarer such an n-gram is expected to be in good documents.
AVOIDED = 20
#: Beliefs below this change no weight that matters.
LEAST_BELIEF = 1e-3
#: Bytes of text counted at once; a task's arrays take some 20 times as much.
SLICE = 1_000_000
#: Counts of so many n-grams make one row.
BLOCK = 1024


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (even) and word pairs (odd), and the place of the text that each is from."""
    words, text = families.words_of(texts)
    together = text[1:] == text[:-1]
    same = (words[1:] == words[:-1]) & together
    runs = np.convolve(same, np.ones(REPEATS - 1), "valid") if len(same) >= REPEATS - 1 else same[:0]
    repeated = np.flatnonzero(runs == REPEATS - 1)
    pairs = families.scrambled(words[:-1] * np.uint64(3) + words[1:], 9)[together]
    odd = np.uint64(1)
    hashes = np.r_[np.r_[words, np.full(len(repeated), REPEATED)] & ~odd, pairs | odd]
    return hashes.view(np.int64), np.r_[text, text[repeated], text[:-1][together]]


def tallied(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each text, the texts they are from, and how often they occur there."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (text[1:] != text[:-1])][:len(values)])
    return values[starts], text[starts], np.diff(np.r_[starts, len(values)])


def placed(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``tallied`` for the places in the sorted ``known`` of the n-grams that are there."""
    hashes, text = ngrams(texts)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    found = known[at] == hashes
    return tallied(at[found], text[found])


def labelled_sample(labels: DataFrame, max_labels: int) -> DataFrame:
    """doc_id and whether it is good, 1 or 0, for at most ``max_labels`` documents of each kind."""
    good = F.expr("int(quality = 1 AND toxic = 0)")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), good.alias("good")).dropna().groupBy("doc_id").agg(
        F.min("good").alias("good"))
    others, target = (known.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
                      for kind in (0, 1))
    return shared.stored(others.union(target), "labels")


def avoided_ngrams(labelled: DataFrame) -> pa.Table:
    """N-grams that good documents seem to avoid: ``ngram``, in how many ``good`` ones it is, and the ``belief`` in that."""
    known, good = labelled.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("good"))).first()
    share = good / known if known else 0.0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shared.slices(batches):
            hashes, text, _ = tallied(*ngrams(batch["text"]))
            values, at = np.unique(hashes, return_inverse=True)
            weight = batch["weight"].to_numpy()
            sums = (np.bincount(at, own[text], len(values)) for own in (weight, weight * batch["good"].to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(values), *(pa.array(x.astype(np.float32)) for x in sums)],
                                             names=["ngram", "known", "good"])

    counts = labelled.select("text", "weight", "good").mapInArrow(count, "ngram long, known float, good float").groupBy(
        "ngram").agg(F.sum("known").alias("known"), F.sum("good").alias("good"))
    if not 0 < share < 1:
        counts = counts.limit(0)
        share = 0.5
    prior = F.when(F.col("ngram").bitwiseAND(F.lit(1)) == 0, WORD_PRIOR).otherwise(PAIR_PRIOR)
    others = F.col("known") - F.col("good")
    odds = prior * F.exp(others * float(np.log((1 - share / AVOIDED) / (1 - share))) - F.col("good") * float(np.log(AVOIDED)))
    belief = 1 - 1 / (1 + odds)
    return counts.where(others > 1.5).select("ngram", "good", belief.alias("belief")).where(
        F.col("belief") > LEAST_BELIEF).orderBy("ngram").toArrow()


def blocks_of(totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``totals`` as one row for each ``BLOCK`` of them that has any but zeros."""
    blocks = totals.reshape(-1, BLOCK)
    used = np.flatnonzero(blocks.any(axis=1))
    ends = np.arange(len(used) + 1, dtype=np.int32) * BLOCK
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.ListArray.from_arrays(ends, blocks[used].ravel())], names=["block", "n"])


def log_ratios(texts: DataFrame, known: DataFrame, smoothing: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that good documents avoid, sorted, and the log of how often these have each over how often all have it."""
    texts = families.weighted(texts)
    # At most max_labels small rows of each kind are sent to all tasks.
    labelled = texts.join(F.broadcast(known), "doc_id")
    avoided = avoided_ngrams(labelled)
    hashes = avoided["ngram"].to_numpy()
    if not len(hashes):
        return hashes, np.zeros(0)
    sent = texts.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(-(-len(sent.value) // BLOCK) * BLOCK)
        for batch in shared.slices(batches, size=SLICE):
            at, text, _ = placed(batch["text"], sent.value)
            totals += np.bincount(at, batch["weight"].to_numpy()[text], len(totals))
        yield from blocks_of(totals)

    def add(block: pa.Table) -> pa.Table:
        sums = pc.list_flatten(block["n"]).to_numpy().reshape(-1, BLOCK).sum(axis=0)
        return pa.table({"block": block["block"].slice(0, 1), "n": pa.array([sums], pa.list_(pa.float64()))})

    schema = "block long, n array<double>"
    found = texts.select("text", "weight").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).toArrow()
    raw = np.zeros((-(-len(hashes) // BLOCK), BLOCK))
    if found.num_rows:
        raw[found["block"].to_numpy()] = pc.list_flatten(found["n"]).to_numpy().reshape(-1, BLOCK)
    raw = raw.ravel()[:len(hashes)]
    share = labelled.agg(F.sum(F.col("weight") * F.col("good"))).first()[0] / texts.agg(F.sum("weight")).first()[0]
    times = np.maximum((raw * share + smoothing) / (avoided["good"].to_numpy() + smoothing), 1)
    belief = avoided["belief"].to_numpy()
    return hashes, -np.log(1 - belief + belief * times)


def log_weights(texts: DataFrame, hashes: np.ndarray, ratios: np.ndarray) -> DataFrame:
    """doc_id, text_key and log_weight of every document."""
    sent = texts.sparkSession.sparkContext.broadcast((hashes, ratios))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = sent.value
        for batch in shared.slices(batches, size=SLICE):
            weights = np.zeros(batch.num_rows)
            if len(known):
                at, text, times = placed(batch["text"], known)
                weights += np.bincount(text, values[at] * np.log2(1 + times), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(weights)],
                                             names=["doc_id", "text_key", "log_weight"])

    return texts.select("doc_id", "text_key", "text").mapInArrow(score, "doc_id long, text_key long, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000, bins: int = 1000) -> float:
    """The k-th largest value, by counting in ever narrower bins until a bin holds a few rows."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        own = rows.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / (high - low) * bins), F.lit(bins - 1))
        found = own.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column), F.max(column)).collect()
        for _, n, least, most in sorted(found, reverse=True):
            if above + n >= k:
                break
            above += n
        if n <= few:
            values = rows.where(F.col(column).between(least, most)).select(column).collect()
            return sorted((v for v, in values), reverse=True)[k - above - 1]
        low, high = least, most
    return low


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, strong: float = -3.0, sharpness: float = 10.0,
             max_labels: int = 100_000, seed: int = 7) -> DataFrame:
    """doc_id, text_key (the text's xxhash64), log_weight, the noisy sampling key, and whether the document is kept.

    ``labels`` has doc_id, quality and toxic; the target is quality 1 and toxic 0.
    ``k`` documents are sampled; by default as many as have a log weight over
    ``strong``. ``sharpness`` multiplies log weights before the noise is added:
    the higher, the less chance decides.
    """
    texts = shared.texts_of(docs).withColumn("text_key", F.xxhash64("text"))
    found = log_ratios(texts, labelled_sample(labels, max_labels))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_key", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    weighed = shared.checkpointed(log_weights(texts, *found).withColumn(
        "sampling_key", F.col("log_weight") * sharpness - F.log(-F.log(uniform))))
    n, fit = weighed.agg(F.count("*"), F.count_if(F.col("log_weight") > strong)).first()
    k = fit if k is None else k
    least = float("-inf") if k >= n else kth_largest(weighed, "sampling_key", k) if k else float("inf")
    return weighed.withColumn("kept", F.col("sampling_key") >= least)


def keep_resampled(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, as they are."""
    gone = shared.beside_texts(shared.stored(resample(docs, labels, **settings).where("NOT kept").select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct(), "dropped"))
    match = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == gone["gone_key"])
    return docs.join(gone, match, "left_anti")
