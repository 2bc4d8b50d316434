"""How the sources of each language differ in their words, with exact integer arithmetic.

Terms are runs of letters, where every character beyond ASCII counts as one. A language keeps
the terms that at least ``least_docs`` of its documents hold. A source's share of a term, in
billionths and smoothed by one, is ``p = 1 + floor(10^9 (n + 1) / (N + V))`` for n
uses among N of V kept terms, and two shares differ by ``floor((p - q)^2 / q)``.

A share depends on the count alone, so terms are never compared one by one:
terms with the same pair of counts form a cell. The difference is
computed once per cell and weighted by the number of terms in it. For the terms
that stand out in a source, cells are ranked by their value with running numbers of
terms, cells of equal value together, and only the cells that reach the limit are
expanded to terms. For two sources, cells are counted only where both use a term; all
other terms follow from each source's own counts.

NULL texts, languages and sources are read as ''. Every row is a document of its own, repeated
or not. A source without terms takes part with counts of zero. An empty table gives an empty
result. The comparison of sources grows with the square of the number of sources in a language, as its result does.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm import shared

#: Turns the bytes of a text to lower case where they are ASCII letters, and to a space where they belong to no term.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
#: Terms by source that a task counts before it hands them on.
MOST_COUNTED = 1_000_000
GROUP = ["lang", "source"]


def share(n: str | Column, total: str, terms: str = "v") -> Column:
    """The smoothed share, in billionths, of a term used ``n`` times among ``total`` uses of ``terms`` terms."""
    n = F.col(n) if isinstance(n, str) else n
    above = (n + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", above, F.greatest(F.col(total) + F.col(terms), F.lit(1)).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def term_counts(docs: DataFrame) -> DataFrame:
    """Uses ``n`` of each term by language and source, and the number of ``docs`` that hold it.

    All rows of a language's term lie in one partition, already summed by task and source.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, held = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in uses.items():
                terms = pa.array(own.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(first := pa.array(np.zeros(len(own), int))), pa.array([source]).take(first), terms,
                     pa.array(own.values(), pa.int64()), pa.array(map(held[lang, source].__getitem__, own), pa.int64())],
                    names=[*GROUP, "term", "n", "docs"])
            uses.clear()
            held.clear()

        for batch in shared.slices(batches):
            for text, *group in zip(*(batch[c].to_pylist() for c in ("text", *GROUP))):
                terms = text.translate(LETTERS).split()
                uses[tuple(group)].update(terms)
                held[tuple(group)].update(set(terms))
            if sum(map(len, uses.values())) > MOST_COUNTED:
                yield from counted()
        yield from counted()

    texts = docs.select(F.col("text").cast("binary").alias("text"), *GROUP)
    parts = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return parts.repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def ranked(values: DataFrame, limit: int | None = None) -> DataFrame:
    """``rank`` within each group by falling value, then by item in the order of its UTF-8 bytes."""
    out = values.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")))
    return out if limit is None else out.where(F.col("rank") <= limit)


def telling_terms(counts: DataFrame, groups: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` terms of each source whose share most exceeds the language's share."""
    p, q = share("n", "total"), share("lang_n", "lang_total")
    cells = counts.groupBy(*GROUP, "n", "lang_n").agg(F.count("*").alias("terms")).join(groups, GROUP)
    cells = cells.select(*GROUP, "n", "lang_n", "terms", p.alias("p"), q.alias("q")).where("p > q")
    cells = cells.withColumn("value", difference(F.col("p"), F.col("q")))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    equal = cells.groupBy(*GROUP, "value").agg(F.sum("terms").alias("terms"))
    # Every value has a term at least, so no group needs more than ``limit`` values.
    equal = equal.withColumn("k", F.row_number().over(by_value)).where(F.col("k") <= limit)
    before = F.coalesce(F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    needed = equal.withColumn("before", before).where(F.col("before") < limit).groupBy(*GROUP).agg(F.min("value").alias("least"))
    chosen = shared.stored(cells.join(needed, GROUP).where("value >= least").select(*GROUP, "n", "lang_n", "value"), "telling-cells")
    terms = counts.join(chosen, [*GROUP, "n", "lang_n"]).select(*GROUP, F.col("term").alias("item"), "value")
    return ranked(terms, limit)


def source_differences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """For each source, every other source of its language with their difference summed over all kept terms."""
    one = groups.select("lang", "source", "v", "total")
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    pairs = shared.stored(one.join(other, "lang").where("source != item"), "source-pairs")
    value = lambda n, m: difference(share(n, "total"), share(m, "other_total")).cast("decimal(20,0)")
    none = F.lit(0).cast("long")
    both_none = value(none, none)

    def summed(cells: DataFrame, on: list[str], gain: Column) -> DataFrame:
        gain = gain * F.col("terms").cast("decimal(18,0)")
        return cells.join(pairs, on).select("lang", "source", "item", gain.cast("decimal(38,0)").alias("value"))

    own = counts.groupBy(*GROUP, "n").agg(F.count("*").alias("terms"))
    others = own.select("lang", F.col("source").alias("item"), F.col("n").alias("m"), "terms")
    left = counts.select("lang", "term", "source", "n")
    right = counts.select("lang", "term", F.col("source").alias("item"), F.col("n").alias("m"))
    shared_cells = (left.join(right, ["lang", "term"]).where("source < item")
                    .groupBy("lang", "source", "item", "n", "m").agg(F.count("*").alias("terms")))
    turned = shared_cells.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                                 F.col("m").alias("n"), F.col("n").alias("m"), "terms")
    parts = [
        pairs.select("lang", "source", "item", (both_none * F.col("v").cast("decimal(18,0)")).cast("decimal(38,0)").alias("value")),
        summed(own, GROUP, value("n", none) - both_none),
        summed(others, ["lang", "item"], value(none, "m") - both_none),
        summed(shared_cells.unionByName(turned), ["lang", "source", "item"],
               value("n", "m") - value("n", none) - value(none, "m") + both_none),
    ]
    every = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return ranked(every.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value")))


def audit(docs: DataFrame, least_docs: int = 3, limit: int = 200) -> DataFrame:
    """Both comparisons of all ``docs`` (text, lang, source).

    Part ``pair`` compares a source with each other source of its language, and part ``term`` lists the terms
    that it uses most above the language as a whole.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", *GROUP)))
    whole = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumns({"lang_n": F.sum("n").over(whole), "lang_docs": F.sum("docs").over(whole)})
    counts = shared.checkpointed_in_place(counts.where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs"))
    kept = counts.groupBy("lang", "term").agg(F.max("lang_n").alias("lang_n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*GROUP).distinct().join(langs, "lang", "left").join(totals, GROUP, "left").na.fill(0)
    groups = shared.stored(groups, "sources")
    part = lambda rows, name: rows.select(*GROUP, F.lit(name).alias("part"), "item", "value", "rank")
    return part(source_differences(counts, groups), "pair").union(part(telling_terms(counts, groups, limit), "term"))
