"""Interval operators over versioned rows: the version valid at a date, and overlapping versions.

Spark has no as-of or interval join. Both operators here are built from
equi-joins and aggregates so that no task enumerates all pairs of versions
of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_at_date(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    fact_date: str,
    key: str,
    start: str,
    end: str,
    order: list[str],
    carry: list[str],
    prefix: str = "",
) -> DataFrame:
    """Attaches to every fact row the version of its key valid on its date.

    A version is valid when ``start <= date`` and ``end`` is NULL or
    ``>= date``. Of several valid versions the greatest by ``order`` wins.
    Fact rows are first reduced to distinct (key, date) pairs, the lookup is
    resolved on those, and the result is joined back on (key, date) with at
    most one match per pair. Fact rows are therefore never multiplied, their
    repeats stay, and the join keys include the date, so one heavily sold
    key spreads over many join partitions.
    """
    pairs = facts.select(F.col(fact_key).alias("_k"), F.col(fact_date).alias("_d")) \
        .where(F.col("_k").isNotNull() & F.col("_d").isNotNull()).distinct()
    v = versions.select(F.col(key).alias("_k"), F.col(start).alias("_s"), F.col(end).alias("_e"),
                        *[F.col(c).alias(f"_o_{c}") for c in order],
                        *[F.col(c).alias(f"_c_{c}") for c in carry])
    valid = pairs.join(v, "_k").where(
        (F.col("_s") <= F.col("_d")) & (F.col("_e").isNull() | (F.col("_e") >= F.col("_d"))))
    best = valid.groupBy("_k", "_d").agg(F.max(F.struct(
        *[F.col(f"_o_{c}") for c in order], *[F.col(f"_c_{c}") for c in carry])).alias("_best"))
    lookup = best.select(
        F.col("_k").alias("_lk"), F.col("_d").alias("_ld"),
        *[F.col(f"_best._c_{c}").alias(f"{prefix}{c}") for c in carry])
    joined = facts.join(lookup, (facts[fact_key] == lookup["_lk"]) & (facts[fact_date] == lookup["_ld"]), "left")
    return joined.drop("_lk", "_ld")


def overlapping_versions(versions: DataFrame, key: str, ident: str, start: str, end: str,
                         bucket: str = "month") -> DataFrame:
    """Pairs of versions of one key whose [start, end] periods overlap; a NULL end is open.

    Output: key, ``ident`` of each side (a < b), ``overlap_start`` (the later
    start) and ``overlap_end`` (the earlier end, NULL when both are open).

    A pair overlaps exactly when the version that starts earlier is still
    valid on the day the other starts. So every version is spread over the
    calendar buckets it covers (open ends up to the key's latest start), and
    each version is joined only with the versions covering the bucket of its
    own start. Candidates are then checked exactly. Versions of a key that
    never meet are never paired, unlike a self-join on the key.
    """
    v = versions.select(F.col(key).alias("k"), F.col(ident).alias("id"), F.col(start).alias("s"),
                        F.col(end).alias("e")) \
        .where(F.col("k").isNotNull() & F.col("id").isNotNull() & F.col("s").isNotNull()).distinct()
    horizon = v.groupBy("k").agg(F.max("s").alias("h"))
    step = F.expr(f"INTERVAL 1 {bucket.upper()}")
    covering = v.join(horizon, "k").where(F.col("e").isNull() | (F.col("e") >= F.col("s"))).select(
        "k", F.col("id").alias("x_id"), F.col("s").alias("x_s"), F.col("e").alias("x_e"),
        F.explode(F.sequence(F.trunc("s", bucket), F.trunc(F.least(F.coalesce("e", "h"), "h"), bucket), step))
        .alias("b"))
    starting = v.select("k", F.col("id").alias("y_id"), F.col("s").alias("y_s"), F.col("e").alias("y_e"),
                        F.trunc("s", bucket).alias("b"))
    cand = starting.join(covering, ["k", "b"]).where(
        (F.col("x_id") != F.col("y_id"))
        & ((F.col("x_s") < F.col("y_s")) | ((F.col("x_s") == F.col("y_s")) & (F.col("x_id") < F.col("y_id"))))
        & (F.col("x_e").isNull() | (F.col("x_e") >= F.col("y_s")))
        & (F.col("y_e").isNull() | (F.col("y_e") >= F.col("x_s")))
    )
    pairs = cand.select(
        F.col("k").alias(key),
        F.least("x_id", "y_id").alias(f"{ident}_a"),
        F.greatest("x_id", "y_id").alias(f"{ident}_b"),
        F.greatest("x_s", "y_s").alias("overlap_start"),
        F.least("x_e", "y_e").alias("overlap_end"),
        (F.col("x_e").isNull() & F.col("y_e").isNull()).alias("_open"),
    )
    return pairs.groupBy(key, f"{ident}_a", f"{ident}_b").agg(
        F.min("overlap_start").alias("overlap_start"),
        F.when(F.max(F.col("_open").cast("int")) == 1, F.lit(None).cast("date"))
        .otherwise(F.max("overlap_end")).alias("overlap_end"),
    )
