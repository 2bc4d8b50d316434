"""Keyed DataFrame operators: one row per key, version chains, per-key pre-aggregation.

``keep_one_per_key`` is written as a grouped ``min`` over a struct of sort keys
instead of ``row_number() = 1`` over a window. The aggregate is combined on the
map side before the shuffle, so a key that holds a large share of all rows
reaches the exchange as one partial row per task instead of every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_parts(df: DataFrame, order: Sequence[tuple[str, str, str]]) -> list[Column]:
    """Struct fields that compare like ``ORDER BY`` with explicit direction and NULL placement.

    ``order`` holds (column, "asc" | "desc", "first" | "last") triples. Only
    numeric and date columns may be descending.
    """
    parts: list[Column] = []
    types = dict(df.dtypes)
    for name, direction, nulls in order:
        c = F.col(name)
        parts.append(c.isNotNull() if nulls == "first" else c.isNull())
        if direction == "asc":
            parts.append(c)
        elif types[name] == "date":
            parts.append(-F.unix_date(c))
        elif types[name] in ("tinyint", "smallint", "int", "bigint"):
            parts.append(-c.cast("decimal(20,0)"))
        else:
            raise TypeError(f"descending order on {name} ({types[name]}) is not supported")
    return parts


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Keeps, per key, the first row under ``order``; NULL keys form one group.

    ``order`` must end with enough columns to break every tie between rows that
    are not exact repeats, so the kept row is deterministic. Exact repeats
    collapse to one row.
    """
    payload = [c for c in df.columns if c not in keys]
    ordered = [name for name, _, _ in order]
    carry = [c for c in payload if c not in ordered]
    sort_fields = _sort_parts(df, order)
    best = F.min(F.struct(
        *[p.alias(f"_k{i}") for i, p in enumerate(sort_fields)],
        *[F.col(c) for c in ordered if c not in keys],
        *[F.col(c) for c in carry],
    )).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*df.columns)


def next_value_by_buckets(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[tuple[str, str, str]],
    value: str,
    alias: str,
    unit: str = "month",
) -> DataFrame:
    """Adds the next row's ``value`` within ``partition`` under ``order``, like ``lead``, without one task per key.

    The first ``order`` column must be a date or timestamp sorted ascending
    with NULLs first. Rows are bucketed by that column's calendar ``unit``;
    the lead is taken within each (key, bucket), and the last row of a bucket
    takes the first row of the key's next bucket, found by a window over one
    row per bucket. A key with very many rows thus spreads over as many tasks
    as it has buckets, and the per-key window only sees its buckets.
    """
    first_col, direction, nulls = order[0]
    if direction != "asc" or nulls != "first":
        raise ValueError("the first order column must be ascending with NULLs first")
    keys = list(partition)
    staged = df.withColumn("_bucket", F.trunc(F.col(first_col).cast("date"), unit))
    sort_cols = [F.col(n).asc_nulls_first() if (d, nl) == ("asc", "first") else
                 F.col(n).asc_nulls_last() if d == "asc" else
                 F.col(n).desc_nulls_first() if nl == "first" else F.col(n).desc_nulls_last()
                 for n, d, nl in order]
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*sort_cols)
    staged = staged.withColumn("_next_in", F.lead(F.struct(F.col(value).alias("v")), 1).over(inner))
    firsts = staged.groupBy(*keys, "_bucket").agg(
        F.min(F.struct(*[p.alias(f"_s{i}") for i, p in enumerate(_sort_parts(staged, order))],
                       F.col(value).alias("v"))).alias("_first"))
    across = Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first())
    following = firsts.select(
        *[F.col(k).alias(f"_nk_{k}") for k in keys], F.col("_bucket").alias("_nk__bucket"),
        F.lead(F.struct(F.col("_first.v").alias("v")), 1).over(across).alias("_next_bucket"))
    on = None
    for k in [*keys, "_bucket"]:
        c = staged[k].eqNullSafe(following[f"_nk_{k}"])
        on = c if on is None else on & c
    joined = staged.join(following, on, "left")
    nxt = F.when(F.col("_next_in").isNotNull(), F.col("_next_in.v")).otherwise(F.col("_next_bucket.v"))
    return joined.select(*df.columns, nxt.alias(alias))


def distinct_row_counts(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key: all rows and distinct whole rows over ``columns`` (NULL equal to NULL).

    Two aggregation levels, each combined on the map side, instead of a
    count-distinct over a struct.
    """
    cols = list(dict.fromkeys([*keys, *columns]))
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
