"""Generic data-quality operators. Each returns the offending rows or values as a DataFrame.

None of them collects rows to the driver; a report counts them with
aggregates (see ``layercake.plans.quality``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.functions.cleanse import padded_either_end, starts_padded


def check_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts.

    NULL keys form one group. The count is combined on the map side, so a
    heavily repeated key costs one partial row per task.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    return counted.filter((F.col("row_count") > 1) | any_null)


def padding_condition(cols: Sequence[str], trailing: bool = False) -> Column:
    """True when any of ``cols`` is padded: leading spaces only, or either end when ``trailing``."""
    test = padded_either_end if trailing else starts_padded
    cond = None
    for c in cols:
        cond = test(c) if cond is None else cond | test(c)
    return F.coalesce(cond, F.lit(False))


def check_whitespace(df: DataFrame, cols: Sequence[str], trailing: bool = False,
                     output: Sequence[str] | None = None) -> DataFrame:
    """Rows where any listed column is padded. NULL is never flagged.

    Without ``trailing`` the test ignores trailing spaces, as a comparison that
    pads the shorter string does, so only leading padding counts.
    """
    return df.filter(padding_condition(cols, trailing)).select(*(output or cols))


def profile_domain(df: DataFrame, col: str, allowed: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of ``col``, NULL included; with ``allowed``, only the unexpected ones."""
    out = df.select(col).distinct()
    if allowed is not None:
        out = out.filter(~F.coalesce(F.col(col).isin(list(allowed)), F.lit(False)))
    return out


def out_of_range(col: str, lo=None, hi=None, allow_null: bool = True) -> Column:
    c = F.col(col)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    if not allow_null:
        cond = cond | c.isNull()
    return F.coalesce(cond, F.lit(False))


def check_range(df: DataFrame, col: str, lo=None, hi=None, allow_null: bool = True,
                distinct: bool = False) -> DataFrame:
    """Values outside the inclusive bounds ``lo``..``hi``; NULLs flagged unless ``allow_null``."""
    out = df.filter(out_of_range(col, lo, hi, allow_null)).select(col)
    return out.distinct() if distinct else out


def date_order_condition(earlier: str, laters: Sequence[str]) -> Column:
    cond = None
    for later in laters:
        c = F.col(earlier) > F.col(later)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def check_date_order(df: DataFrame, earlier: str, laters: Sequence[str],
                     output: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``earlier`` is after any of ``laters``; comparisons with NULL pass."""
    return df.filter(date_order_condition(earlier, laters)).select(*(output or df.columns))


def amount_inconsistent(amount: str, qty: str, price: str) -> Column:
    """Amount unequal to quantity x price, or any of the three NULL or at most 0."""
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    return (
        a.isNull() | q.isNull() | p.isNull()
        | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
    )


def check_amount(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples that are inconsistent, NULL or not positive, sorted."""
    return (
        df.filter(amount_inconsistent(amount, qty, price))
        .select(amount, qty, price)
        .distinct()
        .orderBy(F.col(amount).asc_nulls_first(), F.col(qty).asc_nulls_first(), F.col(price).asc_nulls_first())
    )

