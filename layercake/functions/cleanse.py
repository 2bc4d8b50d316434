"""Column expressions for cleansing values.

Every function maps Columns to a Column built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call Python
per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.rules import UNKNOWN


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Removes leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(col(c))


def normalized_code(c: str | Column) -> Column:
    """The value with spaces trimmed and upper-cased, as codes are compared."""
    return F.upper(F.trim(col(c)))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Looks up the trimmed, upper-cased code; unknown, blank and NULL give ``default``."""
    key = normalized_code(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(key == F.lit(code), F.lit(label)) if expr is None else expr.when(key == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def standardize(c: str | Column, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Expands aliases; NULL or blank gives ``blank``; other values pass through trimmed, in their own case."""
    value = col(c)
    key = normalized_code(value)
    expr = None
    for alias, name in aliases.items():
        cond = key == F.lit(alias)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    blank_cond = value.isNull() | (F.trim(value) == F.lit(""))
    expr = F.when(blank_cond, F.lit(blank)) if expr is None else expr.when(blank_cond, F.lit(blank))
    return expr.otherwise(F.trim(value))


def category_id(key: str | Column, head_len: int = 5) -> Column:
    """Characters 1..head_len of a composite key, with every '-' turned into '_'."""
    return F.replace(F.substring(col(key), 1, head_len), F.lit("-"), F.lit("_"))


def key_tail(key: str | Column, start: int = 7) -> Column:
    """The key from character ``start`` on; '' when shorter, NULL when NULL."""
    k = col(key)
    return F.substring(k, start, 2_147_483_647)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Removes one leading ``prefix`` compared without regard to case; no trimming."""
    value = col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(value, 1, n)) == F.lit(prefix.upper()),
        F.substring(value, n + 1, 2_147_483_647),
    ).otherwise(value)


def remove_separators(c: str | Column, sep: str = "-") -> Column:
    """Trims spaces, then removes every ``sep``."""
    return F.replace(F.trim(col(c)), F.lit(sep), F.lit(""))


def null_after(c: str | Column, as_of: _dt.date) -> Column:
    """NULL for dates after ``as_of``; other values, very old ones included, stay."""
    value = col(c)
    return F.when(value <= F.lit(as_of), value)


def is_eight_digits(c: str | Column) -> Column:
    return col(c).between(10_000_000, 99_999_999)


def calendar_date(c: str | Column) -> Column:
    """The date of an 8-digit ``yyyyMMdd`` integer; NULL for other values and impossible dates.

    As ``yyyy-MM-dd`` text it needs no pattern to be parsed, which takes a fraction of the time.
    """
    text = col(c).cast("string")
    dashed = F.overlay(F.overlay(text, F.lit("-"), 7, 0), F.lit("-"), 5, 0)
    return F.when(is_eight_digits(c), dashed.try_cast("date"))


def int_to_date(c: str | Column, on_invalid: str = "error") -> Column:
    """Turns a ``yyyyMMdd`` integer into a date.

    NULL, values at most 0 and values that are not 8 digits long give NULL. An
    8-digit value that is no calendar date raises when ``on_invalid`` is
    ``"error"`` and gives NULL when it is ``"null"``.
    """
    value = col(c)
    parsed = calendar_date(value)
    if on_invalid == "null":
        return parsed
    if on_invalid != "error":
        raise ValueError(f"on_invalid must be 'error' or 'null', not {on_invalid!r}")
    return F.when(is_eight_digits(value), F.coalesce(
        parsed,
        F.raise_error(F.concat(F.lit("impossible date: "), value.cast("string"))).cast("date"),
    ))


def checked_int(value: Column, what: str) -> Column:
    """Casts a bigint expression to int, raising when it leaves the int range."""
    overflow = F.raise_error(F.concat(F.lit(f"integer overflow in {what}: "), value.cast("string"))).cast("int")
    return F.coalesce(value.try_cast("int"), F.when(value.isNotNull(), overflow))


def expected_amount(qty: str | Column, price: str | Column) -> Column:
    """quantity x |price| as a bigint."""
    return col(qty).cast("bigint") * F.abs(col(price).cast("bigint"))


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """The amount, replaced by quantity x |price| when NULL, at most 0 or definitely unequal to it.

    If that product is no int, it is unequal to every amount, so it raises. It is checked only where it is taken: the
    JVM doesn't compile very long methods, and lines are then cleaned several times slower.
    """
    a = col(amount)
    e = expected_amount(qty, price)
    return F.when(a.isNull() | (a <= 0) | (a != e), checked_int(e, "quantity x price")).otherwise(a)


def derived_price(price: str | Column, new_amount: Column, qty: str | Column) -> Column:
    """The price, or the repaired amount divided by quantity (toward zero) when NULL or at most 0.

    A zero or NULL quantity gives NULL.
    """
    p = col(price)
    quotient = F.call_function("div", new_amount, F.nullif(col(qty), F.lit(0)))
    return F.when(p.isNull() | (p <= 0), checked_int(quotient, "derived price")).otherwise(p)


def starts_padded(c: str | Column) -> Column:
    """True when the value differs from its trimmed form with trailing spaces ignored.

    This is the padding test of a comparison that ignores trailing spaces: in
    effect, values that begin with a space before other text.
    """
    value = col(c)
    return F.rtrim(value) != F.trim(value)


def padded_either_end(c: str | Column) -> Column:
    """True when the value starts or ends with a U+0020 space."""
    value = col(c)
    return value.startswith(" ") | value.endswith(" ")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def quarter_start(c: str | Column) -> Column:
    return F.trunc(col(c), "quarter")


def year_start(c: str | Column) -> Column:
    return F.trunc(col(c), "year")


def month_index(c: str | Column) -> Column:
    """12 x year + month, to count whole calendar months between dates."""
    value = col(c)
    return F.year(value) * 12 + F.month(value)


def whole_years(born: str | Column, as_of: _dt.date) -> Column:
    """Whole years of age on ``as_of``."""
    b = col(born)
    as_of_num = as_of.year * 10000 + as_of.month * 100 + as_of.day
    born_num = F.year(b) * 10000 + F.month(b) * 100 + F.dayofmonth(b)
    return F.floor((F.lit(as_of_num) - born_num) / 10000).cast("int")


def nulls_first_key(c: str | Column) -> list[Column]:
    """Sort key parts that order ``c`` ascending with NULLs first inside a struct."""
    value = col(c)
    return [value.isNotNull(), value]


def nulls_last_key(c: str | Column) -> list[Column]:
    """Sort key parts that order ``c`` ascending with NULLs last inside a struct."""
    value = col(c)
    return [value.isNull(), value]
