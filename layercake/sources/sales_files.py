"""Parsing the daily sales extract files, kept as one row per file line.

Line 1 of every file is its header and is skipped. Of the other lines, one
final carriage return is removed; the rest must split on commas into exactly
the nine sales fields. Quotes and spaces are ordinary characters, so a
padded or quoted number is a reject rather than being silently repaired.
Every step is a column expression over the lines, so parsing is one narrow
stage however many files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.functions.cleanse import calendar_date
from layercake.rules import STRING_WIDTH
from layercake.schemas import SALES_COLUMNS, SALES_INTEGER_TYPES

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("blank", "field_count", "bad_integer", "too_long")

PARSED_COLUMNS = ["file_name", "line_no", *SALES_COLUMNS]
INTEGER_PATTERN = r"^-?[0-9]+\z"
BUSINESS_DATE_PATTERN = r"sales_details_([0-9]{8})"


def _body(c: Column) -> Column:
    """The line with one final carriage return removed."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def integer_ok(raw: Column, value: Column) -> Column:
    """An empty field, or an optional minus sign and ASCII digits whose typed ``value`` fits the column."""
    return (raw == F.lit("")) | (raw.rlike(INTEGER_PATTERN) & value.isNotNull())


def _parse_fields(fields: Column) -> list[Column]:
    """The reject reason and the nine typed values of one line's comma-separated fields."""
    bad_int, too_long, typed = None, None, []
    for i, name in enumerate(SALES_COLUMNS):
        raw = F.get(fields, i)
        if name in SALES_INTEGER_TYPES:
            value = raw.try_cast(SALES_INTEGER_TYPES[name])
            bad = ~integer_ok(raw, value)
            bad_int = bad if bad_int is None else bad_int | bad
        else:
            value = F.nullif(raw, F.lit(""))
            long = F.char_length(raw) > STRING_WIDTH
            too_long = long if too_long is None else too_long | long
        typed.append(value.alias(name))
    reason = (
        F.when((F.size(fields) == 1) & (F.get(fields, 0) == F.lit("")), F.lit("blank"))
        .when(F.size(fields) != len(SALES_COLUMNS), F.lit("field_count"))
        .when(bad_int, F.lit("bad_integer"))
        .when(too_long, F.lit("too_long"))
    )
    return [reason.alias("_reason"), *typed]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line after line 1, with its parsed sales fields and the first reject reason (NULL if accepted).

    Input columns: ``file_name``, ``line_no``, ``line`` and any others, which
    are carried along. Output adds the nine typed sales columns (NULL for
    rejected lines) and ``reason``.

    Splitting and checking are steps of their own (``inline`` of a single row), so Spark does each once per line, in
    compiled code, and not again for every column or for a filter on ``reason``.
    """
    carry = [c for c in lines.columns if c != "line" and c not in SALES_COLUMNS]
    once = lambda *columns: F.inline(F.array(F.struct(*columns)))
    fields = lines.where(F.col("line_no") > 1).select(*carry, "line", once(F.split(_body(F.col("line")), ",", -1).alias("_fields")))
    parsed = fields.select(*carry, "line", once(*_parse_fields(F.col("_fields"))))
    return parsed.select(*carry, "line", *[F.when(F.col("_reason").isNull(), F.col(c)).alias(c) for c in SALES_COLUMNS],
                         F.col("_reason").alias("reason"))


def accepted(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted lines: file name, line number and the nine typed sales columns (plus ``keep``)."""
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS, *(keep or []))


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines as stored, with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def business_date(file_name: str | Column) -> Column:
    """The ``yyyyMMdd`` date after 'sales_details_' in a file name; NULL if absent or impossible."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, BUSINESS_DATE_PATTERN, 1)
    return F.when(digits != F.lit(""), F.try_to_date(digits, "yyyyMMdd"))


def order_date_of(int_date: str | Column) -> Column:
    """The calendar date of an 8-digit ``yyyyMMdd`` integer; NULL otherwise."""
    return calendar_date(int_date)
