"""Reading the CRM and ERP CSV extracts into typed rows with reject reasons.

An extract is a comma-separated file with one header line, bound to the
table's columns by position. Quotes are ordinary characters and an empty
field is NULL. A row is rejected when its field count is wrong, when a
non-empty field does not convert to its column type, or when a string is
longer than the declared width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.rules import STRING_WIDTH
from layercake.schemas import BRONZE

CORRUPT = "_corrupt_record"

# Reader options shared by every extract: by position, no quoting, nothing trimmed.
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every data row of the extract at ``path`` with its typed columns and ``reason`` (NULL if accepted).

    Fields are read as text and converted with ``try_cast``, so a bad value
    becomes a reject reason instead of failing the read. The corrupt-record
    column is selected together with every field, so column pruning cannot
    hide a row with a wrong field count.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField(CORRUPT, T.StringType())])
    raw = spark.read.schema(text_schema).options(**READ_OPTIONS).csv(path)
    typed, bad_value, too_long = [], None, None
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            value = c
            t = F.coalesce(F.char_length(c) > STRING_WIDTH, F.lit(False))
            too_long = t if too_long is None else too_long | t
        else:
            value = c.try_cast(f.dataType)
            b = c.isNotNull() & value.isNull()
            bad_value = b if bad_value is None else bad_value | b
        typed.append(value.alias(f.name))
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count"))
    if bad_value is not None:
        reason = reason.when(bad_value, F.lit("bad_value"))
    if too_long is not None:
        reason = reason.when(too_long, F.lit("too_long"))
    return raw.select(*typed, reason.alias("reason"), F.col(CORRUPT).alias("raw_line"))


def read_bronze_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The extract of source table ``table`` under ``folder`` (one CSV folder per table)."""
    return read_extract(spark, f"{folder.rstrip('/')}/{table}", BRONZE[table])
