"""Reading the source tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.schemas import BRONZE, EXTRACT_LINES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``, held to its declared column types when it is a known table.

    Only a projection with casts is added, so column pruning and filter
    pushdown still reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = BRONZE.get(name) or (EXTRACT_LINES if name == "sales_extract_lines" else None)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """Changes whenever the table's files do; read from their names, sizes and times, not from their contents."""
    files = spark.read.parquet(table_path(folder, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])
