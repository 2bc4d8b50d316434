"""Profiles of the source and silver tables: reconciliation, column statistics, duplicates and match rates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.rules import STRING_WIDTH
from layercake.schemas import SILVER_COLUMNS, SOURCE_TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bronze_silver_reconciliation(bronze: Callable[[str], DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per source table: bronze rows, distinct bronze rows, silver rows and rows dropped on the way."""
    parts = []
    for table in SOURCE_TABLES:
        b = bronze(table)
        counts = b.agg(F.count(F.lit(1)).alias("v")).select(F.lit("bronze_rows").alias("m"), "v") \
            .unionByName(b.distinct().agg(F.count(F.lit(1)).alias("v"))
                         .select(F.lit("bronze_distinct_rows").alias("m"), "v")) \
            .unionByName(silver[table].agg(F.count(F.lit(1)).alias("v")).select(F.lit("silver_rows").alias("m"), "v"))
        parts.append(counts.withColumn("table_name", F.lit(table)))
    wide = _union(parts).groupBy("table_name").pivot("m", ["bronze_rows", "bronze_distinct_rows", "silver_rows"]) \
        .agg(F.first("v"))
    return wide.select("table_name", "bronze_rows", "bronze_distinct_rows", "silver_rows",
                       (F.col("bronze_rows") - F.col("silver_rows")).alias("rows_dropped"))


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct values and, for strings, blanks, padded values and lengths.

    Counts and lengths come from one wide aggregate over the table, whose
    single result row is then unpivoted. Only the distinct counts need the
    table unpivoted into (column, value) pairs, which a map-side combined
    aggregate reduces to distinct pairs before the shuffle.
    """
    fields = df.schema.fields
    is_str = {f.name: isinstance(f.dataType, T.StringType) for f in fields}
    stats = []
    for f in fields:
        c = F.col(f.name)
        text = is_str[f.name]
        stats.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.count_if(c.isNull()).alias("nulls"),
            (F.count_if(F.trim(c) == F.lit("")) if text else F.lit(None).cast("bigint")).alias("blanks"),
            (F.count_if(c.startswith(" ") | c.endswith(" ")) if text else F.lit(None).cast("bigint")).alias("padded"),
            (F.min(F.char_length(c)) if text else F.lit(None).cast("int")).alias("min_length"),
            (F.max(F.char_length(c)) if text else F.lit(None).cast("int")).alias("max_length"),
        ).alias(f.name))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *stats)
    per_column = wide.select("_rows", F.explode(F.array(*[F.col(f.name) for f in fields])).alias("x")) \
        .select(F.col("_rows").alias("rows"), "x.*")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v")) for f in fields
    ])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    distinct = long.groupBy("column_name", "v").agg(F.lit(1).alias("one")) \
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = per_column.join(distinct, "column_name", "left")
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "blanks", "padded", F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def source_column_profile(bronze: Callable[[str], DataFrame]) -> DataFrame:
    return _union([column_profile(t, bronze(t)) for t in SOURCE_TABLES])


def overlong_values(bronze: Callable[[str], DataFrame], width: int = STRING_WIDTH) -> DataFrame:
    """Per table and string column holding values longer than ``width`` characters: how many, and the longest."""
    parts = []
    for table in SOURCE_TABLES:
        df = bronze(table)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        agg = df.agg(*[F.struct(F.count_if(F.char_length(c) > width).alias("n"),
                                F.max(F.char_length(c)).alias("m")).alias(c) for c in cols])
        long = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.n").alias("n_rows"),
                     F.col(f"{c}.m").cast("int").alias("max_length")) for c in cols])).alias("x")).select("x.*")
        parts.append(long.where(F.col("n_rows") > 0).select(F.lit(table).alias("table_name"), "*"))
    return _union(parts)


def customer_version_profile(bronze_customers: DataFrame, kept_earliest: DataFrame,
                             kept_latest: DataFrame) -> DataFrame:
    """Customer ids held by several source rows, and whether keeping the oldest or latest record matters."""
    cols = SILVER_COLUMNS["crm_cust_info"]
    per_row = bronze_customers.where(F.col("cst_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_row.groupBy("cst_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("cst_create_date").alias("distinct_create_dates"),
        F.coalesce(F.sum(F.when(F.col("cst_create_date").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_create_dates"),
    ).where(F.col("rows") > 1)
    e = kept_earliest.select(*[F.col(c).alias(f"e_{c}") for c in cols])
    lt = kept_latest.select(*[F.col(c).alias(f"l_{c}") for c in cols])
    both = e.join(lt, F.col("e_cst_id") == F.col("l_cst_id"))
    same = None
    for c in cols[1:]:
        eq = F.col(f"e_{c}").eqNullSafe(F.col(f"l_{c}"))
        same = eq if same is None else same & eq
    choice = both.select(F.col("e_cst_id").alias("cst_id"), (~same).alias("choice_matters"))
    return per_id.join(choice, "cst_id", "left").select(
        "cst_id", "rows", "distinct_rows", "distinct_create_dates", "null_create_dates",
        F.coalesce(F.col("choice_matters"), F.lit(False)).alias("choice_matters"))


def crm_erp_match_rates(customers: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """How many CRM customers find ERP demographics and locations, how many conflict, and unmatched ERP rows.

    Both ERP tables are reduced to one row per customer number first (row
    count and distinct values), so the joins see at most one row per key.
    """
    demo_k = demo.where(F.col("cid").isNotNull()).groupBy("cid", "bdate", "gen").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("cid").agg(F.sum("n").alias("d_rows"), F.count(F.lit(1)).alias("d_variants"))
    loc_k = loc.where(F.col("cid").isNotNull()).groupBy("cid", "cntry").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("cid").agg(F.sum("n").alias("l_rows"), F.count(F.lit(1)).alias("l_variants"))
    cust = customers.where(F.col("cst_id").isNotNull()).select("cst_id", "cst_key")
    joined = cust.join(demo_k, cust["cst_key"] == demo_k["cid"], "left").drop("cid") \
        .join(loc_k, cust["cst_key"] == loc_k["cid"], "left").drop("cid")
    has_d, has_l = F.col("d_rows").isNotNull(), F.col("l_rows").isNotNull()
    summary = joined.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(has_d).alias("with_demographics"),
        F.count_if(has_l).alias("with_location"),
        F.count_if(has_d & has_l).alias("with_both"),
        F.count_if(F.coalesce(F.col("d_variants") > 1, F.lit(False))).alias("demographics_conflicts"),
        F.count_if(F.coalesce(F.col("l_variants") > 1, F.lit(False))).alias("location_conflicts"),
    )
    keys = cust.select(F.col("cst_key").alias("cid")).where(F.col("cid").isNotNull()).distinct()
    unmatched = demo.select("cid").unionAll(loc.select("cid")).join(keys, "cid", "left_anti") \
        .agg(F.count(F.lit(1)))
    return summary.withColumn("unmatched_erp_rows", unmatched.scalar())
