"""Customer history with validity periods, and the match between ERP customer numbers and CRM customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.operators.keyed import keep_one_per_key
from layercake.plans.silver import CUSTOMER_TIES, cleaned_customers
from layercake.schemas import SILVER_COLUMNS


def customer_history(bronze: DataFrame) -> DataFrame:
    """Each customer's name, marital status and gender over time; a version that changes nothing adds no row.

    One record counts per customer and create date, so the windows see at most
    one row per customer and day. A NULL date comes before all others.
    """
    records = bronze.where(F.col("cst_id").isNotNull()).select(*SILVER_COLUMNS["crm_cust_info"])
    versions = cleaned_customers(keep_one_per_key(records, ["cst_id", "cst_create_date"], CUSTOMER_TIES)).select(
        F.col("cst_id").alias("customer_id"), F.col("cst_create_date").alias("valid_from"),
        F.struct(F.col("cst_key").alias("customer_number"), F.col("cst_firstname").alias("first_name"),
                 F.col("cst_lastname").alias("last_name"), F.col("cst_marital_status").alias("marital_status"),
                 F.col("cst_gndr").alias("gender")).alias("state"))
    by_date = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = versions.withColumn("before", F.lag("state").over(by_date)).where("NOT (state <=> before)")
    following = F.lead(F.struct("valid_from")).over(by_date)
    return changed.withColumn("next", following).select(
        "customer_id", "valid_from", F.date_sub("next.valid_from", 1).alias("valid_to"),
        F.col("next").isNull().alias("is_current"), "state.*")


def plain_number(number: str) -> Column:
    """A customer number without outer spaces, case, one leading 'NAS' and dashes."""
    return F.replace(F.regexp_replace(F.upper(F.trim(number)), "^NAS", ""), F.lit("-"), F.lit(""))


def customer_key_crosswalk(customers: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Each distinct ``cid`` of each source with the CRM customer it means, and how many customers it could mean.

    Both sides are one row per number before they are joined, so a number that
    is repeated very often is not joined row by row.
    """
    known = customers.select(plain_number("cst_key").alias("customer_number"), "cst_id") \
        .where("customer_number != '' AND cst_id IS NOT NULL").distinct() \
        .groupBy("customer_number").agg(F.min("cst_id").alias("customer_id"), F.count("*").alias("candidates"))
    used = reduce(DataFrame.union, (df.groupBy("cid").agg(F.count("*").alias("source_rows")).select(
        F.lit(source).alias("source"), "cid", "source_rows") for source, df in sources.items()))
    return used.withColumn("customer_number", plain_number("cid")).join(known, "customer_number", "left").select(
        "source", "cid", "customer_number", "customer_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "source_rows")
