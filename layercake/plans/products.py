"""Product version analyses: the version valid at order time, overlapping versions, cost history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.operators.intervals import overlapping_versions, version_at_date


def product_version_at_order(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date, its cost and the line margin.

    ``sales`` is silver sales, ``products`` silver product versions with
    non-overlapping end dates. Of several valid versions the latest start,
    then the greatest ``prd_id``, wins.
    """
    attached = version_at_date(
        sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"),
        products,
        fact_key="sls_prd_key", fact_date="sls_order_dt",
        key="prd_key", start="prd_start_dt", end="prd_end_dt",
        order=["prd_start_dt", "prd_id"], carry=["prd_id", "cat_id", "prd_cost"],
    )
    return attached.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity", "prd_id", "cat_id", "prd_cost",
        (F.col("sls_sales").cast("bigint") - F.col("sls_quantity").cast("bigint") * F.col("prd_cost").cast("bigint"))
        .alias("margin"),
    )


def overlapping_product_versions(products: DataFrame) -> DataFrame:
    """Pairs of versions of one silver product key whose validity periods overlap."""
    return overlapping_versions(products, "prd_key", "prd_id", "prd_start_dt", "prd_end_dt")


def product_cost_history(products: DataFrame) -> DataFrame:
    """Per product key: versions, first and latest start and cost, and the change between them.

    Versions are ordered by start date, then ``prd_id``; the first and the
    last are a grouped minimum and maximum over that order, so identical
    repeated rows count once and no per-key sort is needed.
    """
    order = F.struct(F.col("prd_start_dt").isNotNull().alias("_has"), "prd_start_dt", "prd_id", "prd_cost")
    agg = products.groupBy("prd_key").agg(
        F.count_distinct("prd_id").alias("versions"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    first_cost, last_cost = F.col("_first.prd_cost"), F.col("_last.prd_cost")
    change = (last_cost - first_cost).cast("int")
    return agg.select(
        "prd_key", "versions",
        F.col("_first.prd_start_dt").alias("first_start"),
        F.col("_last.prd_start_dt").alias("latest_start"),
        first_cost.alias("first_cost"),
        last_cost.alias("latest_cost"),
        change.alias("cost_change"),
        F.when(first_cost != 0, change.cast("double") / first_cost).alias("cost_change_pct"),
    )


def product_profitability(lines: DataFrame, first_year: int = R.SCOPE_FIRST_YEAR, last_year: int = R.SCOPE_LAST_YEAR) -> DataFrame:
    """Sales, gross margin and margin rate per product and year; ``lines`` is ``product_version_at_order``.

    Silver stores an unknown cost as 0, so only lines with a cost above 0 count as costed.
    """
    costed = F.col("margin").isNotNull() & (F.col("prd_cost") > 0)
    year = F.year("sls_order_dt")
    sums = lines.where(year.between(first_year, last_year)).groupBy(
        F.col("sls_prd_key").alias("product_key"), year.alias("year")).agg(
        F.sum("sls_sales").alias("total_sales"),
        F.count_if(costed).alias("costed_lines"),
        (F.count("*") - F.count_if(costed)).alias("uncosted_lines"),
        F.sum(F.when(costed, F.col("margin"))).alias("gross_margin"),
        F.sum(F.when(costed, F.col("sls_sales"))).alias("_costed_sales"))
    rate = F.when(F.col("_costed_sales") != 0, F.col("gross_margin").cast("double") / F.col("_costed_sales"))
    return sums.withColumn("margin_rate", rate).drop("_costed_sales")
