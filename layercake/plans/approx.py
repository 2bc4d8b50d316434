"""Approximate reports for very large scopes: distinct customers, order value quantiles, heavy products.

Each uses a mergeable summary that Spark combines on the map side, so the
shuffle carries one small summary per task and group, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.cleanse import month_start
from layercake.plans.reports import order_values

# Relative standard deviation of the distinct-count sketch; well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(scope: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++)."""
    return scope.groupBy(month_start("order_date").alias("period_start")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_order_value_quantiles(scope: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile order values per year (Greenwald-Khanna summaries)."""
    q = order_values(scope).groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("year", "orders", *[F.col("q")[i].cast("double").alias(n)
                                        for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_products(scope: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the scope's lines, with their line counts.

    Counting per product is combined on the map side, so the shuffle carries
    one partial count per task and product; the product list is far smaller
    than the lines, so the counts are exact at the cost of a sketch. The
    threshold compares against the total line count as a scalar subquery.
    """
    total = scope.agg(F.count(F.lit(1)))
    counts = scope.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= total.scalar() * F.lit(share)).select(
        "product_key", F.col("lines").cast("double").alias("approx_lines"))
