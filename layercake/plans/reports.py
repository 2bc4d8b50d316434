"""Business reports over the in-scope sales fact.

Every report is a grouped aggregate that Spark combines on the map side
before its shuffle, so a key with a large share of the lines (the guest
customer, a best-selling product) costs one partial row per task. Windows
run only over already aggregated rows: per customer (at most one row per day
or month), per category or over the 60 months of the scope.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.functions import cleanse as C


def _totals(*extra):
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("order_lines"),
        *extra,
    ]


def _labelled(sums: DataFrame, key: str, dimension: DataFrame, *labels: str) -> DataFrame:
    """``sums`` with the labels that ``dimension`` has for their key, 'n/a' where it lacks the key."""
    dims = dimension.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in labels],
                            F.lit(True).alias("_found"))
    return sums.join(dims, sums[key] == dims["_key"], "left").select(
        *sums.columns, *[F.when(F.col("_found"), F.col(f"_{c}")).otherwise(F.lit(R.UNKNOWN)).alias(c) for c in labels])


def monthly_sums(scope: DataFrame, key: str, dimension: DataFrame, *labels: str) -> DataFrame:
    """Sales and lines per ``key`` and order month, labelled from ``dimension``.

    Reports by label sum these rows again, so that no sales line is joined or
    shuffled for its label.
    """
    sums = scope.groupBy(key, F.trunc("order_date", "month").alias("order_date")).agg(
        F.sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("lines"))
    return _labelled(sums, key, dimension, *labels)


def sales_by_product(scope: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, quantity and lines per product key, with its category and subcategory."""
    sums = scope.groupBy("product_key").agg(*_totals())
    return _labelled(sums, "product_key", products, "category", "subcategory").select("product_key", "category", "subcategory", "total_sales", "total_quantity", "order_lines")


def sales_by_region(scope: DataFrame) -> DataFrame:
    """Sales, quantity, lines and orders per customer country."""
    return scope.groupBy("country").agg(*_totals(F.count_distinct("order_number").alias("orders"))) \
        .select("country", "total_sales", "total_quantity", "order_lines", "orders")


def sales_by_period(scope: DataFrame, grain: str) -> DataFrame:
    """Sales, quantity, lines and orders per calendar month, quarter or year."""
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"grain must be month, quarter or year, not {grain!r}")
    return scope.groupBy(F.trunc("order_date", grain).alias("period_start")).agg(
        *_totals(F.count_distinct("order_number").alias("orders"))
    ).select("period_start", "total_sales", "total_quantity", "order_lines", "orders")


def key_metrics(scope: DataFrame) -> DataFrame:
    """Headline figures: sales, quantity, orders, customers, products and average order value."""
    return scope.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_key").alias("total_products"),
    ).withColumn(
        "avg_order_value",
        F.when(F.col("total_orders") > 0, F.col("total_sales").cast("double") / F.col("total_orders")),
    )


def customer_behavior(scope: DataFrame, as_of: _dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    """Per customer: orders, spend, quantity, first and last order, recency and lifespan in months."""
    agg = scope.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return agg.select(
        "customer_id", "orders", "total_sales", "total_quantity", "first_order_date", "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last"),
        (C.month_index("last_order_date") - C.month_index("first_order_date")).cast("int").alias("lifespan_months"),
    )


def segment_of(lifespan_months: str = "lifespan_months", total_sales: str = "total_sales"):
    """'New' below a year of lifespan; otherwise 'VIP' above the spend threshold, else 'Regular'."""
    return (
        F.when(F.col(lifespan_months) < R.NEW_MAX_LIFESPAN_MONTHS, F.lit("New"))
        .when(F.coalesce(F.col(total_sales) > R.VIP_MIN_SALES, F.lit(False)), F.lit("VIP"))
        .otherwise(F.lit("Regular"))
    )


def customer_segments(behavior: DataFrame) -> DataFrame:
    """Customers and sales per segment."""
    return behavior.groupBy(segment_of().alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_sales").alias("total_sales"),
    ).withColumn("avg_sales_per_customer", F.col("total_sales").cast("double") / F.col("customers"))


def _calendar(scope: DataFrame, grain: str, first_year: int, last_year: int) -> DataFrame:
    """Every period of the scope, generated from the scope bounds as a tiny one-column frame."""
    step = "1 month" if grain == "month" else "1 year"
    first = _dt.date(first_year, 1, 1)
    last = _dt.date(last_year, 12 if grain == "month" else 1, 1)
    return scope.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.expr(f"INTERVAL {step}"))).alias("period_start"))


def sales_trend(scope: DataFrame, grain: str, first_year: int = R.SCOPE_FIRST_YEAR,
                last_year: int = R.SCOPE_LAST_YEAR) -> DataFrame:
    """Sales of every month or year of the scope, empty periods as 0, change on the prior period and running total.

    The window has no partition key, but it runs over the aggregated periods
    only (60 months or 5 years), never over sales rows.
    """
    totals = scope.groupBy(F.trunc("order_date", grain).alias("period_start")).agg(
        F.sum("sales_amount").alias("_sales"))
    periods = _calendar(scope, grain, first_year, last_year)
    filled = periods.join(totals, "period_start", "left").select(
        "period_start", F.coalesce(F.col("_sales"), F.lit(0)).cast("bigint").alias("total_sales"))
    w = Window.orderBy("period_start")
    prior = F.lag("total_sales").over(w)
    out = filled.select(
        "period_start", "total_sales",
        (F.col("total_sales") - prior).alias("change_from_prior"),
        F.sum("total_sales").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_total"),
        prior.alias("_prior"),
    )
    if grain == "year":
        out = out.withColumn("growth_rate", F.when(F.col("_prior") != 0,
                                                   F.col("change_from_prior").cast("double") / F.col("_prior")))
        return out.select("period_start", "total_sales", "change_from_prior", "growth_rate", "running_total")
    return out.select("period_start", "total_sales", "change_from_prior", "running_total")


def top_products_by_category(by_product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products per category (ties by product key)."""
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_key").asc())
    return by_product.select("category", "product_key", "total_sales", F.row_number().over(w).alias("rank")) \
        .where(F.col("rank") <= k).select("category", "rank", "product_key", "total_sales")


def top_customers(behavior: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-spending customers, with customer number, country and orders.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its
    best ``k`` rows and only those reach the final merge. The ``k`` winners are
    then the only rows joined to the customer dimension, so the hint to
    broadcast them rests on a fixed bound.
    """
    top = behavior.orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc()).limit(k) \
        .select("customer_id", "orders", "total_sales")
    ranked = top.select("*", F.row_number().over(
        Window.orderBy(F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc())).alias("rank"))
    dims = customers.select("customer_id", "customer_number", "country")
    matched = dims.join(F.broadcast(ranked.select("customer_id")), "customer_id", "left_semi")
    return ranked.join(matched, "customer_id", "left").select(
        "rank", "customer_id", "customer_number", "country", "orders", "total_sales")


def sales_rollup_by_category(sums: DataFrame) -> DataFrame:
    """Sales by category and subcategory with category subtotals and a grand total."""
    g = sums.rollup("category", "subcategory").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("lines").alias("order_lines"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category").otherwise("total")
    return g.select(level.alias("level"), "category", "subcategory", "total_sales", "order_lines")


def sales_cube_country_year(sums: DataFrame) -> DataFrame:
    """Sales for every country and year, with subtotals per country, per year and overall."""
    g = sums.withColumn("year", F.year("order_date")).cube("country", "year").agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("lines").alias("order_lines"),
        F.grouping("country").alias("_gc"),
        F.grouping("year").alias("_gy"),
    )
    return g.select("country", "year", (F.col("_gc") == 1).alias("country_total"),
                    (F.col("_gy") == 1).alias("year_total"), "total_sales", "order_lines")


def sales_pivot_category_year(sums: DataFrame, first_year: int = R.SCOPE_FIRST_YEAR,
                              last_year: int = R.SCOPE_LAST_YEAR) -> DataFrame:
    """One row per category with one sales column per year."""
    years = list(range(first_year, last_year + 1))
    p = sums.withColumn("_year", F.year("order_date")).groupBy("category").pivot("_year", years) \
        .agg(F.sum("sales_amount"))
    cols = [F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}") for y in years]
    out = p.select("category", *cols)
    total = None
    for y in years:
        total = F.col(f"y{y}") if total is None else total + F.col(f"y{y}")
    return out.withColumn("total", total)


def yoy_growth_by_category(sums: DataFrame, first_year: int = R.SCOPE_FIRST_YEAR,
                           last_year: int = R.SCOPE_LAST_YEAR) -> DataFrame:
    """Each category's yearly sales against its prior year, and its share of the year's sales."""
    per = sums.groupBy("category", F.year("order_date").alias("year")).agg(F.sum("sales_amount").alias("_s"))
    grid = sums.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    per = per.withColumnRenamed("category", "_pc").withColumnRenamed("year", "_py")
    on = grid["category"].eqNullSafe(per["_pc"]) & (grid["year"] == per["_py"])
    full = grid.join(per, on, "left").select(
        "category", "year", F.coalesce(F.col("_s"), F.lit(0)).cast("bigint").alias("total_sales"))
    wc = Window.partitionBy("category").orderBy("year")
    wy = Window.partitionBy("year")
    prior = F.lag("total_sales").over(wc)
    year_total = F.sum("total_sales").over(wy)
    return full.select(
        "category", "year", "total_sales", prior.alias("prior_year_sales"),
        year_total.alias("_year_total"),
    ).select(
        "category", "year", "total_sales", "prior_year_sales",
        F.when(F.col("prior_year_sales") != 0,
               (F.col("total_sales") - F.col("prior_year_sales")).cast("double") / F.col("prior_year_sales"))
        .alias("growth_rate"),
        F.when(F.col("_year_total") != 0, F.col("total_sales").cast("double") / F.col("_year_total"))
        .alias("share_of_year"),
    )


def cohort_retention_monthly(scope: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many are active in each later month.

    Sales are first reduced to distinct (customer, month) pairs; the per-customer
    window then spans at most one row per month of the scope.
    """
    active = scope.where(F.col("customer_id").isNotNull()).select(
        "customer_id", C.month_start("order_date").alias("month")).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort_month", F.min("month").over(w))
    counts = with_cohort.groupBy(
        "cohort_month",
        (C.month_index("month") - C.month_index("cohort_month")).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    wc = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(wc)
    return counts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_customers",
    ).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


def repeat_purchase_gaps(scope: DataFrame) -> DataFrame:
    """Per customer: distinct order days and the mean, smallest and largest gap between consecutive ones."""
    days = scope.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()) \
        .select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.avg("gap").alias("avg_gap_days"),
        F.min("gap").alias("min_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def order_values(scope: DataFrame) -> DataFrame:
    """One row per order: its value (sum of line amounts) and the year of its earliest order date."""
    return scope.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.sum("sales_amount").alias("value"),
        F.year(F.min("order_date")).alias("year"),
    ).where(F.col("value").isNotNull())


PERCENTILES = (25, 50, 75, 90, 99)


def order_value_percentiles(scope: DataFrame, percents=PERCENTILES) -> DataFrame:
    """Exact nearest-rank percentiles of order value per year.

    Orders are first counted per (year, value), so the ranking window runs
    over distinct values rather than orders; its size is bounded by the
    range of order values, not by the number of orders. Percentile p is the
    smallest value whose cumulative count reaches ceil(p x n).
    """
    hist = order_values(scope).groupBy("year", "value").agg(F.count(F.lit(1)).alias("n"))
    w_cum = Window.partitionBy("year").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("year")
    ranked = hist.select("year", "value", F.sum("n").over(w_cum).alias("cum"), F.sum("n").over(w_all).alias("total"))
    aggs = [F.first("total").alias("orders")]
    for p in percents:
        need = F.ceil(F.col("total") * p / 100)
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col("value"))).alias(f"p{p}"))
    aggs.append(F.max("value").alias("max_value"))
    return ranked.groupBy("year").agg(*aggs)


def shipping_lead_times(scope: DataFrame) -> DataFrame:
    """Per month: lines, ship days (mean and max), late shipments, ships before order, missing ship dates."""
    days = F.datediff("ship_date", "order_date")
    return scope.groupBy(C.month_start("order_date").alias("period_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_ship_days"),
        F.max(days).alias("max_ship_days"),
        F.count_if(F.coalesce(F.col("ship_date") > F.col("due_date"), F.lit(False))).alias("shipped_after_due"),
        F.count_if(F.coalesce(F.col("ship_date") < F.col("order_date"), F.lit(False))).alias("ship_before_order"),
        F.count_if(F.col("ship_date").isNull()).alias("missing_ship_date"),
    )


def age_band(age_col: str = "age"):
    """Label of the age band holding ``age_col``; 'unknown' when NULL."""
    expr = None
    for label, lo, hi in R.AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(age_col) >= lo)
        if hi is not None:
            cond = cond & (F.col(age_col) <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(F.col(age_col).isNull(), F.lit("unknown")).otherwise(expr)


def _per_key(scope: DataFrame, key: str) -> DataFrame:
    """Partial totals per key (NULL keys forming one group), combined on the map side before any join."""
    return scope.groupBy(key).agg(
        F.sum("sales_amount").alias("_sales"),
        F.sum("quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_lines"),
    )


def _per_customer_with(scope: DataFrame, customers: DataFrame, cols) -> DataFrame:
    """Per-customer partial totals joined to the customer dimension: one row per customer on both sides."""
    dims = customers.select(F.col("customer_id").alias("_cid"), *cols, F.lit(True).alias("_cmatch"))
    per = _per_key(scope, "customer_id")
    return per.join(dims, per["customer_id"] == dims["_cid"], "left")


def _band_totals(grouped) -> DataFrame:
    return grouped.agg(
        F.count("customer_id").alias("customers"),
        F.sum("_sales").alias("total_sales"),
        F.sum("_lines").alias("order_lines"),
    )


def sales_by_age_band(scope: DataFrame, customers: DataFrame, as_of: _dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    """Sales, customers and lines per age band on ``as_of``.

    Lines are first totalled per customer, so the dimension join sees one
    row per customer however many lines the busiest customer holds.
    """
    joined = _per_customer_with(scope, customers, ["birthdate"]).withColumn("age", C.whole_years("birthdate", as_of))
    return _band_totals(joined.groupBy(age_band("age").alias("age_band")))


def sales_by_gender_marital(scope: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, customers and lines per customer gender and marital status, totalled per customer first."""
    joined = _per_customer_with(scope, customers, ["gender", "marital_status"])
    matched = F.col("_cmatch").isNotNull()
    return _band_totals(joined.groupBy(
        F.when(matched, F.col("gender")).otherwise(F.lit(R.UNKNOWN)).alias("gender"),
        F.when(matched, F.col("marital_status")).otherwise(F.lit(R.UNKNOWN)).alias("marital_status"),
    ))


def sales_by_product_line(scope: DataFrame, products: DataFrame) -> DataFrame:
    """Products, sales, quantity and lines per product line, totalled per product key first."""
    dims = products.select(F.col("product_key").alias("_pkey"), F.col("product_line").alias("_line"),
                           F.lit(True).alias("_pmatch"))
    per = _per_key(scope, "product_key")
    joined = per.join(dims, per["product_key"] == dims["_pkey"], "left")
    line = F.when(F.col("_pmatch").isNotNull(), F.col("_line")).otherwise(F.lit(R.UNKNOWN))
    return joined.groupBy(line.alias("product_line")).agg(
        F.count("product_key").alias("products"),
        F.sum("_sales").alias("total_sales"),
        F.sum("_qty").alias("total_quantity"),
        F.sum("_lines").alias("order_lines"),
    )


def customer_360(customers: DataFrame, behavior: DataFrame) -> DataFrame:
    """One profile row per dimension customer: demographics, location, buying summary and segment."""
    b = behavior.select("customer_id", "orders", "total_sales", "first_order_date", "last_order_date",
                        segment_of().alias("segment"), F.lit(True).alias("_bought"))
    joined = customers.select("customer_id", "customer_number", "gender", "birthdate", "country") \
        .join(b, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_number", "gender", "birthdate", "country",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "total_sales", "first_order_date", "last_order_date", "segment",
    )


def monthly_sales_by_category(sums: DataFrame, first_year: int = R.SCOPE_FIRST_YEAR,
                              last_year: int = R.SCOPE_LAST_YEAR) -> DataFrame:
    """Sales and lines for every category and month of the scope, empty months as 0, with the category's share.

    The grid of months is generated per distinct category (an explode, not a
    join of two tables), then matched to the grouped totals on a NULL-safe key.
    """
    per = sums.groupBy(F.col("category").alias("_c"), F.trunc("order_date", "month").alias("_m")).agg(
        F.sum("sales_amount").alias("_s"), F.sum("lines").alias("_n"))
    grid = sums.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(_dt.date(first_year, 1, 1)), F.lit(_dt.date(last_year, 12, 1)),
                                         F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
    on = grid["category"].eqNullSafe(per["_c"]) & (grid["period_start"] == per["_m"])
    full = grid.join(per, on, "left").select(
        "category", "period_start",
        F.coalesce(F.col("_s"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("order_lines"))
    month_total = F.sum("total_sales").over(Window.partitionBy("period_start"))
    return full.withColumn("share_of_month", F.when(month_total != 0, F.col("total_sales") / month_total))


def customer_churn_risk(scope: DataFrame, as_of: _dt.date = R.DEFAULT_AS_OF, factor: float = 2.0) -> DataFrame:
    """Customers whose time since their last order is long against their own usual repeat gap.

    ``gap_ratio`` is days since the last order divided by the customer's mean
    gap between order days; ``at_risk`` marks ratios above ``factor``. Both are
    NULL for customers with a single order day, who have no usual gap yet.
    """
    gaps = repeat_purchase_gaps(scope)
    last = scope.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"))
    joined = gaps.join(last, "customer_id")
    days = F.datediff(F.lit(as_of), F.col("last_order_date"))
    ratio = F.when(F.col("avg_gap_days") > 0, days / F.col("avg_gap_days"))
    return joined.select(
        "customer_id", "order_days", "avg_gap_days", "last_order_date", days.alias("days_since_last"),
        ratio.alias("gap_ratio"), (ratio > F.lit(factor)).alias("at_risk"))
