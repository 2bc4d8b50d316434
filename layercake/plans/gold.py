"""The gold star: customer and product dimensions and the sales fact.

Dimensions are reduced to one row per key before any join, so joining them
to sales never multiplies sales rows. The ERP sides are aggregated per
customer number first (map-side combined), which also makes their repeats
and conflicts harmless.

No join here carries a broadcast hint. The category list is tiny, but the
customer and product dimensions grow with the data; Spark's size-checked
join selection, and adaptive execution at run time, broadcast a side only
when its measured size is under the threshold and otherwise fall back to a
shuffled join whose skewed partitions (the guest customer) are split.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.operators.keyed import keep_one_per_key
from layercake.operators.skew import heavy_keys, join_spread
from layercake.schemas import SALES_COLUMNS

FACT_COLUMNS = [
    "order_number", "product_key", "customer_id", "order_date", "ship_date", "due_date",
    "sales_amount", "quantity", "price", "country", "category", "subcategory",
]


def dim_customer(cust: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """One row per non-NULL customer id, with ERP birth date, gender fallback and country.

    ``cust`` is silver customers (one row per id); ``demo`` and ``loc`` are
    silver ERP rows, matched on customer number exactly. Birth date is the
    earliest known one; a CRM gender of 'n/a' falls back to the smallest ERP
    gender other than 'n/a'; country is the smallest value other than 'n/a'.
    """
    demo_per_key = demo.where(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.min("bdate").alias("erp_birthdate"),
        F.min(F.when(F.col("gen") != F.lit(R.UNKNOWN), F.col("gen"))).alias("erp_gender"),
    )
    loc_per_key = loc.where(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.min(F.when(F.col("cntry") != F.lit(R.UNKNOWN), F.col("cntry"))).alias("erp_country"),
    )
    customers = cust.where(F.col("cst_id").isNotNull())
    joined = (
        customers
        .join(demo_per_key, customers["cst_key"] == demo_per_key["cid"], "left")
        .drop("cid")
        .join(loc_per_key, customers["cst_key"] == loc_per_key["cid"], "left")
        .drop("cid")
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.when(F.col("cst_gndr") != F.lit(R.UNKNOWN), F.col("cst_gndr"))
        .otherwise(F.coalesce(F.col("erp_gender"), F.lit(R.UNKNOWN))).alias("gender"),
        F.col("erp_birthdate").alias("birthdate"),
        F.coalesce(F.col("erp_country"), F.lit(R.UNKNOWN)).alias("country"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_product(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """The latest version of each silver product key, with its category.

    The latest start wins, ties by the greatest ``prd_id``. When several
    category rows share an id, the smallest by category, subcategory and
    maintenance (NULLs last) is used; without a match all three are 'n/a'.
    """
    latest = keep_one_per_key(
        prd.select("prd_key", "prd_id", "cat_id", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"),
        ["prd_key"],
        [("prd_start_dt", "desc", "last"), ("prd_id", "desc", "last"), ("cat_id", "asc", "first"),
         ("prd_nm", "asc", "first"), ("prd_cost", "asc", "first"), ("prd_line", "asc", "first"),
         ("prd_end_dt", "asc", "first")],
    )
    one_cat = keep_one_per_key(
        cat.select("id", "cat", "subcat", "maintenance").where(F.col("id").isNotNull()),
        ["id"],
        [("cat", "asc", "last"), ("subcat", "asc", "last"), ("maintenance", "asc", "last")],
    ).withColumn("_matched", F.lit(True))
    joined = latest.join(one_cat, latest["cat_id"] == one_cat["id"], "left")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        F.col("prd_key").alias("product_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.when(matched, F.col("cat")).otherwise(F.lit(R.UNKNOWN)).alias("category"),
        F.when(matched, F.col("subcat")).otherwise(F.lit(R.UNKNOWN)).alias("subcategory"),
        F.when(matched, F.col("maintenance")).otherwise(F.lit(R.UNKNOWN)).alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def fact_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, spread: bool = False) -> DataFrame:
    """Every silver sales line with its customer's country and its product's category.

    Both dimensions hold one row per key, so the left joins keep the sales
    row count and amount total. Unmatched lines are labelled 'n/a'. With ``spread``, for jobs that write the whole fact, the
    heaviest customers and products are counted first and their lines spread over tasks.
    """
    cust = customers.select(F.col("customer_id").alias("_cid"), F.col("country").alias("_country"))
    prod = products.select(F.col("product_key").alias("_pkey"), F.col("category").alias("_category"),
                           F.col("subcategory").alias("_subcategory"), F.lit(True).alias("_pmatch"))
    if spread:
        # Both are counted in the lines alone; neither join adds or drops any.
        heavy = {key: heavy_keys(sales, key) for key in ("sls_cust_id", "sls_prd_key")}
        joined = join_spread(sales.select(*SALES_COLUMNS), cust, "sls_cust_id", "_cid", heavy["sls_cust_id"])
        joined = join_spread(joined, prod, "sls_prd_key", "_pkey", heavy["sls_prd_key"])
    else:
        joined = (
            sales
            .join(cust, sales["sls_cust_id"] == cust["_cid"], "left")
            .join(prod, sales["sls_prd_key"] == prod["_pkey"], "left")
        )
    pmatch = F.col("_pmatch").isNotNull()
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_key"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        F.coalesce(F.col("_country"), F.lit(R.UNKNOWN)).alias("country"),
        F.when(pmatch, F.col("_category")).otherwise(F.lit(R.UNKNOWN)).alias("category"),
        F.when(pmatch, F.col("_subcategory")).otherwise(F.lit(R.UNKNOWN)).alias("subcategory"),
    )


def scope_bounds(first_year: int = R.SCOPE_FIRST_YEAR, last_year: int = R.SCOPE_LAST_YEAR):
    return _dt.date(first_year, 1, 1), _dt.date(last_year, 12, 31)


def in_scope(fact: DataFrame, first_year: int = R.SCOPE_FIRST_YEAR, last_year: int = R.SCOPE_LAST_YEAR) -> DataFrame:
    """Fact rows whose order date lies in the reporting years; NULL dates drop out.

    On the written fact, partitioned by order year, the year predicate also
    prunes whole partitions.
    """
    lo, hi = scope_bounds(first_year, last_year)
    cond = F.col("order_date").between(F.lit(lo), F.lit(hi))
    if "order_year" in fact.columns:
        cond = F.col("order_year").between(first_year, last_year) & cond
    return fact.where(cond).select(*FACT_COLUMNS)
