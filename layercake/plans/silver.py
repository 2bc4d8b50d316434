"""Bronze to silver: one cleansing transform per source table.

Each transform is a pure DataFrame function. Only the customer
deduplication and the product end dates need a shuffle; sales, demographics,
locations and categories are single narrow stages.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.functions import cleanse as C
from layercake.operators.keyed import keep_one_per_key, next_value_by_buckets
from layercake.schemas import LOAD_TIME_COLUMN, SILVER_COLUMNS

# Between customer records of one date the smallest by these columns counts.
CUSTOMER_TIES = [(c, "asc", "first") for c in
                 ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")]


def load_time_literal(load_time: _dt.datetime) -> Column:
    """The run's load time as a TIMESTAMP_NTZ literal, equal on every row."""
    return F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp(df: DataFrame, load_time: _dt.datetime) -> DataFrame:
    return df.withColumn(LOAD_TIME_COLUMN, load_time_literal(load_time))


def clean_customers(bronze: DataFrame, rules: R.Rules = R.AS_WRITTEN) -> DataFrame:
    """One record per ``cst_id``; trimmed names; decoded gender and marital status.

    ``rules.keep == "earliest"`` keeps the oldest create date (NULL first);
    ``"latest"`` keeps the newest (NULL last). Ties go to the row smallest by
    the remaining columns, NULLs first, so the choice is deterministic.
    """
    if rules.keep == "earliest":
        first = ("cst_create_date", "asc", "first")
    elif rules.keep == "latest":
        first = ("cst_create_date", "desc", "last")
    else:
        raise ValueError(f"keep must be 'earliest' or 'latest', not {rules.keep!r}")
    return cleaned_customers(
        keep_one_per_key(bronze.select(*SILVER_COLUMNS["crm_cust_info"]), ["cst_id"], [first, *CUSTOMER_TIES]))


def cleaned_customers(records: DataFrame) -> DataFrame:
    """Every customer record with trimmed names and decoded gender and marital status."""
    return records.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode("cst_marital_status", R.MARITAL_STATUS).alias("cst_marital_status"),
        C.decode("cst_gndr", R.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def clean_products(bronze: DataFrame, rules: R.Rules = R.AS_WRITTEN) -> DataFrame:
    """Splits the key into category id and product key, defaults cost, decodes the line, derives end dates.

    End dates are derived first, over versions sharing the exact raw key (the
    category prefix included), ordered by raw start, then ``prd_id``, then the
    other columns; the next version is found per start month and then across
    months, so one key with very many versions does not sit in one task. ``rules.end_basis == "next_end"`` takes the next version's
    raw end date minus one day; ``"next_start"`` its start minus one day.
    """
    order = [("prd_start_dt", "asc", "first"), ("prd_id", "asc", "first"), ("prd_nm", "asc", "first"),
             ("prd_cost", "asc", "first"), ("prd_line", "asc", "first"), ("prd_end_dt", "asc", "first")]
    if rules.end_basis == "next_end":
        basis = "prd_end_dt"
    elif rules.end_basis == "next_start":
        basis = "prd_start_dt"
    else:
        raise ValueError(f"end_basis must be 'next_end' or 'next_start', not {rules.end_basis!r}")
    with_next = next_value_by_buckets(bronze, ["prd_key"], order, basis, "_next")
    return with_next.select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.key_tail("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.decode("prd_line", R.PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("_next").cast("date"), 1).alias("prd_end_dt"),
    )


def clean_sales(bronze: DataFrame, rules: R.Rules = R.AS_WRITTEN, carry: tuple[str, ...] = ()) -> DataFrame:
    """Integer dates become dates; amounts are repaired; missing prices are derived.

    The amount is replaced by quantity x |price| when it is NULL, at most 0 or
    definitely unequal to that product. A NULL or non-positive price becomes
    the repaired amount divided by quantity, truncated toward zero. An
    impossible ``yyyyMMdd`` value fails the job unless
    ``rules.on_invalid_date == "null"``. Columns named in ``carry`` pass
    through unchanged after the sales columns.
    """
    new_amount = C.repaired_amount("sls_sales", "sls_quantity", "sls_price")
    staged = bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        *[C.int_to_date(c, rules.on_invalid_date).alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        new_amount.alias("_new_sales"),
        "sls_quantity",
        "sls_price",
        *carry,
    )
    return staged.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
        F.col("_new_sales").alias("sls_sales"),
        "sls_quantity",
        C.derived_price("sls_price", F.col("_new_sales"), "sls_quantity").alias("sls_price"),
        *carry,
    )


def clean_demographics(bronze: DataFrame, rules: R.Rules = R.AS_WRITTEN) -> DataFrame:
    """Strips a leading 'NAS' from the customer number, nulls future birth dates, standardizes gender."""
    return bronze.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_after("bdate", rules.as_of).alias("bdate"),
        C.decode("gen", R.ERP_GENDER).alias("gen"),
    )


def clean_locations(bronze: DataFrame, rules: R.Rules = R.AS_WRITTEN) -> DataFrame:
    """Removes dashes from the customer number and expands country codes."""
    return bronze.select(
        C.remove_separators("cid", "-").alias("cid"),
        C.standardize("cntry", R.COUNTRY_ALIASES).alias("cntry"),
    )


def clean_categories(bronze: DataFrame, rules: R.Rules = R.AS_WRITTEN) -> DataFrame:
    """Categories pass through unchanged."""
    return bronze.select(*SILVER_COLUMNS["erp_px_cat_g1v2"])


TRANSFORMS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": clean_categories,
}


def silver_table(name: str, bronze: DataFrame, rules: R.Rules, load_time: _dt.datetime | None) -> DataFrame:
    """The silver table ``name`` built from its bronze table; stamped when ``load_time`` is given."""
    out = TRANSFORMS[name](bronze, rules)
    return stamp(out, load_time) if load_time is not None else out
