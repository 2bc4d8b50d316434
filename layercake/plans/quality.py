"""The silver quality suite: seventeen checks, a few the suite lacks, and a one-table report.

Checks take silver DataFrames and return offending rows or values.
``quality_report`` counts what every check returns with one fused aggregate
per table instead of seventeen separate scans.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.operators import quality as Q
from layercake.operators.keyed import distinct_row_counts
from layercake.schemas import SILVER_COLUMNS

CUST, PRD, SALES, DEMO, LOC, CAT = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
)


def t01(cust: DataFrame) -> DataFrame:
    """Customer ids that are NULL or repeated."""
    return Q.check_key(cust, ["cst_id"]).select("cst_id", "row_count")


def t02(cust: DataFrame, trailing: bool = False) -> DataFrame:
    """First names that still start with spaces."""
    return Q.check_whitespace(cust, ["cst_firstname"], trailing)


def t03(cust: DataFrame, trailing: bool = False) -> DataFrame:
    """Last names that still start with spaces."""
    return Q.check_whitespace(cust, ["cst_lastname"], trailing)


def t04(cust: DataFrame) -> DataFrame:
    """Distinct customer genders, to inspect against Male, Female and n/a."""
    return Q.profile_domain(cust, "cst_gndr")


def t05(cust: DataFrame) -> DataFrame:
    """Distinct marital statuses, to inspect against Single, Married and n/a."""
    return Q.profile_domain(cust, "cst_marital_status")


def t06(prd: DataFrame) -> DataFrame:
    """Product version ids that are NULL or repeated."""
    return Q.check_key(prd, ["prd_id"]).select("prd_id", "row_count")


def t07(prd: DataFrame, trailing: bool = False) -> DataFrame:
    """Product names that start with spaces; the load does not clean names."""
    return Q.check_whitespace(prd, ["prd_nm"], trailing)


def t08(prd: DataFrame) -> DataFrame:
    """Negative or NULL product costs."""
    return Q.check_range(prd, "prd_cost", lo=0, allow_null=False)


def t09(prd: DataFrame) -> DataFrame:
    """Distinct product lines."""
    return Q.profile_domain(prd, "prd_line")


PRODUCT_CHECK_COLUMNS = SILVER_COLUMNS[PRD]
SALES_CHECK_COLUMNS = SILVER_COLUMNS[SALES]
CATEGORY_CHECK_COLUMNS = SILVER_COLUMNS[CAT]


def t10(prd: DataFrame) -> DataFrame:
    """Product versions ending before they start."""
    return Q.check_date_order(prd, "prd_start_dt", ["prd_end_dt"], PRODUCT_CHECK_COLUMNS)


def t11(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after their ship or due date."""
    return Q.check_date_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"], SALES_CHECK_COLUMNS)


def t12(sales: DataFrame) -> DataFrame:
    """Distinct amount, quantity and price triples still inconsistent, missing or not positive."""
    return Q.check_amount(sales, "sls_sales", "sls_quantity", "sls_price")


def birthdate_out_of_range(as_of: _dt.date) -> Column:
    return Q.out_of_range("bdate", R.OLDEST_BIRTHDATE, as_of, allow_null=True)


def t13(demo: DataFrame, as_of: _dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924 or after ``as_of``."""
    return demo.filter(birthdate_out_of_range(as_of)).select("bdate").distinct()


def t14(demo: DataFrame) -> DataFrame:
    """Distinct ERP genders."""
    return Q.profile_domain(demo, "gen")


def t15(loc: DataFrame) -> DataFrame:
    """Distinct countries, sorted."""
    return Q.profile_domain(loc, "cntry").orderBy(F.col("cntry").asc_nulls_first())


def t16(cat: DataFrame, trailing: bool = False) -> DataFrame:
    """Category rows whose category, subcategory or maintenance flag starts with spaces."""
    return Q.check_whitespace(cat, ["cat", "subcat", "maintenance"], trailing, CATEGORY_CHECK_COLUMNS)


def t17(cat: DataFrame) -> DataFrame:
    """Distinct maintenance flags."""
    return Q.profile_domain(cat, "maintenance")


# Check id -> (silver table, expects no rows).
CHECKS = {
    "t01": (CUST, True), "t02": (CUST, True), "t03": (CUST, True), "t04": (CUST, False),
    "t05": (CUST, False), "t06": (PRD, True), "t07": (PRD, True), "t08": (PRD, True),
    "t09": (PRD, False), "t10": (PRD, True), "t11": (SALES, True), "t12": (SALES, True),
    "t13": (DEMO, True), "t14": (DEMO, False), "t15": (LOC, False), "t16": (CAT, True),
    "t17": (CAT, False),
}


def run_check(check_id: str, silver: Mapping[str, DataFrame], as_of: _dt.date = R.DEFAULT_AS_OF,
              trailing: bool = False) -> DataFrame:
    """The rows or values check ``check_id`` returns."""
    table, _ = CHECKS[check_id]
    df = silver[table]
    fn = globals()[check_id]
    if check_id in ("t02", "t03", "t07", "t16"):
        return fn(df, trailing)
    if check_id == "t13":
        return fn(df, as_of)
    return fn(df)


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def quality_report(silver: Mapping[str, DataFrame], as_of: _dt.date = R.DEFAULT_AS_OF,
                   trailing: bool = False) -> DataFrame:
    """One row per check: table, offending rows, and whether an emptiness check passed.

    Row-level checks of a table share one aggregate, so every silver table is
    scanned once for them; the two key checks add one grouped count each.
    Value listings have ``passed`` NULL because a person judges them.
    """
    spark_counts = []

    def pad(c):
        return Q.padding_condition([c], trailing)

    cust = silver[CUST].agg(
        _count(pad("cst_firstname")).alias("t02"),
        _count(pad("cst_lastname")).alias("t03"),
        _distinct_with_null("cst_gndr").alias("t04"),
        _distinct_with_null("cst_marital_status").alias("t05"),
    )
    prd = silver[PRD].agg(
        _count(pad("prd_nm")).alias("t07"),
        _count(Q.out_of_range("prd_cost", lo=0, allow_null=False)).alias("t08"),
        _distinct_with_null("prd_line").alias("t09"),
        _count(Q.date_order_condition("prd_start_dt", ["prd_end_dt"])).alias("t10"),
    )
    triple = F.struct("sls_sales", "sls_quantity", "sls_price")
    sales = silver[SALES].agg(
        _count(Q.date_order_condition("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])).alias("t11"),
        F.count_distinct(F.when(Q.amount_inconsistent("sls_sales", "sls_quantity", "sls_price"), triple)).alias("t12"),
    )
    demo = silver[DEMO].agg(
        F.count_distinct(F.when(birthdate_out_of_range(as_of), F.col("bdate"))).alias("t13"),
        _distinct_with_null("gen").alias("t14"),
    )
    loc = silver[LOC].agg(_distinct_with_null("cntry").alias("t15"))
    cat = silver[CAT].agg(
        _count(Q.padding_condition(["cat", "subcat", "maintenance"], trailing)).alias("t16"),
        _distinct_with_null("maintenance").alias("t17"),
    )
    t01_n = t01(silver[CUST]).agg(F.count(F.lit(1)).alias("t01"))
    t06_n = t06(silver[PRD]).agg(F.count(F.lit(1)).alias("t06"))

    for frame in (t01_n, cust, t06_n, prd, sales, demo, loc, cat):
        cols = frame.columns
        stacked = frame.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("check_id"), F.col(c).cast("bigint").alias("offending_rows")) for c in cols
        ])).alias("r")).select("r.*")
        spark_counts.append(stacked)
    out = spark_counts[0]
    for frame in spark_counts[1:]:
        out = out.unionByName(frame)
    tables = F.create_map(*[x for cid, (table, _) in CHECKS.items() for x in (F.lit(cid), F.lit(table))])
    expects_empty = [cid for cid, (_, empty) in CHECKS.items() if empty]
    return out.select(
        "check_id",
        tables[F.col("check_id")].alias("table_name"),
        "offending_rows",
        F.when(F.col("check_id").isin(expects_empty), F.col("offending_rows") == 0).alias("passed"),
    )


def padding_both_ends(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Padded names counting trailing as well as leading spaces, one row per value found."""
    checked = ((CUST, ["cst_firstname", "cst_lastname"]), (PRD, ["prd_nm"]), (CAT, ["cat", "subcat", "maintenance"]))
    parts = []
    for table, cols in checked:
        df = silver[table]
        hits = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
        ])).alias("v")).select("v.*")
        parts.append(hits.filter(Q.padding_condition(["value"], trailing=True))
                     .select(F.lit(table).alias("table_name"), "column_name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erp_key_check(silver: Mapping[str, DataFrame]) -> DataFrame:
    """ERP customer numbers and category ids that are NULL or held by several rows.

    ``distinct_rows`` counts distinct whole rows under the key (1 means only
    exact repeats).
    """
    parts = []
    for table, key in ((DEMO, "cid"), (LOC, "cid"), (CAT, "id")):
        df = silver[table].select(*SILVER_COLUMNS[table])
        counts = distinct_row_counts(df, [key], SILVER_COLUMNS[table])
        parts.append(counts.filter((F.col("row_count") > 1) | F.col(key).isNull()).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count", "distinct_rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Relation -> (child table, child key, parent table, parent key).
RELATIONS = {
    "sales_customer": (SALES, "sls_cust_id", CUST, "cst_id"),
    "sales_product": (SALES, "sls_prd_key", PRD, "prd_key"),
    "product_category": (PRD, "cat_id", CAT, "id"),
    "demographics_customer": (DEMO, "cid", CUST, "cst_key"),
    "location_customer": (LOC, "cid", CUST, "cst_key"),
}


def referential_integrity(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows per relation whose key finds no parent row; a NULL child key is an orphan.

    The child side is first reduced to one row per key value with its row
    count, so the join sees distinct keys only and a heavily used key (one
    customer holding a large share of sales) cannot skew it.
    """
    parts = []
    for relation, (child, ckey, parent, pkey) in RELATIONS.items():
        per_key = silver[child].groupBy(F.col(ckey).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parents = silver[parent].select(F.col(pkey).alias("k")).where(F.col("k").isNotNull()).distinct() \
            .withColumn("found", F.lit(True))
        joined = per_key.join(parents, "k", "left")
        orphan = F.col("found").isNull()
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan & F.col("k").isNotNull()).cast("bigint").alias("orphan_keys"),
        ).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows", "orphan_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
