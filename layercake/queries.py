"""Named queries over a folder of source tables.

Every function takes ``(spark, source_dir)``, reads the tables it needs from
``<source_dir>/<table>.parquet`` and returns a lazy DataFrame. Queries that
load the warehouse write under the session's warehouse folder (see
``layercake.sources.warehouse``).
"""

from __future__ import annotations

import datetime as _dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.plans import approx as AP
from layercake.plans import baskets as BK
from layercake.plans import customers as CU
from layercake.plans import daily_sales as DS
from layercake.plans import deliveries as DL
from layercake.plans import extracts as EX
from layercake.plans import gold as G
from layercake.plans import loads as LD
from layercake.plans import products as PR
from layercake.plans import profiling as PF
from layercake.plans import quality as QP
from layercake.plans import quarantine as QR
from layercake.plans import sales_months as SM
from layercake.plans.model import Model
from layercake.plans.silver import stamp
from layercake.sources.tables import read_table, table_version
from layercake.schemas import SALES_COLUMNS
from layercake.sources.warehouse import Warehouse, new_run_id


def model(spark: SparkSession, source_dir: str, as_of: _dt.date = R.DEFAULT_AS_OF) -> Model:
    """The warehouse model over the source tables in ``source_dir``."""
    return Model(partial(read_table, spark, source_dir), as_of)


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def _silver_written(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Replaces the silver table, or leaves it as it is if cleaning fails, and returns what was stored."""
    return _written(spark, source_dir, "silver", table, stamp(model(spark, source_dir).silver(table), _now()))


# Silver tables -------------------------------------------------------------------------------------------

def silver_crm_cust_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers: the oldest record per id, trimmed names, decoded codes, stamped."""
    return _silver_written(spark, source_dir, "crm_cust_info")


def silver_crm_cust_info_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers keeping the most recent record per id."""
    return stamp(model(spark, source_dir).silver("crm_cust_info", keep="latest"), _now())


def silver_crm_prd_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions with end dates from the next version's raw end date."""
    return _silver_written(spark, source_dir, "crm_prd_info")


def silver_crm_prd_info_next_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions ending the day before the next version starts."""
    return stamp(model(spark, source_dir).silver("crm_prd_info", end_basis="next_start"), _now())


def silver_crm_sales_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines; an impossible integer date fails the job."""
    return _silver_written(spark, source_dir, "crm_sales_details")


def silver_crm_sales_details_lenient_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines; an impossible integer date becomes NULL."""
    return stamp(model(spark, source_dir).silver("crm_sales_details", on_invalid_date="null"), _now())


def silver_erp_cust_az12(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ERP demographics."""
    return _silver_written(spark, source_dir, "erp_cust_az12")


def silver_erp_loc_a101(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ERP locations."""
    return _silver_written(spark, source_dir, "erp_loc_a101")


def silver_erp_px_cat_g1v2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver ERP categories, an unchanged copy."""
    return _silver_written(spark, source_dir, "erp_px_cat_g1v2")


# Quality checks ------------------------------------------------------------------------------------------

def _check(check_id: str, spark: SparkSession, source_dir: str) -> DataFrame:
    m = model(spark, source_dir)
    return QP.run_check(check_id, m.silver_all(), m.as_of)


def check_t01(spark, source_dir):
    """Silver customer ids that are NULL or repeated."""
    return _check("t01", spark, source_dir)


def check_t02(spark, source_dir):
    """Silver first names starting with spaces."""
    return _check("t02", spark, source_dir)


def check_t03(spark, source_dir):
    """Silver last names starting with spaces."""
    return _check("t03", spark, source_dir)


def check_t04(spark, source_dir):
    """Distinct silver customer genders."""
    return _check("t04", spark, source_dir)


def check_t05(spark, source_dir):
    """Distinct silver marital statuses."""
    return _check("t05", spark, source_dir)


def check_t06(spark, source_dir):
    """Silver product version ids that are NULL or repeated."""
    return _check("t06", spark, source_dir)


def check_t07(spark, source_dir):
    """Silver product names starting with spaces."""
    return _check("t07", spark, source_dir)


def check_t08(spark, source_dir):
    """Negative or NULL silver product costs."""
    return _check("t08", spark, source_dir)


def check_t09(spark, source_dir):
    """Distinct silver product lines."""
    return _check("t09", spark, source_dir)


def check_t10(spark, source_dir):
    """Silver product versions ending before they start."""
    return _check("t10", spark, source_dir)


def check_t11(spark, source_dir):
    """Silver sales lines ordered after shipping or due date."""
    return _check("t11", spark, source_dir)


def check_t12(spark, source_dir):
    """Distinct inconsistent amount, quantity and price triples in silver sales."""
    return _check("t12", spark, source_dir)


def check_t13(spark, source_dir):
    """Distinct silver birth dates before 1924 or after the as-of date."""
    return _check("t13", spark, source_dir)


def check_t14(spark, source_dir):
    """Distinct silver ERP genders."""
    return _check("t14", spark, source_dir)


def check_t15(spark, source_dir):
    """Distinct silver countries, sorted."""
    return _check("t15", spark, source_dir)


def check_t16(spark, source_dir):
    """Silver category rows with leading spaces."""
    return _check("t16", spark, source_dir)


def check_t17(spark, source_dir):
    """Distinct silver maintenance flags."""
    return _check("t17", spark, source_dir)


def quality_report(spark, source_dir):
    """All seventeen checks counted in one report, written as a table of the quality layer."""
    m = model(spark, source_dir)
    return _written(spark, source_dir, "quality", "quality_report", QP.quality_report(m.silver_all(), m.as_of))


def check_padding_both_ends(spark, source_dir):
    """Padded silver names, counting trailing spaces too."""
    return QP.padding_both_ends(model(spark, source_dir).silver_all())


def check_erp_keys(spark, source_dir):
    """NULL or repeated ERP keys in silver."""
    return QP.erp_key_check(model(spark, source_dir).silver_all())


def check_referential_integrity(spark, source_dir):
    """Orphan rows per relation between silver tables."""
    return QP.referential_integrity(model(spark, source_dir).silver_all())


# Gold ---------------------------------------------------------------------------------------------------

def _written(spark: SparkSession, source_dir: str, layer: str, name: str, df: DataFrame,
             partition_by: list[str] | None = None) -> DataFrame:
    """Replaces table ``layer.name`` of the session's warehouse with ``df`` and returns the stored rows."""
    wh, run_id = Warehouse.for_source(spark, source_dir), new_run_id()
    wh.replace(layer, name, df, run_id, partition_by)
    return wh.read(layer, name, run_id).select(*[c for c in df.columns if c not in (partition_by or [])])


def dim_customer(spark, source_dir):
    """The customer dimension, written to the gold layer."""
    return _written(spark, source_dir, "gold", "dim_customer", model(spark, source_dir).dim_customer())


def dim_product(spark, source_dir):
    """The product dimension, written to the gold layer."""
    return _written(spark, source_dir, "gold", "dim_product", model(spark, source_dir).dim_product())


def fact_sales(spark, source_dir):
    """The sales fact, written to the gold layer partitioned by order year."""
    m = model(spark, source_dir)
    fact = G.fact_sales(m.sales_lenient(), m.dim_customer(), m.dim_product(), spread=True).withColumn("order_year", F.year("order_date"))
    return _written(spark, source_dir, "gold", "fact_sales", fact, ["order_year"])


def sales_in_scope(spark, source_dir):
    """The sales fact within the 2020-2024 reporting scope."""
    return model(spark, source_dir).in_scope()


def _report(name: str, spark: SparkSession, source_dir: str) -> DataFrame:
    return model(spark, source_dir).report(name)


def sales_by_product(spark, source_dir):
    """Sales per product."""
    return _report("sales_by_product", spark, source_dir)


def sales_by_region(spark, source_dir):
    """Sales per customer country."""
    return _report("sales_by_region", spark, source_dir)


def sales_by_month(spark, source_dir):
    """Sales per calendar month."""
    return _report("sales_by_month", spark, source_dir)


def sales_by_quarter(spark, source_dir):
    """Sales per calendar quarter."""
    return _report("sales_by_quarter", spark, source_dir)


def sales_by_year(spark, source_dir):
    """Sales per calendar year."""
    return _report("sales_by_year", spark, source_dir)


def key_metrics(spark, source_dir):
    """Headline business figures."""
    return _report("key_metrics", spark, source_dir)


def customer_behavior(spark, source_dir):
    """Buying summary per customer."""
    return _report("customer_behavior", spark, source_dir)


def customer_segments(spark, source_dir):
    """Customers and sales per segment."""
    return _report("customer_segments", spark, source_dir)


def sales_trend_monthly(spark, source_dir):
    """Monthly sales with change and running total."""
    return _report("sales_trend_monthly", spark, source_dir)


def sales_trend_yearly(spark, source_dir):
    """Yearly sales with change, growth rate and running total."""
    return _report("sales_trend_yearly", spark, source_dir)


def top_products_by_category(spark, source_dir):
    """Five best-selling products per category."""
    return _report("top_products_by_category", spark, source_dir)


def top_customers(spark, source_dir):
    """The hundred highest-spending customers."""
    return _report("top_customers", spark, source_dir)


def sales_rollup_by_category(spark, source_dir):
    """Sales by category and subcategory with subtotals."""
    return _report("sales_rollup_by_category", spark, source_dir)


def customer_360(spark, source_dir):
    """One profile row per known customer."""
    return _report("customer_360", spark, source_dir)


def sales_pivot_category_year(spark, source_dir):
    """Sales per category, one column per year."""
    return _report("sales_pivot_category_year", spark, source_dir)


def sales_cube_country_year(spark, source_dir):
    """Sales per country and year with all subtotals."""
    return _report("sales_cube_country_year", spark, source_dir)


def yoy_growth_by_category(spark, source_dir):
    """Year-over-year growth per category."""
    return _report("yoy_growth_by_category", spark, source_dir)


def cohort_retention_monthly(spark, source_dir):
    """Monthly cohort retention."""
    return _report("cohort_retention_monthly", spark, source_dir)


def repeat_purchase_gaps(spark, source_dir):
    """Days between repeat purchases per customer."""
    return _report("repeat_purchase_gaps", spark, source_dir)


def order_value_percentiles(spark, source_dir):
    """Exact order value percentiles per year."""
    return _report("order_value_percentiles", spark, source_dir)


def shipping_lead_times(spark, source_dir):
    """Shipping lead times per month."""
    return _report("shipping_lead_times", spark, source_dir)


def sales_by_age_band(spark, source_dir):
    """Sales per customer age band."""
    return _report("sales_by_age_band", spark, source_dir)


def sales_by_gender_marital(spark, source_dir):
    """Sales per gender and marital status."""
    return _report("sales_by_gender_marital", spark, source_dir)


def sales_by_product_line(spark, source_dir):
    """Sales per product line."""
    return _report("sales_by_product_line", spark, source_dir)


def monthly_sales_by_category(spark, source_dir):
    """Sales per category and month of the scope, empty months filled, with the category's share of the month."""
    return _report("monthly_sales_by_category", spark, source_dir)


def customer_churn_risk(spark, source_dir):
    """Customers whose time since the last order is long against their own usual repeat gap."""
    return _report("customer_churn_risk", spark, source_dir)


# Daily extract files --------------------------------------------------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sales_extract_lines")


def load_sales_extract_files(spark, source_dir):
    """Accepted lines of every daily sales extract file, typed."""
    return EX.load_sales_extract_files(_lines(spark, source_dir))


def sales_extract_rejects(spark, source_dir):
    """Extract lines that fail parsing, with the first reason."""
    return EX.sales_extract_rejects(_lines(spark, source_dir))


def extract_file_inventory(spark, source_dir):
    """One summary row per delivered extract file."""
    return EX.extract_file_inventory(_lines(spark, source_dir))


def duplicate_extract_files(spark, source_dir):
    """Extract files delivered again under another name."""
    return EX.duplicate_extract_files(_lines(spark, source_dir))


def late_extract_lines(spark, source_dir):
    """Accepted extract lines ordered more than a week before their file's business date."""
    return EX.late_extract_lines(_lines(spark, source_dir))


def sales_restatements(spark, source_dir):
    """How the daily extract files change the monthly sales reported before, new orders apart."""
    m = model(spark, source_dir)
    return EX.sales_restatements(m.bronze("crm_sales_details"), EX.latest_extract_rows(_lines(spark, source_dir)),
                                 m.rules(on_invalid_date="null"))


def verify_extract_completeness(spark, source_dir):
    """Whether each daily sales file arrived whole, by the record count that its sender announced."""
    return DL.verify_extract_completeness(_lines(spark, source_dir), read_table(spark, source_dir, "extract_deliveries"))


def data_freshness_report(spark, source_dir):
    """How late each extract file arrived, and the newest data of each source table."""
    return DL.data_freshness_report(read_table(spark, source_dir, "extract_deliveries"), _lines(spark, source_dir))


def merge_sales_corrections(spark, source_dir):
    """Order lines after upserting the extract rows by order number and product key."""
    target = read_table(spark, source_dir, "crm_sales_details")
    return EX.merge_sales_corrections(target, EX.latest_extract_rows(_lines(spark, source_dir)))


def incremental_silver_sales(spark, source_dir):
    """Silver sales refreshed after the corrections merge, cleaning only what the merge brings in."""
    m = model(spark, source_dir)
    return EX.incremental_silver_sales(m.sales_lenient(), EX.latest_extract_rows(_lines(spark, source_dir)),
                                       m.rules(on_invalid_date="null"))


# Loads and publishing -------------------------------------------------------------------------------------

def load_silver(spark, source_dir):
    """Cleans the source tables, taken as bronze, into the silver tables of the session's warehouse."""
    m = model(spark, source_dir)
    result = LD.load_silver(spark, m.bronze, Warehouse.for_source(spark, source_dir))
    return LD.silver_result_frame(spark, result)


def publish_report_views(spark, source_dir):
    """Writes the ten gold reports and publishes them as views in the gold schema."""
    return LD.publish_report_views(spark, model(spark, source_dir), Warehouse.for_source(spark, source_dir))


# Quarantine, product versions and profiles --------------------------------------------------------------

def quarantine_sales(spark, source_dir):
    """Silver sales lines with the reasons they fail a check or lack a parent row."""
    m = model(spark, source_dir)
    return QR.quarantine_sales(m.sales_lenient(), m.customers_latest(), m.products_next_start())


def product_version_at_order(spark, source_dir):
    """Each sales line with the product version valid on its order date and the line margin."""
    m = model(spark, source_dir)
    return PR.product_version_at_order(m.sales_lenient(), m.products_next_start())


def overlapping_product_versions(spark, source_dir):
    """Pairs of silver product versions of one key whose periods overlap."""
    return PR.overlapping_product_versions(model(spark, source_dir).silver("crm_prd_info"))


def product_cost_history(spark, source_dir):
    """First and latest cost per product key and the change between them."""
    return PR.product_cost_history(model(spark, source_dir).products_next_start())


def bronze_silver_reconciliation(spark, source_dir):
    """Row counts of each source table against its silver table."""
    m = model(spark, source_dir)
    return PF.bronze_silver_reconciliation(m.bronze, m.silver_all())


def column_profile(spark, source_dir):
    """Nulls, distinct values, blanks, padding and lengths of every source column."""
    return PF.source_column_profile(model(spark, source_dir).bronze)


def overlong_values(spark, source_dir):
    """Source string values longer than the declared width."""
    return PF.overlong_values(model(spark, source_dir).bronze)


def customer_version_profile(spark, source_dir):
    """Customer ids with several records, and whether keeping the oldest or latest matters."""
    m = model(spark, source_dir)
    return PF.customer_version_profile(m.bronze("crm_cust_info"), m.silver("crm_cust_info"), m.customers_latest())


def crm_erp_match_rates(spark, source_dir):
    """How many CRM customers find their ERP records, and how many conflict."""
    m = model(spark, source_dir)
    return PF.crm_erp_match_rates(m.silver("crm_cust_info"), m.silver("erp_cust_az12"), m.silver("erp_loc_a101"))


def customer_history(spark, source_dir):
    """Each customer's name, marital status and gender with validity periods, written to the gold layer."""
    history = CU.customer_history(model(spark, source_dir).bronze("crm_cust_info"))
    return _written(spark, source_dir, "gold", "customer_history", history)


def customer_key_crosswalk(spark, source_dir):
    """Each ERP customer number with the CRM customer it means, written to the silver layer."""
    m = model(spark, source_dir)
    crosswalk = CU.customer_key_crosswalk(m.bronze("crm_cust_info"), {t: m.bronze(t) for t in ("erp_cust_az12", "erp_loc_a101")})
    return _written(spark, source_dir, "silver", "customer_key_crosswalk", crosswalk)


def deduplicate_sales_lines(spark, source_dir):
    """The distinct silver sales lines and how often each was delivered, written to the silver layer."""
    distinct = model(spark, source_dir).sales_lenient().groupBy(*SALES_COLUMNS).agg(F.count("*").alias("copies"))
    return _written(spark, source_dir, "silver", "sales_lines_distinct", distinct)


def product_profitability(spark, source_dir):
    """Sales, gross margin and margin rate per product and year, at the unit cost of each order date."""
    return PR.product_profitability(product_version_at_order(spark, source_dir))


def product_affinity(spark, source_dir):
    """Products bought together in one order, and how much more often than by chance."""
    return BK.product_affinity(model(spark, source_dir).in_scope())


# Approximate and learned --------------------------------------------------------------------------------

def approx_distinct_customers_by_month(spark, source_dir):
    """Estimated distinct buying customers per month."""
    return AP.approx_distinct_customers_by_month(model(spark, source_dir).in_scope())


def approx_order_value_quantiles(spark, source_dir):
    """Estimated order value quantiles per year."""
    return AP.approx_order_value_quantiles(model(spark, source_dir).in_scope())


def approx_heavy_products(spark, source_dir):
    """Products with at least one percent of the in-scope lines."""
    return AP.approx_heavy_products(model(spark, source_dir).in_scope())


def recommend_products(spark, source_dir):
    """Ten products for each customer that they have not bought yet."""
    m = model(spark, source_dir)
    return BK.recommend_products(m.purchases(), m.dim_product())


# Persistent jobs behind the queries ------------------------------------------------------------------------

def _job_warehouse(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    base = Warehouse.for_source(spark, source_dir)
    return Warehouse(spark, base.path("jobs", job))


def load_sales_extract_files_into_bronze(spark, source_dir):
    """Loads every extract file not loaded before into bronze (rejects quarantined) and returns the bronze rows."""
    wh = _job_warehouse(spark, source_dir, "extract_load")
    EX.load_extract_files(_lines(spark, source_dir), wh)
    return EX.bronze_extract_rows(wh)


def _corrected(spark, source_dir) -> Warehouse:
    """The warehouse whose sales tables include the corrections of daily files.

    Queries over the source tables as given store their results apart from it, so neither undoes the other's.
    """
    return _job_warehouse(spark, source_dir, "corrected")


def _corrected_months(spark, source_dir) -> dict[str, str]:
    return SM.merge_corrections(_corrected(spark, source_dir), _lines(spark, source_dir),
                                read_table(spark, source_dir, "crm_sales_details"),
                                table_version(spark, source_dir, "crm_sales_details"))


def merge_sales_corrections_into_bronze(spark, source_dir):
    """Applies the corrections of extract files not merged before to the bronze order lines and returns them."""
    return SM.order_lines(spark, _corrected_months(spark, source_dir))


def incremental_silver_sales_in_place(spark, source_dir):
    """Merges new corrections into bronze, cleans the order months that changed and returns all silver order lines."""
    rules = model(spark, source_dir).rules(on_invalid_date="null")
    return SM.refresh_silver(_corrected(spark, source_dir), _corrected_months(spark, source_dir), rules)


def apply_daily_sales_files(spark, source_dir):
    """Carries new daily sales files through bronze, silver and the fact to the published reports; returns the fact."""
    m = model(spark, source_dir)
    return DS.apply_daily_sales_files(_corrected(spark, source_dir), _lines(spark, source_dir), m,
                                      table_version(spark, source_dir, "crm_sales_details"))


def quarantine_sales_tables(spark, source_dir):
    """Writes clean and quarantined silver sales lines as two tables and returns the checked lines."""
    checked = quarantine_sales(spark, source_dir)
    wh = _job_warehouse(spark, source_dir, "quarantine")
    path = QR.write_quarantine(checked, wh, new_run_id())
    return spark.read.parquet(path).select(*SALES_COLUMNS, "reasons")
