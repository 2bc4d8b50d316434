"""The warehouse model as lazy DataFrames: bronze, silver under both presets, gold and its reports.

``Model`` only builds logical plans; nothing runs until a caller acts on a
returned DataFrame. Each derived frame is built once per model, so a report
that needs the same dimension twice refers to one plan and Spark can reuse
its exchanges.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.plans import gold, reports, silver
from layercake.schemas import SOURCE_TABLES


class Model:
    """Lazily derived warehouse frames over a bronze table provider.

    ``bronze`` maps a source table name to its DataFrame. ``silver_override``
    can supply already written silver tables (as written) instead of deriving
    them.
    """

    def __init__(self, bronze: Callable[[str], DataFrame], as_of: _dt.date = R.DEFAULT_AS_OF,
                 silver_override: Callable[[str], DataFrame] | None = None,
                 fact_override: Callable[[], DataFrame] | None = None):
        self._bronze = bronze
        self.as_of = as_of
        self._silver_override = silver_override
        self._fact_override = fact_override
        self._memo: dict = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def bronze(self, name: str) -> DataFrame:
        return self._once(("bronze", name), lambda: self._bronze(name))

    def rules(self, **changes) -> R.Rules:
        base = R.Rules(as_of=self.as_of)
        return R.Rules(**{**base.__dict__, **changes})

    def silver(self, name: str, **rule_changes) -> DataFrame:
        """Silver ``name`` without the load stamp; ``rule_changes`` adjust the as-written rules."""
        key = ("silver", name, tuple(sorted(rule_changes.items())))
        if self._silver_override is not None and not rule_changes:
            return self._once(key, lambda: self._silver_override(name))
        return self._once(key, lambda: silver.silver_table(name, self.bronze(name), self.rules(**rule_changes), None))

    def silver_all(self) -> dict[str, DataFrame]:
        return {name: self.silver(name) for name in SOURCE_TABLES}

    # Gold inputs follow the documented rules where they differ from the code.
    def customers_latest(self) -> DataFrame:
        return self.silver("crm_cust_info", keep="latest")

    def products_next_start(self) -> DataFrame:
        return self.silver("crm_prd_info", end_basis="next_start")

    def sales_lenient(self) -> DataFrame:
        return self.silver("crm_sales_details", on_invalid_date="null")

    def dim_customer(self) -> DataFrame:
        return self._once("dim_customer", lambda: gold.dim_customer(
            self.customers_latest(), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")))

    def dim_product(self) -> DataFrame:
        return self._once("dim_product", lambda: gold.dim_product(
            self.products_next_start(), self.silver("erp_px_cat_g1v2")))

    def fact_sales(self) -> DataFrame:
        if self._fact_override is not None:
            return self._once("fact_sales", self._fact_override)
        return self._once("fact_sales", lambda: gold.fact_sales(
            self.sales_lenient(), self.dim_customer(), self.dim_product()))

    def in_scope(self) -> DataFrame:
        return self._once("in_scope", lambda: gold.in_scope(self.fact_sales()))

    def purchases(self) -> DataFrame:
        """Order, customer and product of every in-scope sales line, read without the dimensions."""
        lines = self.sales_lenient().select(
            F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"),
            F.col("sls_prd_key").alias("product_key"), F.col("sls_order_dt").alias("order_date"))
        return lines.where(F.col("order_date").between(*map(F.lit, gold.scope_bounds()))).drop("order_date")

    def customer_behavior(self) -> DataFrame:
        return self._once("customer_behavior", lambda: reports.customer_behavior(self.in_scope(), self.as_of))

    def sales_by_product(self) -> DataFrame:
        return self._once("sales_by_product", lambda: reports.sales_by_product(
            self.in_scope(), self.dim_product()))

    def product_months(self) -> DataFrame:
        return self._once("product_months", lambda: reports.monthly_sums(
            self.in_scope(), "product_key", self.dim_product(), "category", "subcategory"))

    def customer_months(self) -> DataFrame:
        return self._once("customer_months", lambda: reports.monthly_sums(
            self.in_scope(), "customer_id", self.dim_customer(), "country"))

    def report(self, name: str) -> DataFrame:
        """A gold report by name."""
        s = self.in_scope
        builders = {
            "sales_by_product": self.sales_by_product,
            "sales_by_region": lambda: reports.sales_by_region(s()),
            "sales_by_month": lambda: reports.sales_by_period(s(), "month"),
            "sales_by_quarter": lambda: reports.sales_by_period(s(), "quarter"),
            "sales_by_year": lambda: reports.sales_by_period(s(), "year"),
            "key_metrics": lambda: reports.key_metrics(s()),
            "customer_behavior": self.customer_behavior,
            "customer_segments": lambda: reports.customer_segments(self.customer_behavior()),
            "sales_trend_monthly": lambda: reports.sales_trend(s(), "month"),
            "sales_trend_yearly": lambda: reports.sales_trend(s(), "year"),
            "top_products_by_category": lambda: reports.top_products_by_category(self.sales_by_product()),
            "top_customers": lambda: reports.top_customers(self.customer_behavior(), self.dim_customer()),
            "sales_rollup_by_category": lambda: reports.sales_rollup_by_category(self.product_months()),
            "customer_360": lambda: reports.customer_360(self.dim_customer(), self.customer_behavior()),
            "sales_pivot_category_year": lambda: reports.sales_pivot_category_year(self.product_months()),
            "sales_cube_country_year": lambda: reports.sales_cube_country_year(self.customer_months()),
            "yoy_growth_by_category": lambda: reports.yoy_growth_by_category(self.product_months()),
            "cohort_retention_monthly": lambda: reports.cohort_retention_monthly(s()),
            "repeat_purchase_gaps": lambda: reports.repeat_purchase_gaps(s()),
            "order_value_percentiles": lambda: reports.order_value_percentiles(s()),
            "shipping_lead_times": lambda: reports.shipping_lead_times(s()),
            "sales_by_age_band": lambda: reports.sales_by_age_band(s(), self.dim_customer(), self.as_of),
            "sales_by_gender_marital": lambda: reports.sales_by_gender_marital(s(), self.dim_customer()),
            "sales_by_product_line": lambda: reports.sales_by_product_line(s(), self.dim_product()),
            "monthly_sales_by_category": lambda: reports.monthly_sales_by_category(self.product_months()),
            "customer_churn_risk": lambda: reports.customer_churn_risk(s(), self.as_of),
        }
        return self._once(("report", name), builders[name])


REPORT_NAMES = (
    "sales_by_product", "sales_by_region", "sales_by_month", "sales_by_quarter", "sales_by_year",
    "key_metrics", "customer_behavior", "customer_segments", "sales_trend_monthly", "sales_trend_yearly",
    "top_products_by_category", "top_customers", "sales_rollup_by_category", "customer_360",
    "sales_pivot_category_year", "sales_cube_country_year", "yoy_growth_by_category",
    "cohort_retention_monthly", "repeat_purchase_gaps", "order_value_percentiles", "shipping_lead_times",
    "sales_by_age_band", "sales_by_gender_marital", "sales_by_product_line", "monthly_sales_by_category",
    "customer_churn_risk",
)
