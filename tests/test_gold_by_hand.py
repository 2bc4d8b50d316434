"""Reports over a few made-up sales lines, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from layercake.plans import reports
from layercake.plans.gold import FACT_COLUMNS, in_scope
from layercake.plans.model import Model

PRODUCTS = [("P1", "Bikes", "Road"), ("P2", "Bikes", "Touring")]
CUSTOMERS = [(1, "C1", "Germany"), (2, "C2", "France")]
# Order, product, customer, order date, amount, quantity.
LINES = [
    ("SO1", "P1", 1, dt.date(2020, 1, 1), 100, 1),
    ("SO1", "P2", 1, dt.date(2020, 1, 1), 50, 2),
    ("SO2", "P1", 1, dt.date(2021, 1, 31), 6000, 3),
    ("SO3", "P9", None, dt.date(2024, 12, 31), 7, 1),
    ("SO4", "P1", 2, dt.date(2019, 12, 31), 999, 9),
    ("SO5", "P1", 2, None, 999, 9),
]


@pytest.fixture(scope="module")
def model(spark):
    countries, kinds = {c: n for c, _, n in CUSTOMERS}, {p: (c, s) for p, c, s in PRODUCTS}
    fact = [(o, p, c, d, d, d, a, q, a // q, countries.get(c, "n/a"), *kinds.get(p, ("n/a", "n/a")))
            for o, p, c, d, a, q in LINES]
    types = "string string bigint date date date int int int string string string".split()
    frame = spark.createDataFrame(fact, ", ".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, types)))
    made = Model(lambda name: pytest.fail(f"{name} was read"), dt.date(2025, 1, 1), fact_override=lambda: frame)
    made._memo["dim_product"] = spark.createDataFrame(PRODUCTS, "product_key string, category string, subcategory string")
    made._memo["dim_customer"] = spark.createDataFrame(CUSTOMERS, "customer_id bigint, customer_number string, country string")
    return made


def found(df):
    return {tuple(r) for r in df.collect()}


def test_scope_holds_2020_to_2024(model):
    assert {r.order_number for r in in_scope(model.fact_sales()).collect()} == {"SO1", "SO2", "SO3"}


def test_product_and_region_totals(model):
    assert found(model.report("sales_by_product")) == {
        ("P1", "Bikes", "Road", 6100, 4, 2), ("P2", "Bikes", "Touring", 50, 2, 1), ("P9", "n/a", "n/a", 7, 1, 1)}
    assert found(model.report("sales_by_region")) == {("Germany", 6150, 6, 3, 2), ("n/a", 7, 1, 1, 1)}


def test_period_totals_and_trend(model):
    assert found(model.report("sales_by_quarter")) == {
        (dt.date(2020, 1, 1), 150, 3, 2, 1), (dt.date(2021, 1, 1), 6000, 3, 1, 1), (dt.date(2024, 10, 1), 7, 1, 1, 1)}
    assert found(model.report("sales_trend_yearly")) == {
        (dt.date(2020, 1, 1), 150, None, None, 150), (dt.date(2021, 1, 1), 6000, 5850, 39.0, 6150),
        (dt.date(2022, 1, 1), 0, -6000, -1.0, 6150), (dt.date(2023, 1, 1), 0, 0, None, 6150),
        (dt.date(2024, 1, 1), 7, 7, None, 6157)}


def test_key_metrics(model):
    assert found(model.report("key_metrics")) == {(6157, 7, 3, 1, 3, 6157 / 3)}


def test_customers_and_segments(model):
    assert found(model.report("customer_behavior")) == {
        (1, 2, 6150, 6, dt.date(2020, 1, 1), dt.date(2021, 1, 31), 1431, 12)}
    assert found(model.report("customer_segments")) == {("VIP", 1, 6150, 6150.0)}


@pytest.mark.parametrize("months, spent, segment", [(11, 9000, "New"), (12, 5000, "Regular"), (12, 5001, "VIP"),
                                                    (12, None, "Regular")])
def test_segment_limits(spark, months, spent, segment):
    row = spark.createDataFrame([(months, spent)], "lifespan_months int, total_sales bigint")
    assert row.select(reports.segment_of()).first()[0] == segment


def test_category_reports(model):
    assert found(model.report("sales_rollup_by_category")) == {
        ("subcategory", "Bikes", "Road", 6100, 2), ("subcategory", "Bikes", "Touring", 50, 1),
        ("subcategory", "n/a", "n/a", 7, 1), ("category", "Bikes", None, 6150, 3), ("category", "n/a", None, 7, 1),
        ("total", None, None, 6157, 4)}
    assert found(model.report("top_customers")) == {(1, 1, "C1", "Germany", 2, 6150)}
