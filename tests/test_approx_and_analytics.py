"""Approximate reports stay within their stated error; clustering and the forecast agree with brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from layercake import queries as q
from layercake.plans import approx, reports
from tests.conftest import data_dir


def test_approx_distinct_customers_within_five_percent(spark):
    scope = q.model(spark, data_dir("sf0.01")).in_scope()
    got = {r[0]: r[1] for r in approx.approx_distinct_customers_by_month(scope).collect()}
    exact = {r[0]: r[1] for r in scope.groupBy(F.trunc("order_date", "month")).agg(
        F.count_distinct("customer_id")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark):
    scope = q.model(spark, data_dir("sf0.01")).in_scope()
    values = {}
    for r in reports.order_values(scope).collect():
        values.setdefault(r["year"], []).append(r["value"])
    for r in approx.approx_order_value_quantiles(scope).collect():
        vals = np.array(values[r["year"]])
        n = len(vals)
        assert r["orders"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert (vals <= v).sum() >= (p - 0.01) * n
            assert (vals < v).sum() <= (p + 0.01) * n


def test_heavy_products_hold_every_key_over_one_percent(spark):
    scope = q.model(spark, data_dir("sf0.01")).in_scope()
    n = scope.count()
    exact = {r[0]: r[1] for r in scope.groupBy("product_key").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_products(scope).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
