"""Daily sales files reach every layer in one run; recommendations are new products, best first."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from layercake import queries as q
from layercake.plans import baskets, daily_sales, loads
from layercake.plans import extracts as EX
from layercake.plans.model import Model
from layercake.sources.tables import read_table
from layercake.sources.warehouse import Warehouse
from tests.conftest import data_dir, rows_of_spark


def test_files_reach_the_fact_in_any_number_of_runs(spark, monkeypatch):
    folder = data_dir("sf0.001")
    m, lines = q.model(spark, folder), read_table(spark, folder, "sales_extract_lines")
    merged = EX.merge_sales_corrections(m.bronze("crm_sales_details"), EX.latest_extract_rows(lines))
    want = Model(lambda t: merged if t == "crm_sales_details" else m.bronze(t))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    last = lines.agg(F.max("file_name")).first()[0]
    daily_sales.apply_daily_sales_files(wh, lines.where(F.col("file_name") == last), m, "1")
    before = rows_of_spark(wh.read("gold", "fact_sales"))

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        def fail(*_):
            raise RuntimeError("made up")
        broken.setattr(Model, "report", fail)
        daily_sales.apply_daily_sales_files(wh, lines, m, "1")
    assert rows_of_spark(wh.read("gold", "fact_sales")) == before
    assert loads.read_audit(wh).where("status = 'failed' AND error LIKE '%made up%'").count() == 1

    fact = daily_sales.apply_daily_sales_files(wh, lines, m, "1")
    assert rows_of_spark(fact) == rows_of_spark(want.fact_sales())
    assert rows_of_spark(spark.table("gold.sales_by_month")) == rows_of_spark(want.report("sales_by_month"))


def test_recommendations(spark):
    # Made-up purchases: a and b are bought together, and so are c and d; customer 9 has everything.
    orders = [(1, "a b"), (2, "a b"), (3, "c d"), (4, "c d"), (5, "a"), (6, "c"), (9, "a b c d")]
    sales = spark.createDataFrame([(f"o{c}", c, p) for c, ps in orders for p in ps.split()],
                                  "order_number string, customer_id long, product_key string")
    products = spark.createDataFrame([(p,) for p in "abcd"], "product_key string")
    found = baskets.recommend_products(sales, products, n=2).orderBy("customer_id", "rank").collect()
    of = {}
    for r in found:
        of.setdefault(r["customer_id"], []).append(r["product_key"])
    assert of[5][0] == "b" and of[6][0] == "d" and 9 not in of
    assert all(len(of[c]) == 2 for c in (1, 2, 3, 4, 5, 6))


def test_recommendations_add_up_without_a_shuffle(spark):
    # Made-up orders of 12 products, some unknown; each customer's sums are compared with plain Python.
    orders = {f"o{k}": (k % 7, {f"p{(k * a + a * a) % 12:02d}" for a in (1, 3, 5)}) for k in range(40)}
    sales = spark.createDataFrame([(o, c, p) for o, (c, ps) in orders.items() for p in ps],
                                  "order_number string, customer_id long, product_key string")
    known = [f"p{k:02d}" for k in range(10)]
    found = baskets.recommend_products(sales, spark.createDataFrame([(p,) for p in known], "product_key string"), n=3)
    holds = {p: {o for o, (_, ps) in orders.items() if p in ps} for _, ps in orders.values() for p in ps}
    buyers = {p: len({orders[o][0] for o in held}) for p, held in holds.items()}
    place = {p: k for k, p in enumerate(sorted((p for p in known if p in holds), key=lambda p: (-buyers[p], p)), 1)}
    want = {}
    for c in range(7):
        own = {p for customer, ps in orders.values() if customer == c for p in ps}
        scores = {p: 1e-6 / k + sum(len(holds[p] & holds[b]) / (len(holds[p]) * len(holds[b])) ** 0.5 for b in own)
                  for p, k in place.items() if p not in own}
        want |= {(c, k): pytest.approx(s) for k, s in enumerate(sorted(scores.values(), reverse=True)[:3], 1)}
    assert {(r["customer_id"], r["rank"]): r["score"] for r in found.collect()} == want
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
