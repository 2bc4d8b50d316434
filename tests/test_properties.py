"""Properties: one row per key, non-overlapping documented versions, row counts kept through silver and gold."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layercake import queries as q
from layercake import rules as R
from layercake.operators.keyed import keep_one_per_key
from layercake.plans import silver as S
from layercake.schemas import BRONZE, SOURCE_TABLES
from tests.conftest import data_dir

keys = st.one_of(st.none(), st.integers(0, 4))
days = st.one_of(st.none(), st.integers(0, 30))
names = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "B"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, days, names), min_size=1, max_size=25))
def test_keep_one_per_key_keeps_the_first_row(spark, rows):
    df = spark.createDataFrame(rows, "k int, d int, n string")
    out = {r["k"]: (r["d"], r["n"]) for r in
           keep_one_per_key(df, ["k"], [("d", "asc", "first"), ("n", "asc", "first")]).collect()}
    want = {}
    for k, d, n in rows:
        sort_key = (d is not None, d if d is not None else 0, n is not None, n or "")
        if k not in want or sort_key < want[k][0]:
            want[k] = (sort_key, (d, n))
    assert out == {k: v for k, (_, v) in want.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["AA-BB-P1", "AA-BB-P2", "CC-DD-P1"]), st.integers(0, 400),
                          st.one_of(st.none(), st.integers(0, 800))), min_size=1, max_size=20, unique_by=lambda t: (t[0], t[1])))
def test_documented_end_dates_never_overlap(spark, rows):
    base = dt.datetime(2020, 1, 1)
    bronze = spark.createDataFrame(
        [(i, key, "n", 1, "R", base + dt.timedelta(days=s), None if e is None else base + dt.timedelta(days=e))
         for i, (key, s, e) in enumerate(rows)], BRONZE["crm_prd_info"])
    out = S.clean_products(bronze, R.AS_DOCUMENTED).collect()
    by_key = {}
    for r in out:
        by_key.setdefault((r["cat_id"], r["prd_key"]), []).append((r["prd_start_dt"], r["prd_end_dt"]))
    for versions in by_key.values():
        versions.sort()
        for (s1, e1), (s2, _) in zip(versions, versions[1:]):
            assert e1 is not None and e1 < s2
        assert versions[-1][1] is None


def test_silver_keeps_row_counts_and_fact_keeps_sales(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        m = q.model(spark, folder)
        for table in SOURCE_TABLES[1:]:
            assert m.silver(table).count() == m.bronze(table).count()
        sales = m.sales_lenient().agg(F.count(F.lit(1)), F.sum("sls_sales")).collect()[0]
        fact = m.fact_sales().agg(F.count(F.lit(1)), F.sum("sales_amount")).collect()[0]
        assert tuple(sales) == tuple(fact)
        assert m.dim_customer().groupBy("customer_id").count().where("count > 1").count() == 0
        assert m.dim_product().groupBy("product_key").count().where("count > 1").count() == 0
