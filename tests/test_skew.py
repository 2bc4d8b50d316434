"""Lines of heavy and missing keys are spread over tasks without adaptive execution. All rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from layercake.operators.skew import heavy_keys, join_spread
from layercake.plans import gold
from layercake.schemas import SALES_COLUMNS


@pytest.fixture
def shuffled(spark):
    """Joins always shuffle, and nothing mends a skewed one at run time."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_no_task_holds_a_heavy_key(shuffled):
    lines = shuffled.range(10_000).select(
        F.expr("CASE WHEN id % 10 < 5 THEN 11000 WHEN id % 10 < 8 THEN NULL ELSE id END").alias("k"), "id")
    dimension = shuffled.range(20_000).select(F.col("id").alias("dk"), F.concat(F.lit("c"), "id").alias("name"))
    assert [tuple(r) for r in heavy_keys(lines, "k").collect()] == [(11000, 4)]
    joined = join_spread(lines, dimension, "k", "dk")
    assert joined.columns == ["k", "id", "dk", "name"]
    got = joined.select("k", "id", "name", F.spark_partition_id().alias("task")).collect()
    assert len(got) == 10_000 and all(r["name"] == (None if r["k"] is None else f"c{r['k']}") for r in got)
    for key, n in ((11000, 5000), (None, 3000)):
        assert max(Counter(r["task"] for r in got if r["k"] == key).values()) < 0.7 * n


def test_spread_fact_equals_the_plain_one(shuffled):
    line = lambda k: (f"SO{k}", "P-1" if k % 3 else None, 11000 if k % 2 else (None if k % 4 else k), *[None] * 3, k, 1, k)
    types = {"sls_ord_num": "string", "sls_prd_key": "string", "sls_cust_id": "long"} | {
        f"sls_{d}_dt": "date" for d in ("order", "ship", "due")}
    sales = shuffled.createDataFrame([line(k) for k in range(400)], ", ".join(f"{c} {types.get(c, 'int')}" for c in SALES_COLUMNS))
    customers = shuffled.createDataFrame([(11000, "Germany"), (4, "France")], "customer_id long, country string")
    products = shuffled.createDataFrame([("P-1", "Bikes", "Road")], "product_key string, category string, subcategory string")
    plain, spread = (Counter(map(tuple, gold.fact_sales(sales, customers, products, s).collect())) for s in (False, True))
    assert plain == spread and sum(plain.values()) == 400
    assert gold.fact_sales(sales.limit(0), customers, products, spread=True).count() == 0


def test_heavy_keys_are_counted_without_joining(spark):
    sales = spark.range(9).select(*(F.col("id").cast("string" if c in ("sls_ord_num", "sls_prd_key") else "long").alias(c)
                                    for c in SALES_COLUMNS))
    unread = spark.range(1).select(F.raise_error(F.lit("the customers were read")).cast("long").alias("customer_id"),
                                   F.lit("Germany").alias("country"))
    products = spark.createDataFrame([("1", "Bikes", "Road")], "product_key string, category string, subcategory string")
    assert gold.fact_sales(sales, unread, products, spread=True).columns == gold.FACT_COLUMNS
