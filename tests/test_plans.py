"""Plan shape: no Python evaluation anywhere, narrow silver stages, pruned scans and pruned fact partitions."""

from __future__ import annotations

import io
import tempfile
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from layercake import queries as q
from layercake.plans import gold
from layercake.sources.warehouse import Warehouse
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
WRITERS = {"load_silver", "publish_report_views", "quality_report", "dim_customer", "dim_product", "fact_sales",
           "load_sales_extract_files_into_bronze", "merge_sales_corrections_into_bronze",
           "incremental_silver_sales_in_place", "quarantine_sales_tables"}
READ_ONLY = sorted(n for n, f in vars(q).items()
                   if callable(f) and getattr(f, "__module__", "") == q.__name__ and not n.startswith("_")
                   and n not in WRITERS and n != "model")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, name):
    text = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["silver_crm_sales_details", "silver_erp_cust_az12", "silver_erp_loc_a101",
                                  "silver_erp_px_cat_g1v2", "load_sales_extract_files"])
def test_row_wise_jobs_do_not_shuffle(spark, name):
    assert "Exchange" not in plan_text(getattr(q, name)(spark, data_dir("sf0.001")))


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(q.check_t12(spark, data_dir("sf0.001")))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("sls_ord_num" not in line and "sls_cust_id" not in line for line in read)


def test_reports_prune_fact_partitions(spark):
    m = q.model(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    fact = m.fact_sales().withColumn("order_year", F.year("order_date"))
    wh.replace("gold", "fact_sales", fact, "r1", ["order_year"])
    text = plan_text(gold.in_scope(wh.read("gold", "fact_sales")).groupBy("country").count())
    assert "PartitionFilters: [isnotnull(order_year" in text and "order_year#" in text


@pytest.mark.parametrize("name, key", [("sales_by_product", "sls_prd_key"), ("sales_rollup_by_category", "sls_prd_key"),
                                       ("sales_cube_country_year", "sls_cust_id")])
def test_lines_are_summed_before_a_dimension_join(spark, name, key):
    plan = getattr(q, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(plan) if "Relation" in line and key in line)
    above, least = [], depth(plan[at])
    for line in reversed(plan[:at]):
        if depth(line) < least:
            above.append(line)
            least = depth(line)
    first = next(line for line in above if "Aggregate" in line or "Join" in line)
    assert "Aggregate" in first
