"""Persistent jobs: extract loads take each file once, corrections merge once per file, silver follows by month."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from layercake import queries as q
from layercake.plans import extracts as EX
from layercake.plans import loads
from layercake.plans import quarantine as QR
from layercake.plans import sales_months as SM
from layercake.plans.silver import clean_sales
from layercake.rules import Rules
from layercake.schemas import BRONZE
from layercake.sources.tables import read_table
from layercake.sources.warehouse import Warehouse
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_extract_load_takes_each_file_once(spark):
    lines = read_table(spark, data_dir("sf0.01"), "sales_extract_lines")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    EX.load_extract_files(lines.where(F.col("file_name").isin(files[:4])), wh)
    EX.load_extract_files(lines, wh)
    EX.load_extract_files(lines, wh)
    assert rows(EX.bronze_extract_rows(wh)) == rows(EX.load_sales_extract_files(lines))
    assert rows(EX.quarantined_extract_lines(wh)) == rows(EX.sales_extract_rejects(lines))


def test_corrections_merge_once_per_file_in_any_order(spark):
    folder = data_dir("sf0.01")
    lines = read_table(spark, folder, "sales_extract_lines")
    source = read_table(spark, folder, "crm_sales_details")
    want = rows(EX.merge_sales_corrections(source, EX.latest_extract_rows(lines)))
    last_first = [r[0] for r in lines.groupBy("file_name").agg(F.max("received_at").alias("t"))
                  .orderBy(F.desc("t"), F.desc("file_name")).collect()]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    SM.merge_corrections(wh, lines.where(F.col("file_name").isin(last_first[:5])), source, "1")
    months = SM.merge_corrections(wh, lines, source, "1")
    assert rows(SM.order_lines(spark, months)) == want
    assert SM.merge_corrections(wh, lines, source, "1") == months


# Made-up order lines and extract files: (order, product, customer, three dates, amount, quantity, price).
JANUARY = ("SO1", "P-1", 1, 20240105, 20240106, 20240107, 10, 1, 10)
MARCH = ("SO2", "P-1", 2, 20240301, 20240302, 20240303, 20, 2, 10)


def extract_file(spark, name, day, *lines):
    received = dt.datetime(2024, 4, day)
    texts = ["header", *(",".join("" if v is None else str(v) for v in line) for line in lines)]
    return spark.createDataFrame([(name, received, i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, received_at timestamp_ntz, line_no int, line string")


def order_rows(spark, *lines):
    return spark.createDataFrame(list(lines), BRONZE["crm_sales_details"])


def test_a_correction_can_empty_a_month_and_an_older_file_does_not_undo_it(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source = order_rows(spark, JANUARY, MARCH)
    moved = (*JANUARY[:3], 20240205, *JANUARY[4:])
    unkeyed = (None, *MARCH[1:])
    new = extract_file(spark, "b", 2, moved, unkeyed)
    assert set(SM.merge_corrections(wh, new, source, "1")) == {"202402", "202403"}
    old = extract_file(spark, "a", 1, (*JANUARY[:6], 99, 1, 99))
    months = SM.merge_corrections(wh, new.union(old), source, "1")
    assert rows(SM.order_lines(spark, months)) == rows(order_rows(spark, moved, MARCH, unkeyed))
    silver = SM.refresh_silver(wh, months, Rules(on_invalid_date="null"))
    assert rows(silver) == rows(clean_sales(order_rows(spark, moved, MARCH, unkeyed), Rules(on_invalid_date="null")))


def test_two_merges_at_once_leave_both_files(spark, monkeypatch):
    """The second merge runs whole between the first one's reading and its commit."""
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source, fixed = order_rows(spark, JANUARY, MARCH), (*JANUARY[:6], 30, 3, 10)
    SM.merge_corrections(wh, extract_file(spark, "a", 1), source, "1")
    other, commit = extract_file(spark, "c", 3, (*MARCH[:6], 50, 5, 10)), SM._commit
    with monkeypatch.context() as first:
        def late(*args):
            first.setattr(SM, "_commit", commit)
            SM.merge_corrections(wh, other, source, "1")
            commit(*args)
        first.setattr(SM, "_commit", late)
        months = SM.merge_corrections(wh, extract_file(spark, "b", 2, fixed), source, "1")
    want = [fixed, (*MARCH[:6], 50, 5, 10)]
    assert rows(SM.order_lines(spark, months)) == rows(loads.read_bronze(wh, SM.TABLE)) == rows(order_rows(spark, *want))
    assert SM.unmerged(wh) == []


def test_every_reader_of_the_sales_tables_sees_corrections(spark):
    wh, fixed = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), (*JANUARY[:6], 30, 3, 10)
    wh.replace("bronze", SM.TABLE, order_rows(spark, JANUARY, MARCH), "load-1")
    SM.refresh_silver(wh, SM.merge_corrections(wh, extract_file(spark, "a", 1, fixed)), Rules())
    assert sorted(r.sls_sales for r in loads.read_bronze(wh, SM.TABLE).collect()) == [20, 30]
    assert sorted(r.sls_sales for r in wh.read("silver", SM.TABLE).collect()) == [20, 30]
    loads.load_silver(spark, lambda t: loads.read_bronze(wh, t), wh, tables=(SM.TABLE,))
    assert sorted(r.sls_sales for r in wh.read("silver", SM.TABLE).collect()) == [20, 30]

    # A full load replaces the lines; the correction is applied to the new ones.
    april = ("SO3", "P-2", 3, 20240401, 20240402, 20240403, 7, 1, 7)
    wh.replace("bronze", SM.TABLE, order_rows(spark, JANUARY, april), "load-2")
    assert SM.keep_corrections(wh, "load-2") == 2
    assert rows(loads.read_bronze(wh, SM.TABLE)) == rows(order_rows(spark, fixed, april))
    assert rows(loads.read_bronze(wh, SM.TABLE, "load-2")) == rows(order_rows(spark, fixed, april))


def test_a_replaced_source_is_merged_anew(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    fixed = (*JANUARY[:6], 30, 3, 10)
    lines = extract_file(spark, "a", 1, fixed)
    SM.merge_corrections(wh, lines, order_rows(spark, JANUARY, MARCH), "1")
    months = SM.merge_corrections(wh, lines, order_rows(spark, JANUARY), "2")
    assert rows(SM.order_lines(spark, months)) == [fixed]


def test_silver_refresh_cleans_changed_months_only(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source, rules = order_rows(spark, JANUARY, MARCH), Rules(on_invalid_date="null")
    first = extract_file(spark, "a", 1)
    before = SM.refresh_silver(wh, SM.merge_corrections(wh, first, source, "1"), rules).inputFiles()
    both = first.union(extract_file(spark, "b", 2, (*JANUARY[:6], 30, 3, 10)))
    after = SM.refresh_silver(wh, SM.merge_corrections(wh, both, source, "1"), rules)
    assert [f for f in after.inputFiles() if "order_month=202403" in f] == [f for f in before if "order_month=202403" in f]
    assert sorted(r.sls_sales for r in after.collect()) == [20, 30]


def test_quarantine_tables_split_clean_and_held(spark):
    m = q.model(spark, data_dir("sf0.01"))
    checked = QR.quarantine_sales(m.sales_lenient(), m.customers_latest(), m.products_next_start())
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    QR.write_quarantine(checked, wh, "r1")
    clean, held = wh.read("silver", "sales_clean"), wh.read("silver", "sales_quarantined")
    assert clean.count() + held.count() == checked.count()
    assert clean.where(F.size("reasons") > 0).count() == 0 and held.where(F.size("reasons") == 0).count() == 0


def test_each_month_is_one_file_however_many_tasks_read_it(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source = order_rows(spark, *[JANUARY, MARCH] * 20).repartition(4)
    months = SM.merge_corrections(wh, extract_file(spark, "a", 1), source, "1")
    assert len(SM.order_lines(spark, months).inputFiles()) == len(months) == 2


def test_quarantine_never_sorts_the_lines_by_customer(spark):
    sales = clean_sales(order_rows(spark, JANUARY, MARCH), Rules())
    customers = sales.select(F.col("sls_cust_id").alias("cst_id")).limit(1)
    products = sales.select(F.col("sls_prd_key").alias("prd_key"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = QR.quarantine_sales(sales, customers, products)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
