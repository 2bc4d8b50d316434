"""Bronze and silver loads: rejects, the error limit, safe refresh, audit rows and a resumed full refresh."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from functools import partial

import pytest
from pyspark.sql import functions as F

from layercake.plans import extracts as EX
from layercake.plans import loads
from layercake.plans import sales_months as SM
from layercake.schemas import BRONZE, SOURCE_TABLES
from layercake.sources import sales_files as SF
from layercake.sources.csv_extracts import read_extract
from layercake.sources.tables import read_table
from layercake.sources.warehouse import Warehouse
from tests.conftest import data_dir

HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def write_text(folder: str, name: str, lines: list[str], crlf: bool = False) -> None:
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(end.join(lines) + end)


def csv_extracts(spark, source: str, target: str) -> str:
    """Writes the source tables as CSV extracts: header, comma-separated, no quoting, NULL as empty."""
    for table in SOURCE_TABLES:
        read_table(spark, source, table).write.mode("overwrite").options(
            header="true", sep=",", quote="", escapeQuotes="false", nullValue="", emptyValue="",
            ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss").csv(f"{target}/{table}")
    return target


def test_extract_reject_reasons(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    # Made-up customer rows, some deliberately malformed.
    write_text(folder, "part-1.csv", [
        HEADER,
        "1,AW1, Ann ,Lee,S,F,2021-01-01",
        "2,AW2,Bo,,M,M,",
        "3,AW3,Cy," + "x" * 51 + ",M,F,2021-01-01",
        "abc,AW4,Di,Ox,S,F,2021-01-01",
        "5,AW5,Ed,Po,S",
        "6,AW6,Fa,Qu,S,F,2021-01-01,extra",
        '7,"AW7",Gi,Ro,S,F,2021-01-01',
    ], crlf=True)
    parsed = read_extract(spark, folder, BRONZE["crm_cust_info"]).orderBy("cst_key").collect()
    reasons = {r["cst_key"]: r["reason"] for r in parsed}
    assert reasons == {"AW1": None, "AW2": None, "AW3": "too_long", "AW4": "bad_value", "AW5": "field_count",
                       "AW6": "field_count", '"AW7"': None}
    ok = {r["cst_key"]: r for r in parsed}
    assert ok["AW1"]["cst_firstname"] == " Ann "
    assert ok["AW2"]["cst_lastname"] is None and ok["AW2"]["cst_create_date"] is None
    assert ok["AW1"]["cst_create_date"] == dt.date(2021, 1, 1)


def _good_and_bad(folder: str, bad_rows: int) -> None:
    # Made-up rows: two good ones and ``bad_rows`` rows with text in the id column.
    write_text(folder, "part-1.csv", [HEADER, "1,AW1,Ann,Lee,S,F,2021-01-01", "2,AW2,Bo,Kim,M,M,2021-02-01"]
               + [f"x{i},AWX{i},N,N,S,F,2021-01-01" for i in range(bad_rows)])


def test_error_limit_keeps_previous_contents(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    good, bad = tempfile.mkdtemp(prefix="good-"), tempfile.mkdtemp(prefix="bad-")
    _good_and_bad(os.path.join(good, "crm_cust_info"), 10)
    _good_and_bad(os.path.join(bad, "crm_cust_info"), 11)
    first = loads.load_bronze(spark, good, wh, tables=("crm_cust_info",))
    assert [(t.status, t.rows, t.rejects) for t in first.tables] == [("loaded", 2, 10)]
    rejects = loads.read_bronze_rejects(wh, "crm_cust_info")
    assert rejects.where(F.col("reason") == "bad_value").count() == 10
    assert loads.read_bronze_rejects(wh, "crm_prd_info").count() == 0

    second = loads.load_bronze(spark, bad, wh, tables=("crm_cust_info", "crm_prd_info"))
    assert [(t.table_name, t.status, t.rows) for t in second.tables] == \
        [("crm_cust_info", "failed", 0), ("crm_prd_info", "skipped", 0)]
    kept = loads.read_bronze(wh, "crm_cust_info")
    assert sorted(r["cst_key"] for r in kept.collect()) == ["AW1", "AW2"]

    again = loads.load_bronze(spark, good, wh, tables=("crm_cust_info",))
    assert again.tables[0].rows == 2
    assert sorted(tuple(r) for r in loads.read_bronze(wh, "crm_cust_info").collect()) == \
        sorted(tuple(r) for r in kept.collect())


def test_a_small_share_of_rejects_does_not_fail_a_table(spark):
    wh, folder = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), tempfile.mkdtemp(prefix="many-")
    # Made-up rows: 11 malformed ones are under one percent of 1111.
    good = [f"{i},AW{i},Ann,Lee,S,F,2021-01-01" for i in range(1100)]
    write_text(f"{folder}/crm_cust_info", "part-1.csv", [HEADER, *good, *(f"x{i},AWX,N,N,S,F," for i in range(11))])
    loaded = loads.load_bronze(spark, folder, wh, tables=("crm_cust_info",)).tables[0]
    assert (loaded.status, loaded.rows, loaded.rejects) == ("loaded", 1100, 11)


def test_rebuild_leaves_nothing_of_before(spark):
    wh, source = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), data_dir("sf0.001")
    wh.replace("gold", "old_report", spark.range(3), "r0")
    wh.replace("silver", "old_table", spark.range(3), "r0")
    loads.create_layers(spark)
    spark.sql("CREATE OR REPLACE VIEW gold.old_view AS SELECT 1 AS a")
    extracts = csv_extracts(spark, source, tempfile.mkdtemp(prefix="csv-"))
    first = sorted(tuple(r) for r in loads.rebuild_warehouse(spark, extracts, wh).collect())
    assert not wh.exists("gold", "old_report") and not wh.exists("silver", "old_table")
    assert spark.sql("SHOW VIEWS IN gold").where("NOT isTemporary").count() == 0
    assert not any(spark.catalog.listTables(layer) for layer in loads.LAYERS)
    assert first == sorted(tuple(r) for r in loads.rebuild_warehouse(spark, extracts, wh).collect())
    filled = read_table(spark, source, "crm_prd_info").where("prd_cost IS NOT NULL").count()
    assert ("bronze", "crm_prd_info", "prd_cost", 4, "int", filled) in first


def test_reset_deletes_no_files(spark):
    loads.create_layers(spark)
    spark.sql("CREATE OR REPLACE VIEW silver.kept AS SELECT 1 AS a")
    spark.range(3).write.mode("overwrite").saveAsTable("gold.someones_own")
    with pytest.raises(ValueError, match="gold.someones_own"):
        loads.create_layers(spark, reset=True)
    assert spark.table("gold.someones_own").count() == 3 and spark.table("silver.kept").count() == 1
    spark.sql("DROP TABLE gold.someones_own")


def test_nightly_run_keeps_all_layers_in_step(spark):
    source = data_dir("sf0.001")
    extracts = csv_extracts(spark, source, tempfile.mkdtemp(prefix="csv-"))
    lines, given = read_table(spark, source, "sales_extract_lines"), read_table(spark, source, SM.TABLE)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = sorted((tuple(r) for r in loads.nightly_run(spark, extracts, lines, wh).collect()), key=str)
    merged = EX.merge_sales_corrections(given, EX.latest_extract_rows(lines))
    months = merged.groupBy(F.trunc(SF.order_date_of("sls_order_dt"), "month")).count()
    assert {r[0]: r[1] for r in first} == {r[0]: r[1] for r in months.collect()}
    for month, bronze, silver, fact, silver_sales, fact_sales, reported in first:
        assert bronze == silver == fact and silver_sales == fact_sales
        assert reported == (fact_sales if month and 2020 <= month.year <= 2024 else None)


def test_commits_of_a_failed_block_never_show(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.replace("silver", "a", spark.range(1), "r0")
    with pytest.raises(ValueError), wh.one_commit() as own:
        own.replace("silver", "a", spark.range(2), "r1")
        assert own.read("silver", "a").count() == 2 and wh.read("silver", "a").count() == 1
        raise ValueError("made up")
    assert wh.read("silver", "a").count() == 1
    with wh.one_commit() as own:
        own.replace("silver", "a", spark.range(3), "r2")
    assert wh.read("silver", "a").count() == 3


def test_failed_silver_table_keeps_previous_and_skips_later(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source = data_dir("sf0.001")
    bronze = partial(read_table, spark, source)
    first = loads.load_silver(spark, bronze, wh)
    assert all(t.status == "loaded" for t in first.tables)
    before = wh.read("silver", "crm_sales_details").count()

    def with_bad_date(name):
        df = bronze(name)
        if name == "crm_sales_details":
            # One made-up line with an impossible calendar date.
            bad = spark.createDataFrame([("SO9", "P9", 1, 20230230, None, None, 1, 1, 1)], BRONZE[name])
            df = df.unionByName(bad)
        return df

    second = loads.load_silver(spark, with_bad_date, wh)
    status = {t.table_name: t.status for t in second.tables}
    assert status == {"crm_cust_info": "loaded", "crm_prd_info": "loaded", "crm_sales_details": "failed",
                      "erp_cust_az12": "skipped", "erp_loc_a101": "skipped", "erp_px_cat_g1v2": "skipped"}
    assert "impossible date" in second.failed.error
    assert wh.read("silver", "crm_sales_details").count() == before

    stamps = wh.read("silver", "crm_cust_info").select("dwh_create_date").distinct().count()
    assert stamps == 1


def test_audit_rows_append(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source = data_dir("sf0.001")
    extracts = csv_extracts(spark, source, tempfile.mkdtemp(prefix="csv-"))
    bronze = partial(read_table, spark, source)
    a = loads.audited_load(spark, extracts, bronze, wh).collect()
    b = loads.audited_load(spark, extracts, bronze, wh).collect()
    assert len(a) == 12 and len({r["run_id"] for r in a}) == 1
    assert {r["run_id"] for r in a} != {r["run_id"] for r in b}
    assert all(r["seconds"] >= 0 and r["status"] == "loaded" and r["error"] is None for r in a)
    assert loads.read_audit(wh).count() == 24


def test_refresh_resumes_after_a_stop(spark):
    source = data_dir("sf0.001")
    extracts = csv_extracts(spark, source, tempfile.mkdtemp(prefix="csv-"))
    full = loads.refresh_warehouse(spark, extracts, Warehouse(spark, tempfile.mkdtemp(prefix="wh-")))
    expected = sorted(tuple(r) for r in full.collect())

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    with pytest.raises(loads.RefreshStopped):
        loads.refresh_warehouse(spark, extracts, wh, stop_after=8)
    resumed = loads.refresh_warehouse(spark, extracts, wh)
    assert sorted(tuple(r) for r in resumed.collect()) == expected
    commits = wh._commit_log()
    assert commits.where("layer = 'bronze' AND table_name = 'crm_cust_info'").count() == 1
    stamps = {r[0] for t in ("crm_cust_info", "erp_px_cat_g1v2") for r in wh.read("silver", t).select("dwh_create_date").distinct().collect()}
    assert len(stamps) == 1
    audited = loads.read_audit(wh).select("layer", "table_name").distinct().count()
    assert audited == len(expected)
    assert spark.sql("SELECT count(*) FROM gold.key_metrics").collect()[0][0] == 1


def test_tables_are_defined_empty_with_their_schemas(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    loads.create_layers(spark)
    loads.define_tables(wh)
    assert loads.read_bronze(wh, "crm_sales_details").schema == BRONZE["crm_sales_details"]
    silver = wh.read("silver", "crm_prd_info")
    assert silver.count() == 0
    assert silver.columns == ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt",
                              "prd_end_dt", "dwh_create_date"]
    assert dict(silver.dtypes)["dwh_create_date"] == "timestamp_ntz"
