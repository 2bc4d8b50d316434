"""Jobs that write to one warehouse at the same time, and edge cases of extract files and empty tables. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from concurrent.futures import ThreadPoolExecutor

from layercake import queries
from layercake.plans.extracts import duplicate_extract_files
from layercake.plans.quality import quality_report
from layercake.sources import sales_files
from layercake.sources.warehouse import COMMITS, Warehouse, new_run_id, started_at
from tests.conftest import data_dir


def test_commits_and_appends_made_together_are_all_kept(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))

    def job(k):
        for n in range(6):
            wh.commit("gold", f"t{k}", f"v{n}", f"/made/up/{k}/{n}", n)
            wh.append("audit", "log", spark.createDataFrame([(k, n)], "k int, n int").coalesce(1))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(job, range(4)))
    assert wh._commit_log().count() == 24 and wh._commit_log().columns == COMMITS.names
    log = wh.read_appended("audit", "log", spark.createDataFrame([], "k int, n int").schema)
    assert sorted(map(tuple, log.collect())) == [(k, n) for k in range(4) for n in range(6)]
    assert wh.current("gold", "t2")["version"] == "v5"


def test_silver_query_stores_its_table(spark):
    rows = queries.silver_erp_loc_a101(spark, data_dir("sf0.001"))
    stored = Warehouse.for_source(spark, data_dir("sf0.001")).read("silver", "erp_loc_a101")
    assert stored.count() == rows.count() > 0 and stored.columns == rows.columns


def test_integers_end_where_the_field_ends(spark):
    raw = spark.createDataFrame([("10",), ("-3",), ("10\r",), ("10\n",)], "v string")
    got = [r[0] for r in raw.select(raw.v.rlike(sales_files.INTEGER_PATTERN)).collect()]
    assert got == [True, True, False, False]


def test_header_only_files_are_duplicates(spark):
    at = dt.datetime(2025, 1, 2)
    rows = [("a.csv", at, 1, "header"), ("b.csv", at, 1, "header"), ("c.csv", at, 1, "header"), ("c.csv", at, 2, "row"),
            ("d.csv", at, 1, "header"), ("d.csv", at, 2, "row\r")]
    lines = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, line_no int, line string")
    got = sorted(map(tuple, duplicate_extract_files(lines).collect()))
    assert got == [("b.csv", "a.csv", 0), ("d.csv", "c.csv", 1)]


def test_quality_report_counts_empty_tables(spark):
    silver = {name: df.limit(0) for name, df in queries.model(spark, data_dir("sf0.001")).silver_all().items()}
    assert {r[2] for r in quality_report(silver).collect()} == {0}


def test_a_run_keeps_its_start_time():
    now = dt.datetime.now()
    assert abs(started_at(new_run_id()) - now) < dt.timedelta(seconds=2)
