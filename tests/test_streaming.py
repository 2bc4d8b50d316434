"""The extract stream equals the batch parse, survives restarts between files and loads each file name once."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from layercake.plans import extracts as EX
from layercake.schemas import EXTRACT_LINES
from layercake.sources.warehouse import Warehouse
from layercake.streaming import extract_stream as XS

HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"

# Made-up extract files: clean rows, a CR ending, a quoted field, a padded number, a short row, a blank line,
# a late row and an impossible date.
FILES = {
    "daily/sales_details_20250101_a.csv": (dt.datetime(2025, 1, 2, 3), [
        HEADER, "SO1,P-1,11000,20241231,20250105,20250110,20,2,10", "SO2,P-2,11001,20241231,,,5,1,5\r",
        '"SO3",P-3,11002,20241230,20250104,20250109,7,1,7', "SO4,P-4, 8,20241230,20250104,20250109,7,1,7"]),
    "daily/sales_details_20250102_a.csv": (dt.datetime(2025, 1, 3, 2), [
        HEADER, "SO5,P-5,11003,20250101", "", "SO6,P-6,11004,20231201,20231205,20231210,9,3,3",
        "SO7,P-7,11005,20250231,20250301,20250305,4,2,2"]),
    "daily/sales_details_20250103_a.csv": (dt.datetime(2025, 1, 5, 9), [
        HEADER, "SO1,P-1,11000,20241231,20250105,20250110,30,3,10", "SO8,P-8,,20250102,20250106,20250111,1,1,1"]),
}
# The third file delivered again under another name, after the others.
FILES["daily/sales_details_20250103_b.csv"] = (dt.datetime(2025, 1, 6, 1), FILES["daily/sales_details_20250103_a.csv"][1])


def lines_frame(spark, names):
    rows = [(n, FILES[n][0], i + 1, text) for n in names for i, text in enumerate(FILES[n][1])]
    return spark.createDataFrame(rows, EXTRACT_LINES)


def land(spark, landing, names, start):
    for i, name in enumerate(names):
        folder = os.path.join(landing, f"f{start + i:03d}")
        lines_frame(spark, [name]).coalesce(1).write.mode("overwrite").parquet(folder)
        stamp = time.time() - 1000 + start + i
        for f in os.listdir(folder):
            os.utime(os.path.join(folder, f), (stamp, stamp))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_across_restarts(spark):
    names = list(FILES)
    landing = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    land(spark, landing, names[:1], 0)
    XS.ingest_extract_files(spark, landing, wh, checkpoint)
    land(spark, landing, names[1:3], 1)
    XS.ingest_extract_files(spark, landing, wh, checkpoint)
    XS.ingest_extract_files(spark, landing, wh, checkpoint)
    land(spark, landing, names[3:], 3)
    got = XS.ingest_extract_files(spark, landing, wh, checkpoint)
    want = EX.load_sales_extract_files(lines_frame(spark, names))
    assert rows(got) == rows(want)
    rejects = wh.read_appended("stream", "extract_rejects").select("file_name", "line_no", "line", "reason")
    assert rows(rejects) == rows(EX.sales_extract_rejects(lines_frame(spark, names)))


def test_same_file_name_loads_once(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    name = "daily/sales_details_20250101_a.csv"
    land(spark, landing, [name], 0)
    land(spark, landing, [name], 1)
    got = XS.ingest_extract_files(spark, landing, wh, checkpoint)
    assert rows(got) == rows(EX.load_sales_extract_files(lines_frame(spark, [name])))


def test_daily_totals_match_batch(spark):
    names = list(FILES)
    landing = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    land(spark, landing, names[:2], 0)
    XS.maintain_daily_totals(spark, landing, wh, checkpoint)
    land(spark, landing, names[2:], 2)
    got = XS.maintain_daily_totals(spark, landing, wh, checkpoint)
    ok = EX.load_sales_extract_files(lines_frame(spark, names)).withColumn(
        "order_date", F.when(F.col("sls_order_dt").between(10000000, 99999999),
                             F.try_to_date(F.col("sls_order_dt").cast("string"), "yyyyMMdd")))
    want = ok.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("total_sales"),
        F.sum("sls_quantity").alias("total_quantity"), F.count_distinct("file_name").alias("files"))
    assert rows(got.select(*want.columns)) == rows(want)
    assert {r["order_date"] for r in got.collect()} >= {dt.date(2023, 12, 1)}


def test_backlog_is_one_batch_with_totals_after_each_file(spark):
    names = list(FILES)
    landing, checkpoint = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ckpt-")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    land(spark, landing, names, 0)
    land(spark, landing, names[:1], len(names))  # the first name landed again, to be skipped
    got = XS.maintain_daily_totals(spark, landing, wh, checkpoint)
    updates = wh.read_appended("stream", "daily_updates")
    assert {r[0] for r in updates.select("batch_id").distinct().collect()} == {0}
    for k, name in enumerate(names):
        want = EX.load_sales_extract_files(lines_frame(spark, names[:k + 1])).where("sls_order_dt = 20241231").agg(
            F.count("*"), F.sum("sls_sales"), F.sum("sls_quantity"), F.count_distinct("file_name"))
        after = updates.where((F.col("file_name") == name) & (F.col("order_date") == "2024-12-31")).select(
            "lines", "total_sales", "total_quantity", "files")
        assert after.isEmpty() or rows(after) == rows(want)
    assert rows(got.where("order_date = '2024-12-31'").select("lines", "total_sales", "total_quantity", "files")) == rows(want)
