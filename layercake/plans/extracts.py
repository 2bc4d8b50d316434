"""Daily sales extract files: parsing, rejects, inventory, duplicate files, late lines and the corrections merge.

The input is the extract lines as delivered: one row per file line with the
file name, its arrival time, the line number and the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.plans.silver import clean_sales
from layercake.schemas import EXTRACT_LINES, SALES_COLUMNS
from layercake.sources import sales_files as SF
from layercake.sources.warehouse import new_run_id

LATE_AFTER_DAYS = 7
KEY = ["sls_ord_num", "sls_prd_key"]


def parsed_extract_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parse result; see ``layercake.sources.sales_files.parse_lines``."""
    return SF.parse_lines(lines)


def load_sales_extract_files(lines: DataFrame) -> DataFrame:
    """Accepted lines of every file, typed, with file name and line number; repeats and re-sent files stay."""
    return SF.accepted(parsed_extract_lines(lines))


def sales_extract_rejects(lines: DataFrame) -> DataFrame:
    """Every data line that fails parsing, with the first reason it fails."""
    return SF.rejected(parsed_extract_lines(lines))


def extract_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per delivered file: arrival, business date, line counts, rejects, late rows and format quirks.

    One grouped aggregate over the parsed lines; files are few compared with
    lines, and the aggregate is combined on the map side.
    """
    parsed = SF.parse_lines(lines)
    per_data = parsed.select(
        "file_name",
        F.col("reason").isNull().alias("_ok"),
        SF.business_date("file_name").alias("_bd"),
        SF.order_date_of("sls_order_dt").alias("_od"),
    )
    data_counts = per_data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("_ok").alias("accepted"),
        F.count_if(~F.col("_ok")).alias("rejected"),
        F.count_if(F.coalesce(F.col("_ok") & (F.datediff("_bd", "_od") > LATE_AFTER_DAYS), F.lit(False)))
        .alias("late_rows"),
    )
    per_file = lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.max(F.col("line").endswith("\r").cast("int")).cast("boolean").alias("crlf"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith("\ufeff").cast("int")))
                   .cast("boolean"), F.lit(False)).alias("bom"),
    )
    out = per_file.join(data_counts, "file_name", "left")
    bd = SF.business_date("file_name")
    return out.select(
        "file_name", "received_at", bd.alias("business_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "accepted", "rejected",
                                                                              "late_rows")],
        "crlf", "bom",
        F.datediff(F.to_date("received_at"), bd).alias("arrival_lag_days"),
    )


def duplicate_extract_files(lines: DataFrame) -> DataFrame:
    """Files whose content (lines after line 1, final CR removed) repeats an earlier file's.

    Each file gets a content fingerprint from aggregated 64-bit hashes of
    (line number, text), so files group without any file's lines being
    gathered in one place. Within a group the original is the file received
    first (ties by name). Each candidate is then checked line by line against
    its original with a join on line number, so a fingerprint collision can
    never report two different files as copies.
    """
    every = lines.select("file_name", "received_at", "line_no", SF._body(F.col("line")).alias("body"))
    data = every.where(F.col("line_no") > 1)
    of_data = lambda c: F.when(F.col("line_no") > 1, c)
    # A file of only a header has no data lines, and equals other such files.
    files = every.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
        F.coalesce(F.bit_xor(of_data(F.xxhash64("line_no", "body"))), F.lit(0)).alias("_h1"),
        F.coalesce(F.bit_xor(of_data(F.hash("body", "line_no").cast("bigint"))), F.lit(0)).alias("_h2"),
        F.max("line_no").alias("_last"),
    )
    w = Window.partitionBy("data_lines", "_h1", "_h2", "_last")
    first = F.min(F.struct("received_at", "file_name")).over(w)
    grouped = files.withColumn("original_file", first.getField("file_name"))
    candidates = grouped.where(F.col("original_file") != F.col("file_name")) \
        .select("file_name", "original_file", "data_lines")
    cand_lines = candidates.join(data.select("file_name", "line_no", "body"), "file_name", "left")
    orig_lines = data.select(F.col("file_name").alias("original_file"), "line_no", F.col("body").alias("orig_body"))
    matched = cand_lines.join(orig_lines, ["original_file", "line_no"], "left") \
        .groupBy("file_name", "original_file", "data_lines") \
        .agg(F.count_if(F.col("body") == F.col("orig_body")).alias("_same"))
    return matched.where(F.col("_same") == F.col("data_lines")).select("file_name", "original_file", "data_lines")


def late_extract_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines ordered more than a week before their file's business date."""
    ok = SF.accepted(SF.parse_lines(lines))
    staged = ok.select(
        "file_name", "line_no", "sls_ord_num",
        SF.order_date_of("sls_order_dt").alias("order_date"),
        SF.business_date("file_name").alias("business_date"),
    ).withColumn("days_late", F.datediff("business_date", "order_date"))
    return staged.where(F.col("days_late") > LATE_AFTER_DAYS)


def latest_extract_rows(lines: DataFrame) -> DataFrame:
    """Accepted extract rows with their arrival time, for merging into the order lines."""
    return SF.accepted(SF.parse_lines(lines), keep=["received_at"])


def _keyed() -> Column:
    return F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()


def extract_upserts(extract_rows: DataFrame) -> DataFrame:
    """What an extract contributes to the order lines: one winning row per key, plus rows with a NULL key part.

    Per (order number, product key) the row received last wins, ties by the
    greatest file name, then line number. A row with a NULL key part groups
    on its own file and line number, so one grouped maximum, combined on the
    map side, yields both the winners and the unkeyed rows in a single pass.
    Output: the nine sales columns, ``keyed``, and the winner's
    ``received_at``, ``source_file`` and ``source_line``.
    """
    keyed = _keyed()
    group = F.struct(F.when(keyed, F.col("sls_ord_num")).alias("o"), F.when(keyed, F.col("sls_prd_key")).alias("p"),
                     F.when(~keyed, F.col("file_name")).alias("f"), F.when(~keyed, F.col("line_no")).alias("l"))
    best = extract_rows.groupBy(group.alias("_g")).agg(
        F.max(F.struct("received_at", "file_name", "line_no", *SALES_COLUMNS)).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in SALES_COLUMNS],
                       (F.col("_g.o").isNotNull()).alias("keyed"), F.col("_w.received_at").alias("received_at"),
                       F.col("_w.file_name").alias("source_file"), F.col("_w.line_no").alias("source_line"))


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose (order number, product key) is not among ``keys``.

    Rows with a NULL key part can match nothing, so they bypass the anti-join
    instead of all hashing to one shuffle partition.
    """
    return rows.where(_keyed()).join(keys, KEY, "left_anti").unionByName(rows.where(~_keyed()))


def merge_upserts(target: DataFrame, upserts: DataFrame) -> DataFrame:
    """Target rows whose key no upsert holds, unchanged, plus every upsert row."""
    kept = without_keys(target.select(*SALES_COLUMNS), upserts.where("keyed").select(*KEY))
    return kept.unionByName(upserts.select(*SALES_COLUMNS))


def merge_sales_corrections(target: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Upserts extract rows into sales order lines keyed by (order number, product key).

    Each extract winner replaces every target row with its key; target rows
    with other keys stay unchanged, repeats included; extract rows with a
    NULL key part never match and are added as they are. Keys compare
    exactly, so case and spaces matter. The key list for the anti-join is
    taken from the same aggregate as the winners, so Spark computes it once.
    """
    return merge_upserts(target, extract_upserts(extract_rows))


def incremental_silver_sales(current_silver: DataFrame, extract_rows: DataFrame,
                             rules: R.Rules = R.Rules(on_invalid_date="null")) -> DataFrame:
    """Silver sales after a corrections merge, cleaning only the rows the merge brings in.

    The silver sales transform works row by row, so cleaning the merged table
    equals keeping the current silver rows whose key the extract does not
    touch and cleaning only the extract's winners and unkeyed rows.
    """
    upserts = extract_upserts(extract_rows)
    return merge_upserts(current_silver, clean_sales(upserts.select(*SALES_COLUMNS), rules).withColumn(
        "keyed", F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()))


def sales_restatements(target: DataFrame, extract_rows: DataFrame, rules: R.Rules) -> DataFrame:
    """Monthly sales before and after a corrections merge, and how much of the change is new orders.

    ``target`` is the bronze order lines. Lines and amounts of before, of the
    lines that stay and of the extract's lines are put below each other and
    summed once.
    """
    upserts = extract_upserts(extract_rows)
    keys = upserts.where("keyed").select(*KEY)
    silver = clean_sales(target, rules)
    known = target.select(*KEY).join(keys, KEY, "left_semi").distinct().withColumn("known", F.lit(True))
    added = clean_sales(upserts, rules).join(known, KEY, "left")

    def part(lines: DataFrame, before: int, after: int, new: Column) -> DataFrame:
        sales = F.coalesce("sls_sales", F.lit(0)).cast("bigint")
        return lines.select(
            F.trunc("sls_order_dt", "month").alias("order_month"), F.lit(before).alias("lines_before"),
            F.lit(after).alias("lines_after"), (sales * before).alias("sales_before"), (sales * after).alias("sales_after"),
            F.when(new, sales).otherwise(0).alias("new_sales"))

    rows = part(silver, 1, 0, F.lit(False)).union(part(without_keys(silver, keys), 0, 1, F.lit(False))).union(
        part(added, 0, 1, F.col("known").isNull()))
    sums = rows.groupBy("order_month").agg(*(F.sum(c).alias(c) for c in rows.columns[1:]))
    return sums.withColumn("restated_sales", F.col("sales_after") - F.col("new_sales") - F.col("sales_before"))


# Persistent jobs ------------------------------------------------------------------------------------------

EXTRACT_LOAD_COLUMNS = [*SF.PARSED_COLUMNS, "received_at", "line", "reason", "status"]


def _extract_load_schema(spark):
    empty = spark.createDataFrame([], EXTRACT_LINES)
    return SF.parse_lines(empty).withColumn("status", F.lit("x")).select(*EXTRACT_LOAD_COLUMNS).schema


def load_extract_files(lines: DataFrame, warehouse, run_id: str | None = None) -> dict:
    """Loads every extract file whose name no earlier load took in: accepted rows to bronze, rejects to quarantine.

    One pass writes the parsed lines of the new files as one committed load,
    split by status into the bronze rows and the quarantined lines. A rerun
    over the same files adds nothing.
    """
    loaded = loaded_extract_lines(warehouse)
    new = lines.join(loaded.select("file_name").distinct(), "file_name", "left_anti")
    parsed = SF.parse_lines(new).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")).select(*EXTRACT_LOAD_COLUMNS)
    _, rows = warehouse.append_version("bronze", "extract_lines", parsed, run_id or new_run_id(), ["status"])
    return {"lines": rows}


def loaded_extract_lines(warehouse) -> DataFrame:
    return warehouse.read_versions("bronze", "extract_lines", _extract_load_schema(warehouse.spark))


def bronze_extract_rows(warehouse) -> DataFrame:
    """Accepted extract rows of every committed load."""
    return loaded_extract_lines(warehouse).where(F.col("status") == "accepted").select(*SF.PARSED_COLUMNS)


def quarantined_extract_lines(warehouse) -> DataFrame:
    return loaded_extract_lines(warehouse).where(F.col("status") == "rejected") \
        .select("file_name", "line_no", "line", "reason")
