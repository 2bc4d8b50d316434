"""The bronze and silver sales tables, corrected by daily extract files and stored by order month.

Each layer has one sales table, ``crm_sales_details``, whether a full load or
a merge of corrections wrote it last. A merge writes the months it touches to new
folders and commits a version of the table that is made up of these and the
unchanged ones. With it goes a short list of the months' folders and
of the extract files taken in, so a merge takes effect whole or not at all, a month can become
empty, and readers never see half of a merge.

After a full load of new order lines, ``keep_corrections`` applies all stored corrections to them. Of two
merges that run at once, the table holds only the later one at first. So every merge looks, once it has committed,
for files that lists of others name and the table lacks, and merges those as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake import rules as R
from layercake.plans.extracts import KEY, extract_upserts, latest_extract_rows, without_keys
from layercake.plans.silver import clean_sales, stamp
from layercake.schemas import BRONZE, EXTRACT_LINES, SALES_COLUMNS
from layercake.sources import sales_files as SF
from layercake.sources.warehouse import Warehouse, attempt_id, folders, new_run_id, started_at

TABLE = "crm_sales_details"
MONTHS = "sales_months"
LIST = "kind string, name string, path string"
ORIGIN = {"received_at": "timestamp_ntz", "source_file": "string", "source_line": "int"}


def _month():
    """``yyyyMM`` of the order date, 'none' for a missing or impossible one."""
    month = F.call_function("div", F.col("sls_order_dt"), F.lit(100)).cast("string")
    return F.when(SF.order_date_of("sls_order_dt").isNotNull(), month).otherwise(F.lit("none"))


def _listed(warehouse: Warehouse, layer: str) -> list[tuple[str, str, str]]:
    """The committed list: one entry per month, merge and source, so its size does not depend on the lines."""
    return [tuple(r) for r in warehouse.read(layer, MONTHS).collect()] if warehouse.exists(layer, MONTHS) else []


def _version(warehouse: Warehouse, layer: str, name: str) -> str | None:
    return (warehouse.current(layer, name) or {}).get("version")


def _commit(warehouse: Warehouse, layer: str, entries: list[tuple[str, str, str]], lines: DataFrame, paths: list[str],
            run_id: str) -> None:
    """Commits the list and the table made up of ``paths`` together, under one version; ``lines`` reads them."""
    with warehouse.one_commit() as own:
        own.replace(layer, MONTHS, warehouse.spark.createDataFrame(entries, LIST).coalesce(1), run_id)
        if paths:
            own.commit(layer, TABLE, run_id, "\n".join(sorted(paths)), lines.count())
        else:
            own.replace(layer, TABLE, lines, run_id)


def _write_months(lines: DataFrame, folder: str) -> dict[str, str]:
    """Writes ``lines`` by month; returns the folder of each month that has any.

    Each month's lines are brought together first, else every task would add a small file to every month.
    """
    by_month = lines.withColumn("order_month", _month()).hint("rebalance", "order_month")
    by_month.write.partitionBy("order_month").parquet(folder)
    written = lines.sparkSession.read.schema(by_month.schema).parquet(folder).select("order_month").distinct()
    return {r[0]: f"{folder}/order_month={r[0]}" for r in written.collect()}


def merge_corrections(warehouse: Warehouse, extract_lines: DataFrame, source: DataFrame | None = None,
                      source_version: str | None = None, run_id: str | None = None) -> dict[str, str]:
    """Merges the extract files not merged before into the bronze order lines; returns the current folder of each month.

    ``source`` holds the order lines before any extract, by default those that the last full load left in the bronze
    table. They are read on the first merge, and again, with all corrections, when ``source_version`` changes.
    Per order number and product key the line received last counts, whichever
    run brought it. Only months that lose or gain a line are written.
    """
    spark, version = warehouse.spark, run_id or new_run_id()
    folder = warehouse.path("bronze", TABLE, "months", attempt_id(version))
    listed = _listed(warehouse, "bronze")
    merged = [path for kind, _, path in listed if kind == "files"]
    if source is None:
        loaded = _version(warehouse, "bronze", TABLE)
        if loaded == _version(warehouse, "bronze", MONTHS):
            source_version = next(name for kind, name, _ in listed if kind == "source")
        else:
            source, source_version = warehouse.read("bronze", TABLE, loaded), loaded
    stored = ("source", source_version, "") in listed
    months = {name: path for kind, name, path in listed if kind == "month"} if stored else {}
    again = [] if stored else merged
    again, logs = [*again, *(others := unmerged(warehouse))], [*merged, *others]

    new = extract_lines.join(spark.read.parquet(*logs), "file_name", "left_anti") if logs else extract_lines
    new.select("file_name").distinct().write.parquet(f"{folder}/files")
    rows = latest_extract_rows(new).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    if any_new := not spark.read.parquet(f"{folder}/files").isEmpty():
        extract_upserts(rows).write.parquet(f"{folder}/upserts")
        again, logs = [*again, f"{folder}/files"], [*logs, f"{folder}/files"]
    if not stored:
        months = _write_months(_corrected(source, _upserts(spark, again) if again else None), f"{folder}/merged")
    elif again:
        months = _apply(spark, months, _upserts(spark, again), folder)
    entries = [("source", source_version, ""), *(("month", m, p) for m, p in months.items()), *(("files", "", p) for p in logs)]
    if sorted(entries) != sorted(listed):
        _commit(warehouse, "bronze", entries, order_lines(spark, months), list(months.values()), version)
    if any_new and unmerged(warehouse):
        return merge_corrections(warehouse, extract_lines, source, source_version)
    return months


def _upserts(spark: SparkSession, logs: list[str]) -> DataFrame:
    """The corrections that the merges with these file lists took in, one per key."""
    stored = spark.read.parquet(*(f"{log.removesuffix('/files')}/upserts" for log in logs))
    if len(logs) == 1:
        return stored
    return extract_upserts(stored.withColumnsRenamed({"source_file": "file_name", "source_line": "line_no"}))


def unmerged(warehouse: Warehouse) -> list[str]:
    """File lists of merges that committed at about the same time as the current list, which doesn't name them."""
    version = _version(warehouse, "bronze", MONTHS)
    if version is None:
        return []
    paths = [p for r in warehouse.versions_since("bronze", MONTHS, version) for p in folders(r)]
    if len(paths) < 2:
        return []
    named = warehouse.spark.read.schema(LIST).parquet(*paths).where("kind = 'files'").select("path").distinct()
    return sorted({r[0] for r in named.collect()} - {path for _, _, path in _listed(warehouse, "bronze")})


def keep_corrections(warehouse: Warehouse, run_id: str, extract_lines: DataFrame | None = None) -> int | None:
    """Applies all corrections merged before, and those in ``extract_lines``, to newly loaded order lines.

    Returns the table's rows, or None if there is nothing to apply.
    """
    if extract_lines is None:
        if not any(kind == "files" for kind, *_ in _listed(warehouse, "bronze")):
            return None
        extract_lines = warehouse.spark.createDataFrame([], EXTRACT_LINES)
    merge_corrections(warehouse, extract_lines, run_id=run_id)
    return warehouse.current("bronze", TABLE, run_id)["rows"]


def _corrected(source: DataFrame, upserts: DataFrame | None) -> DataFrame:
    """Order lines from before any extract with ``upserts`` applied: every correction is newer than they are."""
    lines = source.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE[TABLE].fields])
    if upserts is not None:
        lines = without_keys(lines, upserts.where("keyed").select(*KEY))
    lines = lines.select("*", *(F.lit(None).cast(t).alias(c) for c, t in ORIGIN.items()))
    return lines if upserts is None else lines.unionByName(upserts.select(*lines.columns))


def _apply(spark: SparkSession, months: dict[str, str], upserts: DataFrame, folder: str) -> dict[str, str]:
    columns = [*SALES_COLUMNS, *ORIGIN]
    origin = F.struct(*ORIGIN)
    # Stored lines that share a key with an upsert, found from a few columns; they say which months change.
    stored = order_lines(spark, months, columns).select(*KEY, _month().alias("order_month"), origin.alias("old"))
    stored.join(upserts.where("keyed").select(*KEY, origin.alias("new")), KEY) \
        .select(*KEY, "order_month", (F.col("old") > F.col("new")).alias("newer")).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    fresh = without_keys(upserts, matches.where("newer").select(*KEY))
    changed = matches.where("not newer").select("order_month").union(fresh.select(_month())).distinct()
    touched = {r[0] for r in changed.collect()}
    held = order_lines(spark, {m: p for m, p in months.items() if m in touched}, columns)
    merged = without_keys(held, fresh.where("keyed").select(*KEY)).unionByName(fresh.select(*columns))
    return {m: p for m, p in months.items() if m not in touched} | _write_months(merged, f"{folder}/merged")


def order_lines(spark: SparkSession, months: dict[str, str], columns=SALES_COLUMNS) -> DataFrame:
    """The bronze order lines stored in ``months``."""
    types = {"sls_ord_num": "string", "sls_prd_key": "string", "sls_cust_id": "bigint"} | ORIGIN
    schema = ", ".join(f"{c} {types.get(c, 'int')}" for c in columns)
    return spark.read.schema(schema).parquet(*months.values()) if months else spark.createDataFrame([], schema)


def refresh_silver(warehouse: Warehouse, months: dict[str, str], rules: R.Rules) -> DataFrame:
    """Cleans the bronze ``months`` that changed since the last refresh; returns all silver order lines.

    Cleaning works line by line, so a month whose bronze folder is still the
    same needs no work, and keeps the load time of when it was cleaned. The silver list names the bronze folder of each month.
    """
    spark, run_id = warehouse.spark, new_run_id()
    listed = _listed(warehouse, "silver")
    cleaned = {bronze: path for _, bronze, path in listed if bronze in months.values()}
    changed = {m: p for m, p in months.items() if p not in cleaned}
    clean = lambda lines, *carry: stamp(clean_sales(lines, rules, carry=carry), started_at(run_id))
    if changed:
        folder = warehouse.path("silver", TABLE, "months", attempt_id(run_id))
        clean(order_lines(spark, changed).withColumn("order_month", _month()), "order_month") \
            .write.partitionBy("order_month").parquet(folder)
        cleaned |= {p: f"{folder}/order_month={m}" for m, p in changed.items()}
    empty = clean(order_lines(spark, {}))
    lines = spark.read.schema(empty.schema).parquet(*cleaned.values()) if cleaned else empty
    entries = [("month", bronze, path) for bronze, path in cleaned.items()]
    if sorted(entries) != sorted(listed) or _version(warehouse, "silver", TABLE) != _version(warehouse, "silver", MONTHS):
        _commit(warehouse, "silver", entries, lines, list(cleaned.values()), run_id)
    return lines.select(*SALES_COLUMNS)
