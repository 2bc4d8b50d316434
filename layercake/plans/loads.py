"""Layer loads: CSV extracts to bronze, bronze to silver, the audit trail, report views and the full refresh.

These are plain sequences of Spark jobs, one or two per table. Each table
write is a full refresh through ``Warehouse.replace``: a new version folder
is written and committed only when the write succeeded, so a failed table
keeps its previous contents.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake import rules as R
from layercake.plans import gold as G
from layercake.plans import quality as QP
from layercake.plans import sales_months as SM
from layercake.plans.model import Model
from layercake.plans.silver import silver_table
from layercake.schemas import BRONZE, SOURCE_TABLES
from layercake.sources import sales_files as SF
from layercake.sources.csv_extracts import read_bronze_extract
from layercake.sources.warehouse import Warehouse, attempt_id, new_run_id, started_at

BRONZE_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])
SILVER_RESULT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])
AUDIT = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("rejects", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


@dataclass
class TableResult:
    layer: str
    table_name: str
    status: str
    rows: int = 0
    rejects: int = 0
    seconds: float | None = None
    error: str | None = None


@dataclass
class LayerResult:
    tables: list[TableResult] = field(default_factory=list)

    @property
    def failed(self) -> TableResult | None:
        return next((t for t in self.tables if t.status == "failed"), None)


LAYERS = ("bronze", "silver", "gold")


def create_layers(spark: SparkSession, layers=LAYERS, reset: bool = False) -> None:
    """Creates the warehouse layers as catalog schemas if they do not exist yet.

    With ``reset`` they are empty afterwards: all views in them, and tables whose files are kept elsewhere, are dropped.
    The loads never put other tables there, and dropping one would delete its files, so one that is found stops the reset
    before anything is dropped.
    """
    for layer in layers:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
    if reset:
        found = [t for layer in layers for t in spark.catalog.listTables(layer) if not t.isTemporary]
        if own := [f"{t.namespace[-1]}.{t.name}" for t in found if t.tableType == "MANAGED"]:
            raise ValueError(f"these tables hold files of their own; move or drop them first: {', '.join(own)}")
        for t in found:
            spark.sql(f"DROP {'VIEW' if t.tableType == 'VIEW' else 'TABLE'} `{t.namespace[-1]}`.`{t.name}`")


def define_tables(warehouse: Warehouse, run_id: str | None = None) -> None:
    """Creates the six bronze tables and six silver tables empty, with their declared schemas."""
    run_id = run_id or new_run_id()
    spark = warehouse.spark
    for table in SOURCE_TABLES:
        warehouse.define_table("bronze", table, BRONZE[table], run_id)
        empty = silver_table(table, spark.createDataFrame([], BRONZE[table]), R.AS_WRITTEN, _dt.datetime(2000, 1, 1))
        warehouse.define_table("silver", table, empty.schema, run_id)


def error_text(exc: BaseException) -> str:
    """The whole message: for a failed Spark job the root cause comes late in it."""
    return f"{type(exc).__name__}: {exc}"


def _bronze_table(spark: SparkSession, warehouse: Warehouse, extract_dir: str, table: str, run_id: str,
                  max_errors: int, max_share: float) -> TableResult:
    """Loads one extract: a single pass writes accepted and rejected rows as two partitions of a new version."""
    start = time.monotonic()
    parsed = read_bronze_extract(spark, extract_dir, table)
    staged = parsed.withColumn("load_status", F.when(F.col("reason").isNull(), "loaded").otherwise("rejected"))
    path = warehouse.path("bronze_staging", table, f"version={attempt_id(run_id)}")
    obs = Observation(f"bronze_{table}_{run_id}")
    staged.observe(obs, F.count_if(F.col("reason").isNull()).alias("ok"),
                   F.count_if(F.col("reason").isNotNull()).alias("bad")) \
        .write.mode("errorifexists").partitionBy("load_status").parquet(path)
    ok, bad = int(obs.get["ok"]), int(obs.get["bad"])
    seconds = time.monotonic() - start
    if bad > max_errors and bad / (ok + bad) > max_share:
        return TableResult("bronze", table, "failed", 0, bad, seconds,
                           f"{bad} rejected rows exceed the error limits of {max_errors} rows and {max_share:.2%}")
    warehouse.commit("bronze", table, run_id, f"{path}/load_status=loaded", ok)
    warehouse.commit("bronze_rejects", table, run_id, f"{path}/load_status=rejected", bad)
    return TableResult("bronze", table, "loaded", ok, bad, time.monotonic() - start)


def load_bronze(spark: SparkSession, extract_dir: str, warehouse: Warehouse, run_id: str | None = None,
                max_errors: int = R.MAX_LOAD_ERRORS, max_share: float = R.MAX_LOAD_ERROR_SHARE,
                tables=SOURCE_TABLES) -> LayerResult:
    """Loads every CSV extract under ``extract_dir`` into bronze, CRM before ERP.

    A table whose rejects are more than ``max_errors`` and more than
    ``max_share`` of its rows, or whose load raises, is 'failed' and keeps its
    previous contents; every later table is 'skipped'.
    Rejected rows are kept with their reasons in ``bronze_rejects``.
    """
    run_id = run_id or new_run_id()
    out = LayerResult()
    for table in tables:
        if out.failed is not None:
            out.tables.append(TableResult("bronze", table, "skipped"))
            continue
        start = time.monotonic()
        try:
            out.tables.append(_bronze_table(spark, warehouse, extract_dir, table, run_id, max_errors, max_share))
        except Exception as exc:
            out.tables.append(TableResult("bronze", table, "failed", 0, 0, time.monotonic() - start,
                                          error_text(exc)))
    return out


def read_bronze(warehouse: Warehouse, table: str, run_id: str | None = None) -> DataFrame:
    """The committed bronze table (with ``run_id``, as that run loaded it), held to its declared schema."""
    cur = warehouse.current("bronze", table, run_id)
    schema = BRONZE[table]
    if cur is None:
        raise LookupError(f"bronze.{table} has no committed version")
    if cur["rows"] == 0:
        return warehouse.spark.createDataFrame([], schema)
    df = warehouse.read("bronze", table, run_id)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_bronze_rejects(warehouse: Warehouse, table: str) -> DataFrame:
    """The rows the latest bronze load of ``table`` rejected, with their reasons and raw line when the field count was wrong."""
    schema = T.StructType([*BRONZE[table].fields, T.StructField("reason", T.StringType()),
                           T.StructField("raw_line", T.StringType())])
    cur = warehouse.current("bronze_rejects", table)
    if cur is None or cur["rows"] == 0:
        return warehouse.spark.createDataFrame([], schema)
    return warehouse.spark.read.schema(schema).parquet(cur["path"])


def load_silver(spark: SparkSession, bronze: Callable[[str], DataFrame], warehouse: Warehouse,
                rules: R.Rules = R.AS_WRITTEN, load_time: _dt.datetime | None = None,
                run_id: str | None = None, tables=SOURCE_TABLES) -> LayerResult:
    """Cleans every bronze table into silver, stamping all rows with one load time.

    A transform that fails (an impossible sales date does) leaves its silver
    table as it was; later tables are skipped.
    """
    run_id = run_id or new_run_id()
    load_time = load_time or _dt.datetime.now().replace(microsecond=0)
    out = LayerResult()
    for table in tables:
        if out.failed is not None:
            out.tables.append(TableResult("silver", table, "skipped"))
            continue
        start = time.monotonic()
        try:
            rows = warehouse.replace("silver", table, silver_table(table, bronze(table), rules, load_time), run_id)
            out.tables.append(TableResult("silver", table, "loaded", rows, 0, time.monotonic() - start))
        except Exception as exc:
            out.tables.append(TableResult("silver", table, "failed", 0, 0, time.monotonic() - start,
                                          error_text(exc)))
    return out


def bronze_result_frame(spark: SparkSession, result: LayerResult) -> DataFrame:
    return spark.createDataFrame([(t.table_name, t.status, t.rows, t.rejects) for t in result.tables],
                                 BRONZE_RESULT)


def silver_result_frame(spark: SparkSession, result: LayerResult) -> DataFrame:
    return spark.createDataFrame([(t.table_name, t.status, t.rows) for t in result.tables], SILVER_RESULT)


def audit_rows(run_id: str, *results: LayerResult) -> list[tuple]:
    return [(run_id, t.layer, t.table_name, t.rows, t.rejects,
             None if t.status == "skipped" else max(0.0, float(t.seconds or 0.0)),
             t.status, t.error if t.status == "failed" else None)
            for r in results for t in r.tables]


def record_audit(spark: SparkSession, warehouse: Warehouse, run_id: str, *results: LayerResult) -> DataFrame:
    """Appends one audit row per table to the persistent audit table; returns this run's rows."""
    frame = spark.createDataFrame(audit_rows(run_id, *results), AUDIT)
    warehouse.append("audit", "load_audit", frame.coalesce(1))
    return frame


def read_audit(warehouse: Warehouse) -> DataFrame | None:
    return warehouse.read_appended("audit", "load_audit", AUDIT)


def audited_load(spark: SparkSession, extract_dir: str, bronze_for_silver: Callable[[str], DataFrame],
                 warehouse: Warehouse, rules: R.Rules = R.AS_WRITTEN) -> DataFrame:
    """Runs the bronze load, then the silver load, and records both in the audit table."""
    run_id = new_run_id()
    b = load_bronze(spark, extract_dir, warehouse, run_id)
    s = load_silver(spark, bronze_for_silver, warehouse, rules, run_id=run_id)
    return record_audit(spark, warehouse, run_id, b, s)


def rebuild_warehouse(spark: SparkSession, extract_dir: str, warehouse: Warehouse) -> DataFrame:
    """Drops all layers, defines their tables afresh and loads bronze, then silver from it.

    Returns one row per layer, table and column with its position, type and
    number of filled rows. A table whose load failed stays empty.
    """
    create_layers(spark, reset=True)
    warehouse.drop_layers(("bronze", "bronze_rejects", "silver", "gold"))
    define_tables(warehouse)
    run_id = new_run_id()
    bronze = load_bronze(spark, extract_dir, warehouse, run_id)
    silver = load_silver(spark, lambda table: read_bronze(warehouse, table), warehouse, run_id=run_id)
    record_audit(spark, warehouse, run_id, bronze, silver)
    return reduce(DataFrame.union, [
        *(column_fill(read_bronze(warehouse, table), "bronze", table) for table in SOURCE_TABLES),
        *(column_fill(warehouse.read("silver", table), "silver", table) for table in SOURCE_TABLES)])


def column_fill(df: DataFrame, layer: str, table: str) -> DataFrame:
    """One row per column of ``df``: its place, type and number of non-NULL values."""
    columns = F.array(*(
        F.struct(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.lit(k).alias("position"), F.lit(f.dataType.simpleString()).alias("column_type"),
                 F.count(f.name).alias("filled"))
        for k, f in enumerate(df.schema.fields, 1)))
    return df.agg(columns.alias("columns")).select(F.inline("columns"))


# Report views ---------------------------------------------------------------------------------------------

PUBLISHED_REPORTS = (
    "sales_by_product", "sales_by_region", "sales_by_month", "sales_by_quarter", "sales_by_year",
    "customer_behavior", "customer_segments", "sales_trend_monthly", "sales_trend_yearly", "key_metrics",
)


def publish_view(spark: SparkSession, schema: str, name: str, path: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM parquet.`{path}`")


def publish_report_views(spark: SparkSession, model: Model, warehouse: Warehouse, run_id: str | None = None,
                         reports=PUBLISHED_REPORTS, schema: str = "gold") -> DataFrame:
    """Writes each report as a gold table and publishes it as a view named after it.

    Views read the committed report table, so business users query stored
    rows rather than re-running the aggregation. Publishing again replaces
    the same views.
    """
    run_id = run_id or new_run_id()
    counts = []
    for name in reports:
        rows = warehouse.replace("gold", name, model.report(name), run_id)
        publish_view(spark, schema, name, warehouse.current("gold", name, run_id)["path"])
        counts.append((name, rows))
    return spark.createDataFrame(counts, "view_name string, rows bigint")


# The full refresh -----------------------------------------------------------------------------------------

STEPS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

REFRESH_REPORTS = ("sales_by_product", "sales_by_region", "sales_by_month", "customer_behavior",
                   "customer_segments", "sales_trend_monthly", "key_metrics")
RUN_COMPLETE = "__run_complete__"


class RefreshStopped(RuntimeError):
    """A refresh step failed; finished objects stay written and a rerun resumes after them."""


def _unfinished_run(warehouse: Warehouse) -> tuple[str | None, dict]:
    """The latest refresh run without a completion marker, and its finished objects."""
    steps = warehouse.read_appended("refresh", "steps", STEPS)
    if steps is None:
        return None, {}
    last = steps.groupBy("run_id").agg(F.max("finished_at").alias("t"),
                                        F.max((F.col("object_name") == RUN_COMPLETE).cast("int")).alias("done")) \
        .orderBy(F.col("t").desc()).limit(1).collect()
    if not last or last[0]["done"] == 1:
        return None, {}
    run_id = last[0]["run_id"]
    finished = {(r["layer"], r["object_name"]): r["rows"]
                for r in steps.where(F.col("run_id") == run_id).collect()}
    return run_id, finished


def refresh_warehouse(spark: SparkSession, extract_dir: str, warehouse: Warehouse,
                      as_of: _dt.date = R.DEFAULT_AS_OF, stop_after: int | None = None,
                      extract_lines: DataFrame | None = None, rules: R.Rules = R.AS_WRITTEN,
                      reports=REFRESH_REPORTS) -> DataFrame:
    """Bronze load, silver load, quality report, gold model and reports, resuming after a stop.

    Corrections that daily files brought before, and those in ``extract_lines``, are applied to the newly
    loaded order lines, so every later step includes them.

    Every step after the bronze load reads the tables that this run wrote, so
    rows rejected by bronze reach no later layer, and other jobs that replace
    a table meanwhile do not change the result. Every finished object is
    recorded in an append-only step log. A rerun after a stop or failure
    continues the unfinished run and skips the objects it already wrote.
    ``stop_after`` stops the run after that many steps, to exercise resuming.
    """
    run_id, finished = _unfinished_run(warehouse)
    run_id = run_id or new_run_id()
    done_now, began = 0, time.monotonic()

    def record(layer: str, name: str, rows: int) -> None:
        nonlocal done_now, began
        if layer in ("quality", "gold"):
            step = TableResult(layer, name, "loaded", int(rows), 0, time.monotonic() - began)
            record_audit(spark, warehouse, run_id, LayerResult([step]))
        began = time.monotonic()
        frame = spark.createDataFrame([(run_id, layer, name, int(rows), _dt.datetime.now())], STEPS)
        warehouse.append("refresh", "steps", frame.coalesce(1))
        finished[(layer, name)] = int(rows)
        done_now += 1
        if stop_after is not None and done_now >= stop_after and name != RUN_COMPLETE:
            raise RefreshStopped(f"stopped after {done_now} steps of run {run_id}")

    todo_bronze = [t for t in SOURCE_TABLES if ("bronze", t) not in finished]
    for table in todo_bronze:
        res = load_bronze(spark, extract_dir, warehouse, run_id, tables=(table,))
        record_audit(spark, warehouse, run_id, res)
        t = res.tables[0]
        if t.status != "loaded":
            raise RefreshStopped(f"bronze load of {table} failed: {t.error}")
        corrected = SM.keep_corrections(warehouse, run_id, extract_lines) if table == SM.TABLE else None
        record("bronze", table, t.rows if corrected is None else corrected)

    bronze_src = lambda name: read_bronze(warehouse, name, run_id)
    load_time = started_at(run_id)
    for table in SOURCE_TABLES:
        if ("silver", table) in finished:
            continue
        res = load_silver(spark, bronze_src, warehouse, rules, load_time, run_id, (table,))
        record_audit(spark, warehouse, run_id, res)
        t = res.tables[0]
        if t.status != "loaded":
            raise RefreshStopped(f"silver load of {table} failed: {t.error}")
        record("silver", table, t.rows)

    silver_tables = {name: warehouse.read("silver", name, run_id) for name in SOURCE_TABLES}
    if ("quality", "quality_report") not in finished:
        rows = warehouse.replace("quality", "quality_report", QP.quality_report(silver_tables, as_of), run_id)
        record("quality", "quality_report", rows)

    model = Model(bronze_src, as_of)
    for name, build, parts in (("dim_customer", model.dim_customer, None),
                               ("dim_product", model.dim_product, None)):
        if ("gold", name) not in finished:
            record("gold", name, warehouse.replace("gold", name, build(), run_id, parts))
    if ("gold", "fact_sales") not in finished:
        fact = G.fact_sales(silver_tables[SM.TABLE], warehouse.read("gold", "dim_customer", run_id),
                            warehouse.read("gold", "dim_product", run_id), spread=True)
        fact = fact.withColumn("order_year", F.year("order_date"))
        record("gold", "fact_sales", warehouse.replace("gold", "fact_sales", fact, run_id, ["order_year"]))

    stored = Model(bronze_src, as_of, fact_override=lambda: warehouse.read("gold", "fact_sales", run_id))
    stored._memo["dim_customer"] = warehouse.read("gold", "dim_customer", run_id)
    stored._memo["dim_product"] = warehouse.read("gold", "dim_product", run_id)
    for name in reports:
        if ("gold", name) not in finished:
            rows = warehouse.replace("gold", name, stored.report(name), run_id)
            publish_view(spark, "gold", name, warehouse.current("gold", name, run_id)["path"])
            record("gold", name, rows)
    record("run", RUN_COMPLETE, 0)
    objects = [(layer, name, rows) for (layer, name), rows in finished.items() if name != RUN_COMPLETE]
    return spark.createDataFrame(objects, "layer string, object_name string, rows bigint")


def nightly_run(spark: SparkSession, extract_dir: str, extract_lines: DataFrame, warehouse: Warehouse,
                as_of: _dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    """The whole nightly cycle on one set of tables: full extracts, daily corrections, cleaning, checks, gold and reports.

    Returns the order lines and sales of each layer by month, read back from the stored tables, which shows whether all agree.
    """
    refresh_warehouse(spark, extract_dir, warehouse, as_of, extract_lines=extract_lines,
                      rules=R.Rules(on_invalid_date="null", as_of=as_of), reports=PUBLISHED_REPORTS)
    return layers_by_month(warehouse)


def layers_by_month(warehouse: Warehouse) -> DataFrame:
    """Lines and sales of the bronze, silver and gold sales tables and of the published monthly report, one row per order month."""
    order_date = SF.order_date_of("sls_order_dt")
    layers = {
        "bronze": (read_bronze(warehouse, SM.TABLE), order_date, None),
        "silver": (warehouse.read("silver", SM.TABLE), F.col("sls_order_dt"), "sls_sales"),
        "fact": (warehouse.read("gold", "fact_sales"), F.col("order_date"), "sales_amount"),
    }
    names = [*(f"{layer}_lines" for layer in layers), "silver_sales", "fact_sales", "reported_sales"]
    parts = []
    for layer, (lines, date, amount) in layers.items():
        own = {f"{layer}_lines": F.count("*")} | ({f"{layer}_sales": F.sum(amount)} if amount else {})
        months = lines.groupBy(F.trunc(date, "month").alias("order_month")).agg(*(c.alias(n) for n, c in own.items()))
        parts.append(months)
    parts.append(warehouse.spark.table("gold.sales_by_month").select(
        F.col("period_start").alias("order_month"), F.col("total_sales").alias("reported_sales")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Each part has a month once, so a sum only puts its value in place; a month that a layer lacks counts no lines.
    sums = every.groupBy("order_month").agg(*(F.sum(n).alias(n) for n in names))
    return sums.na.fill(0, [f"{layer}_lines" for layer in layers])
