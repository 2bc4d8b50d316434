"""Quarantine of cleaned sales lines that fail a check or lack a parent row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.operators.quality import amount_inconsistent
from layercake.schemas import SALES_COLUMNS
from layercake.sources.warehouse import cut_lineage

#: So many unknown keys are sent to all tasks at most.
MOST_SENT = 5_000_000

# Reasons a sales line is quarantined, in the ascending order they are listed.
REASONS = ("amount_inconsistent", "due_before_order", "no_order_date", "ship_before_order",
           "unknown_customer", "unknown_product")


def _orphans(sales: DataFrame, key: str, parents: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """The non-NULL values of ``key`` used by sales lines that no parent row holds, flagged.

    Built from the distinct keys the lines use (combined on the map side), so
    it is as large as the set of unknown keys, not as the sales lines.
    """
    used = sales.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    known = parents.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull())
    keys = cut_lineage(used.join(known, "_k", "left_anti").select(F.col("_k").alias(f"{flag}_key")))
    return (F.broadcast(keys) if keys.count() <= MOST_SENT else keys).withColumn(flag, F.lit(True))


def quarantine_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every silver sales line with the sorted list of reasons it fails; an empty list marks a clean line.

    Parent lookups join the lines only to the keys that have no parent.
    That set is found first. Up to ``MOST_SENT`` keys are sent to all tasks, so the lines are
    never shuffled or sorted, however many share a customer or have none; when there are more the join is
    shuffled and skewed partitions are split.
    """
    lines = sales.select(*SALES_COLUMNS)
    no_cust = _orphans(lines, "sls_cust_id", customers, "cst_id", "_corphan")
    no_prod = _orphans(lines, "sls_prd_key", products, "prd_key", "_porphan")
    joined = lines \
        .join(no_cust, F.col("sls_cust_id") == F.col("_corphan_key"), "left") \
        .join(no_prod, F.col("sls_prd_key") == F.col("_porphan_key"), "left")
    order_dt = F.col("sls_order_dt")
    checks = {
        "no_order_date": order_dt.isNull(),
        "ship_before_order": F.coalesce(F.col("sls_ship_dt") < order_dt, F.lit(False)),
        "due_before_order": F.coalesce(F.col("sls_due_dt") < order_dt, F.lit(False)),
        "amount_inconsistent": amount_inconsistent("sls_sales", "sls_quantity", "sls_price"),
        "unknown_customer": F.col("sls_cust_id").isNull() | F.col("_corphan").isNotNull(),
        "unknown_product": F.col("sls_prd_key").isNull() | F.col("_porphan").isNotNull(),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]), lambda x: x.isNotNull())
    return joined.select(*SALES_COLUMNS, reasons.alias("reasons"))


def write_quarantine(checked: DataFrame, warehouse, run_id: str) -> str:
    """Writes clean lines and quarantined lines (with reasons) as two tables of the silver layer.

    One pass writes both, split by a status partition; each half is then
    committed as its own table. Returns the folder holding both halves.
    """
    staged = checked.withColumn("status", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))
    path, _ = warehouse.write_version("silver", "sales_checked", staged, run_id, ["status"])
    counts = {r["status"]: r["count"] for r in warehouse.spark.read.parquet(path).groupBy("status").count().collect()}
    warehouse.commit("silver", "sales_clean", run_id, f"{path}/status=clean", counts.get("clean", 0))
    warehouse.commit("silver", "sales_quarantined", run_id, f"{path}/status=quarantined", counts.get("quarantined", 0))
    return path
