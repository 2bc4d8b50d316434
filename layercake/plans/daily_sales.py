"""Daily sales files carried through all layers in one run: bronze, silver, the sales fact and the reports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.plans import gold, loads
from layercake.plans import sales_months as SM
from layercake.plans.model import Model
from layercake.sources.warehouse import Warehouse, new_run_id


def apply_daily_sales_files(warehouse: Warehouse, extract_lines: DataFrame, source: Model, source_version: str) -> DataFrame:
    """Merges the files not applied before and brings everything built on the sales lines up to date; returns the fact.

    ``source`` is the model over the given tables; its sales lines are those
    before any file, of version ``source_version``. All tables are committed
    together, so after a failure readers keep what they had, and the next run
    starts from there. If another run committed its files meanwhile, all is brought up to date once more. The views then switch to the new reports. Each step
    leaves an audit row; the failed one holds its error.
    """
    spark, run_id = warehouse.spark, new_run_id()

    def step(layer: str, name: str, work, count=int):
        began, result = time.monotonic(), loads.TableResult(layer, name, "failed")
        try:
            out = work()
            result.rows, result.status = count(out), "loaded"
            return out
        except Exception as exc:
            result.error = loads.error_text(exc)
            raise
        finally:
            result.seconds = time.monotonic() - began
            loads.record_audit(spark, warehouse, run_id, loads.LayerResult([result]))

    with warehouse.one_commit() as own:
        months = step("bronze", SM.TABLE, lambda: SM.merge_corrections(
            own, extract_lines, source.bronze("crm_sales_details"), source_version),
            lambda folders: SM.order_lines(spark, folders).count())
        silver = step("silver", SM.TABLE, lambda: SM.refresh_silver(own, months, source.rules(on_invalid_date="null")),
                      DataFrame.count)
        fact = gold.fact_sales(silver, source.dim_customer(), source.dim_product(), spread=True)
        step("gold", "fact_sales", lambda: own.replace(
            "gold", "fact_sales", fact.withColumn("order_year", F.year("order_date")), run_id, ["order_year"]))
        stored = own.read("gold", "fact_sales", run_id)
        reports = Model(source.bronze, source.as_of, fact_override=lambda: stored)
        for name in loads.PUBLISHED_REPORTS:
            step("gold", name, lambda: own.replace("gold", name, reports.report(name), run_id))
    if SM.unmerged(warehouse):
        return apply_daily_sales_files(warehouse, extract_lines, source, source_version)
    for name in loads.PUBLISHED_REPORTS:
        loads.publish_view(spark, "gold", name, warehouse.current("gold", name, run_id)["path"])
    return stored.select(*gold.FACT_COLUMNS)
