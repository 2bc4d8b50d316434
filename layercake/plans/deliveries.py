"""Whether the source extracts arrived on time and whole, by the log of deliveries and the lines that came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.sources import sales_files as SF

SALES_FILES = "sales_extract_lines"


def verify_extract_completeness(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each daily sales file with the lines delivered, the record count its sender announced, and what is wrong."""
    numbered = lines.groupBy("file_name", "line_no").agg(F.count("*").alias("n"))
    found = numbered.groupBy("file_name").agg(
        F.coalesce(F.sum(F.when(F.col("line_no") > 1, F.col("n"))), F.lit(0)).alias("delivered"),
        (F.greatest(F.max("line_no"), F.lit(0)) - F.count_if(F.col("line_no") >= 1)).alias("missing_lines"),
        F.lit(True).alias("has_lines"))
    log = deliveries.select("file_name", "source_table", F.col("record_count").cast("bigint").alias("announced"))
    files = found.join(log, "file_name", "full").where(F.col("has_lines") | (F.col("source_table") == SALES_FILES))
    files = files.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("delivered", "missing_lines")})
    status = (F.when(F.col("has_lines").isNull(), "not_delivered").when(F.col("source_table").isNull(), "not_announced")
              .when(F.col("announced").isNull(), "no_count").when(F.col("delivered") < F.col("announced"), "short")
              .when(F.col("delivered") > F.col("announced"), "long").when(F.col("missing_lines") > 0, "gaps")
              .otherwise("complete"))
    return files.select("file_name", "delivered", "announced", "missing_lines", status.alias("status"))


def _seconds(time: str) -> Column:
    """Seconds of a time without zone; no session time zone comes in."""
    return (F.unix_date(F.to_date(time)).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
            + F.expr(f"extract(SECOND FROM {time})"))


def data_freshness_report(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """How late each extract file came against its due time, and the newest data that each source table has."""
    came = lines.groupBy("file_name").agg(F.min("received_at").alias("first_line_at"))
    log = deliveries.select("file_name", "source_table", "business_date", "due_at", "received_at")
    files = log.join(came, "file_name", "full").select(
        F.col("file_name").alias("name"), F.coalesce("source_table", F.lit(SALES_FILES)).alias("source_table"),
        F.when(F.col("source_table").isNull(), SF.business_date("file_name")).otherwise(F.col("business_date"))
        .alias("newest_business_date"),
        "due_at", F.coalesce("received_at", "first_line_at").alias("received_at"))
    files = files.withColumn("lag_minutes", F.floor((_seconds("received_at") - _seconds("due_at")) / 60).cast("bigint"))
    files = files.withColumn("status", F.when(F.col("received_at").isNull(), "missing").when(
        F.col("due_at").isNull(), "unscheduled").when(F.col("received_at") > F.col("due_at"), "late").otherwise("on_time"))

    shown = ["newest_business_date", "due_at", "received_at", "lag_minutes", "status"]
    arrived = F.col("received_at").isNotNull()
    newest = F.struct("newest_business_date", "received_at", "name", "due_at", "lag_minutes", "status")
    tables = files.groupBy("source_table").agg(
        F.max(F.when(arrived, newest)).alias("newest"),
        F.max(F.when(~arrived, F.col("newest_business_date"))).alias("missing_date"))
    overdue = F.col("newest").isNull() | F.coalesce(F.col("missing_date") > F.col("newest.newest_business_date"), F.lit(False))
    of_tables = tables.select(
        F.lit("table").alias("level"), F.col("source_table").alias("name"), "source_table",
        *(F.col(f"newest.{c}").alias(c) for c in shown[:-1]),
        F.when(overdue, "missing").otherwise(F.col("newest.status")).alias("status"))
    return files.select(F.lit("file").alias("level"), "name", "source_table", *shown).union(of_tables)
