"""Continuous ingestion of daily sales extract files with Structured Streaming.

Extract files land as Parquet files of their lines (file name, arrival time,
line number, text) in a landing folder. A file stream picks them up in
arrival order, and ``foreachBatch`` handlers parse and store them. Every
micro-batch costs several Spark jobs, so it takes all files that have landed, up to
``BATCH_BYTES``: a backlog is worked off in parallel, and files that come one by one are stored one by one.

Exactly-once results rest on two facts. The stream's checkpoint records
which files each batch holds before the batch runs, so after a restart a
batch is re-run with the same files and the same batch id. And every
handler writes only into folders named after the batch id, replacing them,
so a re-run batch overwrites its own earlier partial output instead of
adding to it. A file name already taken in is skipped, so the same name
landing twice is loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layercake.schemas import EXTRACT_LINES
from layercake.sources import sales_files as SF
from layercake.sources.warehouse import Warehouse, new_run_id

LAYER = "stream"
BATCH_BYTES = 256 << 20


def extract_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of extract lines with the place and time they landed at, whole files at a time, oldest files first.

    A batch takes ``files_per_trigger`` files, or if that is None, up to ``BATCH_BYTES``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (spark.readStream.schema(EXTRACT_LINES)
            .option(*limit)
            .option("latestFirst", "false")
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir)
            .select(*EXTRACT_LINES.fieldNames(), F.col("_metadata.file_path").alias("landed_path"),
                    F.col("_metadata.file_modification_time").alias("landed_at")))


def _batch_path(warehouse: Warehouse, table: str, batch_id: int) -> str:
    return warehouse.path(LAYER, table, f"batch_id={batch_id}")


def _earlier_files(warehouse: Warehouse, table: str, batch_id: int) -> DataFrame | None:
    seen = warehouse.read_appended(LAYER, table)
    if seen is None:
        return None
    return seen.where(F.col("batch_id") < batch_id).select("file_name").distinct()


def _new_lines(warehouse: Warehouse, files_table: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's lines whose file name wasn't taken in before; records the batch's file names.

    Of several landed files with one name, the first counts.
    """
    first = batch.groupBy("file_name").agg(F.min(F.struct("landed_at", "landed_path")).alias("first"))
    earlier = _earlier_files(warehouse, files_table, batch_id)
    new = first if earlier is None else first.join(earlier, "file_name", "left_anti")
    path = _batch_path(warehouse, files_table, batch_id)
    new.select("file_name", "first.landed_path").coalesce(1).write.mode("overwrite").parquet(path)
    taken = batch.sparkSession.read.schema("file_name string, landed_path string").parquet(path)
    return batch.join(taken, ["file_name", "landed_path"], "left_semi").select(*EXTRACT_LINES.fieldNames())


class IngestExtractLines:
    """``foreachBatch`` handler: parse a batch of files, store accepted lines and rejects under the batch id."""

    def __init__(self, warehouse: Warehouse, prefix: str = "extract"):
        self.warehouse = warehouse
        self.prefix = prefix

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.warehouse
        lines = _new_lines(wh, f"{self.prefix}_files", batch, batch_id)
        parsed = SF.parse_lines(lines)
        SF.accepted(parsed).write.mode("overwrite").parquet(_batch_path(wh, f"{self.prefix}_sales_lines", batch_id))
        SF.rejected(parsed).write.mode("overwrite").parquet(_batch_path(wh, f"{self.prefix}_rejects", batch_id))


class DailySalesTotals:
    """``foreachBatch`` handler keeping running sales totals per order date.

    Each batch stores its partial totals per (order date, file), which are bounded by days times files rather than
    by lines. From these it adds to the table of updates what the totals of a file's days were after
    that file, for each file in order of arrival, and commits the latest totals as a new version. Late lines,
    however old, add to their own day; nothing is dropped.
    """

    def __init__(self, warehouse: Warehouse, prefix: str = "daily"):
        self.warehouse = warehouse
        self.prefix = prefix

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.warehouse
        lines = _new_lines(wh, f"{self.prefix}_files", batch, batch_id)
        ok = SF.accepted(SF.parse_lines(lines), keep=["received_at"]).withColumn(
            "order_date", SF.order_date_of("sls_order_dt")).where(F.col("order_date").isNotNull())
        partial = ok.groupBy("order_date", "file_name").agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("sls_sales").alias("total_sales"),
            F.sum("sls_quantity").alias("total_quantity"),
        )
        partial.write.mode("overwrite").parquet(_batch_path(wh, f"{self.prefix}_partials", batch_id))
        partials = wh.read_appended(LAYER, f"{self.prefix}_partials").where(F.col("batch_id") <= batch_id)
        totals_after_each_file(partials).where(F.col("batch_id") == batch_id).drop("batch_id").coalesce(1) \
            .write.mode("overwrite").parquet(_batch_path(wh, f"{self.prefix}_updates", batch_id))
        wh.replace(LAYER, f"{self.prefix}_sales_totals", totals_from_partials(partials), f"batch{batch_id}-{new_run_id()}")


def totals_after_each_file(partials: DataFrame) -> DataFrame:
    """The totals of each order date right after each file that changed them, in the order the files were taken in."""
    so_far = Window.partitionBy("order_date").orderBy("batch_id", "received_at", "file_name").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return partials.select("batch_id", "file_name", "received_at", "order_date", *(
        F.sum(c).over(so_far).alias(c) for c in ("lines", "total_sales", "total_quantity")), F.count("*").over(so_far).alias("files"))


def totals_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("order_date").agg(
        F.sum("lines").alias("lines"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        F.count_distinct("file_name").alias("files"),
    )


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Starts ``handler`` on ``stream``; with ``available_now`` it processes what has landed, then stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_extract_files(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Runs the ingestion stream over what has landed and returns every accepted line ingested so far."""
    run_stream(extract_file_stream(spark, landing_dir, files_per_trigger), IngestExtractLines(warehouse), checkpoint)
    return ingested_sales_lines(warehouse)


def ingested_sales_lines(warehouse: Warehouse, prefix: str = "extract") -> DataFrame:
    df = warehouse.read_appended(LAYER, f"{prefix}_sales_lines")
    if df is None:
        return warehouse.spark.createDataFrame([], _accepted_schema(warehouse.spark))
    return df.select(*SF.PARSED_COLUMNS)


def _accepted_schema(spark: SparkSession):
    empty = spark.createDataFrame([], EXTRACT_LINES)
    return SF.accepted(SF.parse_lines(empty)).schema


def maintain_daily_totals(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Runs the daily totals stream over what has landed and returns the current totals."""
    run_stream(extract_file_stream(spark, landing_dir, files_per_trigger), DailySalesTotals(warehouse), checkpoint)
    return daily_sales_totals(warehouse)


def daily_sales_totals(warehouse: Warehouse, prefix: str = "daily") -> DataFrame:
    if not warehouse.exists(LAYER, f"{prefix}_sales_totals"):
        return warehouse.spark.createDataFrame(
            [], "order_date date, lines bigint, total_sales bigint, total_quantity bigint, files bigint")
    return warehouse.read(LAYER, f"{prefix}_sales_totals")
