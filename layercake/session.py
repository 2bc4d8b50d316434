"""Session settings the warehouse jobs are designed for.

The plans leave join strategy and partition counts to Spark. They rely on
adaptive query execution to coalesce small shuffle partitions, to switch a
join to a broadcast once a side measures small at run time, and to split the
skewed partitions of sort-merge joins (one customer holds a large share of
the sales lines). ``warehouse_session`` turns these on explicitly, with scan
split and target partition sizes suited to large Parquet inputs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def warehouse_session(app_name: str = "layercake", master: str | None = None,
                      shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings above; ``shuffle_partitions`` is the initial count AQE coalesces from."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
