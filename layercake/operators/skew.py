"""Joining lines to a dimension when a few keys hold many of the lines.

A shuffled join sends all lines of a key to one task, and all lines without a
key to another. Here the heaviest keys are counted first. Their lines are
dealt over several tasks, and only their dimension rows are copied to each of these.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HEAVY = 1000


def heavy_keys(lines: DataFrame, key: str) -> DataFrame:
    """Keys that hold more lines than a task should get, with the number of tasks for each; ``MOST_HEAVY`` at most."""
    spark = lines.sparkSession
    tasks, total = int(spark.conf.get("spark.sql.shuffle.partitions")), lines.count()
    least = max(total / MOST_HEAVY, total / tasks, 1)
    found = lines.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > least).collect()
    rows = [(r[key], math.ceil(r["count"] * tasks / total)) for r in found]
    return spark.createDataFrame(rows, f"heavy_key {dict(lines.dtypes)[key]}, copies int")


def join_spread(lines: DataFrame, dimension: DataFrame, key: str, dimension_key: str, heavy: DataFrame | None = None) -> DataFrame:
    """``lines`` left-joined to ``dimension``, which has one row per key, with the lines of heavy and NULL keys spread.

    ``heavy`` holds the ``heavy_keys`` of the lines if they were counted before, as they should be when ``lines`` is a join itself.
    """
    heavy = F.broadcast(heavy_keys(lines, key) if heavy is None else heavy)
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.when(F.col(key).isNull(), tasks).otherwise(F.coalesce("copies", F.lit(1)))
    dealt = lines.join(heavy, F.col(key) == F.col("heavy_key"), "left").select(
        *lines.columns, F.pmod(F.xxhash64(*lines.columns), copies).alias("_deal"))
    copied = dimension.join(heavy, F.col(dimension_key) == F.col("heavy_key"), "left").select(
        *dimension.columns, F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)).alias("_copy"))
    return dealt.join(copied, (F.col(key) == F.col(dimension_key)) & (F.col("_deal") == F.col("_copy")), "left").drop("_deal", "_copy")
