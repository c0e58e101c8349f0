"""Global row numbers without gathering the table into one partition.

``row_number()`` over a window without ``PARTITION BY`` moves every row to a
single task.  Here the table is range-partitioned by the sort keys (Spark
samples the keys to pick balanced bounds), sorted within each partition, and
numbered locally; each partition's offset is the count of rows in the
partitions before it.  The per-partition counts are one row per partition, a
size bounded by the partition count, so they can be broadcast safely.

Range partitioning samples the data to choose its bounds, and two branches of
one plan may sample differently, so the numbered partitions are checkpointed
(to the shared checkpoint folder) before the counts and the rows are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "seq") -> DataFrame:
    """Number rows 1..n in the total order given by ``order`` (must be unique)."""
    order = list(order)
    shared_dir(df.sparkSession)
    sorted_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    out = sorted_df.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    out = out.withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int"))
    return out.drop("_pid", "_mid", "_off", "_first")


def cumulative_ranks(counted: DataFrame, keys: Sequence[str], value: str, count: str = "_c") -> DataFrame:
    """Rank ranges of distinct values within groups, for groups of any size.

    ``counted`` holds ``keys, value, count`` (one row per distinct value).
    Rows are range-partitioned by ``(keys, value)``, so a very large group is
    spread over many partitions; a running sum within each partition plus the
    totals of earlier partitions gives every value its global cumulative
    count, and subtracting the group's starting count gives ranks within the
    group.  Returns ``keys, value, lo, hi, n`` like the window version.
    """
    keys = list(keys)
    order = [F.col(k) for k in keys] + [F.col(value)]
    shared_dir(counted.sparkSession)
    parted = (
        counted.repartitionByRange(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = parted.withColumn(
        "_cum",
        F.sum(count).over(
            Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = parted.groupBy("_pid").agg(F.sum(count).alias("_tot"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(w), F.lit(0))).select("_pid", "_off")
    glob = local.join(F.broadcast(offsets), "_pid").withColumn("_g", F.col("_cum") + F.col("_off"))
    starts = glob.groupBy(*keys).agg(
        F.min(F.col("_g") - F.col(count)).alias("_start"), F.sum(count).alias("n")
    ) if keys else glob.agg(F.min(F.col("_g") - F.col(count)).alias("_start"), F.sum(count).alias("n"))
    j = glob.join(starts, keys) if keys else glob.crossJoin(F.broadcast(starts))
    return j.select(
        *keys,
        value,
        (F.col("_g") - F.col(count) - F.col("_start") + 1).alias("lo"),
        (F.col("_g") - F.col("_start")).alias("hi"),
        "n",
    )
