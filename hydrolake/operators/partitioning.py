"""Partitioning helpers for CPU-heavy grouped pandas functions.

Adaptive execution merges small shuffle partitions, which is right for cheap
JVM operators but serialises grouped pandas functions whose input is small
and whose work per group is large (a model fit per station).  Repartitioning
by the group key into a fixed number of partitions, which adaptive execution
keeps, spreads the groups over all task slots; the following ``groupBy`` on
the same key reuses that partitioning without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydrolake.session import ship_package


def spread_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into twice as many partitions as task slots.

    Two partitions per slot even out groups of unequal cost.  The count also
    differs from ``spark.sql.shuffle.partitions``, so the planner never drops
    this repartition as redundant after an upstream shuffle on the same key
    (whose partitions adaptive execution may have coalesced into a few).
    """
    spark = df.sparkSession
    ship_package(spark)
    slots = spark.sparkContext.defaultParallelism
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(2 * max(slots, shuffle), *keys)
