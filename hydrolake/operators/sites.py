"""Site dimension: one row per station, and lookups against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(cols: list[str]) -> Column:
    # Ascending with nulls last: (is_null, value) per column, compared in order.
    return F.struct(
        *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"k{i}") for i, c in enumerate(cols)]
    )


def first_site_rows(sites: DataFrame) -> DataFrame:
    """Keep one row per ``station_id``: the first by name, state, then the rest.

    Ordering is ascending by ``station_name``, then ``state_outlet``, then the
    remaining columns in table order, nulls last (strings by code point).  It
    is expressed as a ``min`` over a struct, which Spark aggregates partially
    on each map task, so a station repeated many times never lands whole in
    one task and no window sort is needed.
    """
    cols = sites.columns
    rest = [c for c in cols if c not in ("station_id", "station_name", "state_outlet")]
    order = [c for c in ("station_name", "state_outlet") if c in cols] + rest
    packed = F.struct(_order_key(order).alias("k"), F.struct(*[F.col(c) for c in cols]).alias("row"))
    return sites.groupBy("station_id").agg(F.min(packed).alias("m")).select("m.row.*")


def site_labels(sites_first: DataFrame) -> DataFrame:
    """``station_id, station_name, state_outlet`` plus a match flag for lookups."""
    return sites_first.select(
        "station_id", "station_name", "state_outlet", F.lit(True).alias("_site_found")
    )


def label_stations(df: DataFrame, sites_first: DataFrame, fallback: bool = True) -> DataFrame:
    """Attach name and state of each row's station.

    With ``fallback`` a station without a site row is named by its ID with
    state ``Unknown``; a matched site whose name or state is null keeps the
    null.  Without it, unmatched rows get nulls.  The dimension is joined
    without a broadcast hint: adaptive execution broadcasts it only when its
    measured size is under the broadcast threshold, and otherwise keeps a
    shuffle join, so a large site table cannot exhaust executor memory.
    """
    joined = df.join(site_labels(sites_first), "station_id", "left")
    found = F.col("_site_found").isNotNull()
    if fallback:
        name = F.when(found, F.col("station_name")).otherwise(F.col("station_id"))
        state = F.when(found, F.col("state_outlet")).otherwise(F.lit("Unknown"))
    else:
        name, state = F.col("station_name"), F.col("state_outlet")
    return joined.withColumn("station_name", name).withColumn("state_outlet", state).drop("_site_found")
