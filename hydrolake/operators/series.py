"""Daily and monthly series operators, keyed by station.

The daily tables are large and may be skewed (one busy gauge can hold a large
share of all deliveries).  Every reduction here is a hash aggregate, which
Spark computes partially on each map task before the shuffle, so a hot key is
reduced where it lies instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrolake.functions.columns import is_valid, masked

KEYS = ("station_id",)


def mask_sentinel(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NaN and the -99.99 sentinel by NULL in ``cols``; other negatives stay."""
    return df.withColumns({c: masked(c) for c in cols})


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any of ``subset`` (default: every column)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def filter_key(df: DataFrame, col: str, value=None) -> DataFrame:
    """Keep rows whose ``col`` equals ``value`` (or is in it, for a list); None or '' keeps all."""
    if value is None or value == "":
        return df
    if isinstance(value, (list, tuple, set)):
        return df.filter(F.col(col).isin(list(value)))
    return df.filter(F.col(col) == F.lit(value))


def fill_constant(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Fill missing values of numeric ``cols`` with a constant; other columns are untouched."""
    return df.fillna(value, subset=list(cols))


def current_flow(flow: DataFrame, value: str = "streamflow") -> DataFrame:
    """The current delivery of each station-day.

    The current row has the latest ``loaded_at``; among rows sharing it, the
    largest value, with null, NaN and the sentinel ranking lowest.  Returns
    ``station_id, date, <value> (masked), loaded_at, versions`` where
    ``versions`` counts every delivered row of the day.
    """
    rank = F.struct(
        F.col("loaded_at").alias("t"),
        is_valid(value).alias("ok"),
        masked(value).alias("v"),
    )
    return (
        flow.groupBy("station_id", "date")
        .agg(F.max(rank).alias("w"), F.count(F.lit(1)).alias("versions"))
        .select(
            "station_id",
            "date",
            F.col("w.v").alias(value),
            F.col("w.t").alias("loaded_at"),
            "versions",
        )
    )


def distinct_days(daily: DataFrame, value: str) -> DataFrame:
    """One row per station-day of a series whose repeated station-days are copies.

    The kept value is masked; if copies disagreed, the largest valid one wins,
    so the result never depends on row order.
    """
    return daily.groupBy("station_id", "date").agg(F.max(masked(value)).alias(value))


def monthly_mean(
    daily: DataFrame, value: str, count_name: str = "n_days", keys: Sequence[str] = KEYS
) -> DataFrame:
    """Mean of the valid values per key and calendar month, by month end.

    Months without a valid value are absent; there is no minimum coverage.
    """
    return (
        daily.filter(is_valid(value))
        .groupBy(*keys, F.last_day("date").alias("month_end"))
        .agg(F.avg(value).alias(value), F.count(F.lit(1)).alias(count_name))
    )


def monthly_dense(
    daily: DataFrame,
    value: str,
    span_from_valid: bool = True,
    count_name: str | None = None,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Monthly means on a gap-keeping calendar.

    Every month between the first and last month of the key's record appears
    once; months without a valid value carry a null mean (and a zero count
    when ``count_name`` is given).  With ``span_from_valid`` the record spans
    the months holding valid values, otherwise all rows.
    """
    count = count_name or "_n"
    valid = F.when(is_valid(value), F.col(value))
    monthly = daily.groupBy(*keys, F.trunc("date", "month").alias("_month")).agg(
        F.avg(valid).alias(value), F.count(valid).alias(count)
    )
    if span_from_valid:
        monthly = monthly.filter(F.col(count) > 0)
    # Each month also stands for the empty ones up to the next, so one pass over the days is enough.
    following = F.lead("_month").over(Window.partitionBy(*keys).orderBy("_month"))
    spans = monthly.withColumn("_until", F.coalesce(F.add_months(following, -1), F.col("_month")))
    out = spans.withColumn("_each", F.explode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH"))))
    own = F.col("_each") == F.col("_month")
    columns = [*keys, F.last_day("_each").alias("month_end"), F.when(own, F.col(value)).alias(value)]
    if count_name:
        columns.append(F.when(own, F.col(count)).otherwise(0).alias(count))
    return out.select(*columns)


def aligned_days(flow: DataFrame, rain: DataFrame, tmax: DataFrame) -> DataFrame:
    """Station-days valid in all three series: flow, precipitation and tmax.

    Flow uses each day's current delivery; rain and tmax copies count once.
    All three are reduced to one row per station-day first, so the two inner
    joins are one-to-one and share the ``(station_id, date)`` partitioning.
    """
    f = current_flow(flow).select("station_id", "date", "streamflow")
    r = distinct_days(rain, "precipitation")
    t = distinct_days(tmax, "tmax")
    return (
        f.join(r, ["station_id", "date"], "inner")
        .join(t, ["station_id", "date"], "inner")
        .filter(
            F.col("streamflow").isNotNull() & F.col("precipitation").isNotNull() & F.col("tmax").isNotNull()
        )
        .select("station_id", "date", "streamflow", "precipitation", "tmax")
    )


def monthly_hydroclimate(aligned: DataFrame) -> DataFrame:
    """Monthly mean flow, total rain and mean tmax over aligned days."""
    return aligned.groupBy("station_id", F.last_day("date").alias("month_end")).agg(
        F.avg("streamflow").alias("streamflow"),
        F.sum("precipitation").alias("precipitation"),
        F.avg("tmax").alias("tmax"),
        F.count(F.lit(1)).alias("n_days"),
    )


def year_range_filter(
    df: DataFrame, start_year: int | None = None, end_year: int | None = None, date: str = "date"
) -> DataFrame:
    """Keep days whose calendar year lies in an inclusive, optionally open range.

    Bounds are written as date literals so the filter reaches the Parquet scan;
    a table partitioned by ``year`` is pruned to the years in range as well.
    """
    check_year(start_year, "start_year")
    check_year(end_year, "end_year")
    if start_year is not None and end_year is not None and start_year > end_year:
        raise ValueError(f"start_year {start_year} is after end_year {end_year}")
    by_year = "year" in df.columns
    if start_year is not None:
        df = df.filter(F.col(date) >= F.lit(f"{start_year:04d}-01-01").cast("date"))
        df = df.filter(F.col("year") >= start_year) if by_year else df
    if end_year is not None:
        df = df.filter(F.col(date) <= F.lit(f"{end_year:04d}-12-31").cast("date"))
        df = df.filter(F.col("year") <= end_year) if by_year else df
    return df


def check_year(year: int | None, name: str) -> None:
    """Years are accepted from 1900 to 2100."""
    if year is not None and not (1900 <= int(year) <= 2100):
        raise ValueError(f"{name} must lie in 1900-2100, got {year}")


def check_quantile(q: float) -> None:
    """High-quantile levels are accepted from 0.5 to 0.99."""
    if not (0.5 <= float(q) <= 0.99):
        raise ValueError(f"q must lie in 0.5-0.99, got {q}")
