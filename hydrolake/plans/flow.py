"""Streamflow jobs: monthly means, trends, decomposition, trend tests, coverage.

Every job reads ``flow_daily`` from ``data_dir`` and covers all stations, or
only the IDs in ``stations``; the others' rows are then skipped by the scan.
The monthly series they share averages every delivered row of a month, as
delivered (repeats and revisions each count); invalid values are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolake.functions.columns import is_valid, masked
from hydrolake.operators import series, trend
from hydrolake.plans.sites import sites_first
from hydrolake.sources.tables import read_table


def read_flow(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "flow_daily", stations=stations)


def flow_monthly_series(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """``station_id, month_end, streamflow, n_days`` with empty months absent."""
    days = read_flow(spark, data_dir, stations=stations).select("station_id", "date", "streamflow")
    return series.monthly_mean(days, "streamflow")


def monthly_flow(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Mean daily streamflow per station and calendar month, with its day count.

    Columns: station_id STRING, month_end DATE, streamflow DOUBLE, n_days BIGINT.
    """
    return flow_monthly_series(spark, data_dir, stations=stations)


def monthly_flow_dense(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Monthly flow on the gap-keeping calendar, empty months as nulls.

    Columns: station_id STRING, month_end DATE, streamflow DOUBLE, missing BOOLEAN.
    """
    flow = read_flow(spark, data_dir, stations=stations).select("station_id", "date", "streamflow")
    dense = series.monthly_dense(flow, "streamflow", span_from_valid=True)
    return dense.select("station_id", "month_end", "streamflow", F.col("streamflow").isNull().alias("missing"))


def flow_trend_line(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Least-squares trend of each station's monthly flow, per month.

    Columns: station_id STRING, month_end DATE, streamflow DOUBLE, trend DOUBLE, slope DOUBLE, intercept
        DOUBLE.
    """
    return trend.linear_trend(flow_monthly_series(spark, data_dir, stations=stations).drop("n_days"))


def flow_decomposition(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Additive period-12 decomposition on the positional month series.

    Columns: station_id STRING, month_end DATE, observed DOUBLE, trend DOUBLE, seasonal DOUBLE, resid
        DOUBLE.
    """
    return trend.decompose(flow_monthly_series(spark, data_dir, stations=stations))


def flow_decomposition_calendar(
    spark: SparkSession, data_dir: str, stations: list[str] | None = None
) -> DataFrame:
    """Additive period-12 decomposition on the gap-keeping calendar.

    Columns: station_id STRING, month_end DATE, observed DOUBLE, trend DOUBLE, seasonal DOUBLE, resid
        DOUBLE.
    """
    flow = read_flow(spark, data_dir, stations=stations).select("station_id", "date", "streamflow")
    dense = series.monthly_dense(flow, "streamflow", span_from_valid=True)
    return trend.decompose(dense, calendar=True)


def flow_trend_test(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Seasonal Mann-Kendall test (positional slots) with its sentence.

    Columns: station_id STRING, trend STRING, p_value DOUBLE, test_statistic DOUBLE, z DOUBLE, var_s
        DOUBLE, interpretation STRING.
    """
    return trend.seasonal_mann_kendall(flow_monthly_series(spark, data_dir, stations=stations))


def flow_trend_test_calendar(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Seasonal Mann-Kendall test with calendar-month slots.

    Columns: station_id STRING, trend STRING, p_value DOUBLE, test_statistic DOUBLE, z DOUBLE, var_s
        DOUBLE.
    """
    mk = trend.seasonal_mann_kendall(flow_monthly_series(spark, data_dir, stations=stations), calendar=True)
    return mk.drop("interpretation")


def history_window(monthly: DataFrame, years: int = 10) -> DataFrame:
    """Months on or after the same month ``years`` before each station's last."""
    last = F.max("month_end").over(Window.partitionBy("station_id"))
    cutoff = F.last_day(F.add_months(last, -12 * years))
    return monthly.withColumn("_cut", cutoff).filter(F.col("month_end") >= F.col("_cut")).drop("_cut")


def flow_history_window(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """The last ten years of each station's monthly flow.

    Columns: station_id STRING, month_end DATE, streamflow DOUBLE.
    """
    m = flow_monthly_series(spark, data_dir, stations=stations)
    return history_window(m).select("station_id", "month_end", "streamflow")


def forecast_calendar(monthly: DataFrame, steps: int = 12) -> DataFrame:
    """The ``steps`` month ends following each station's last month."""
    if int(steps) < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    last = monthly.groupBy("station_id").agg(F.max("month_end").alias("_last"))
    return last.select(
        "station_id",
        F.explode(F.sequence(F.lit(1), F.lit(int(steps)))).alias("step"),
        "_last",
    ).select(
        "station_id",
        "step",
        F.last_day(F.add_months(F.trunc("_last", "month"), F.col("step"))).alias("month_end"),
    )


def flow_forecast_calendar(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """The twelve forecast month ends after each station's last month.

    Columns: station_id STRING, step INT, month_end DATE.
    """
    return forecast_calendar(flow_monthly_series(spark, data_dir, stations=stations))


def flow_coverage_report(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Completeness of each station's streamflow record.

    One pass over the deliveries reduces them to one row per station and
    month, which marks its days as bits of a number; a small aggregate over
    those months follows.  No task holds single days.

    Columns: station_id STRING, first_date DATE, last_date DATE, n_rows BIGINT, n_days BIGINT, n_valid
        BIGINT, n_sentinel BIGINT, n_null BIGINT, n_months BIGINT, gap_months BIGINT.
    """
    flow = read_flow(spark, data_dir, stations=stations).select("station_id", "date", "streamflow")
    v = F.col("streamflow")
    day_bit = F.call_function("shiftleft", F.lit(1), F.day("date") - 1)
    per_month = flow.groupBy("station_id", F.trunc("date", "month").alias("_month")).agg(
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        F.bit_or(day_bit).alias("_days"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(is_valid(v).cast("long")).alias("_valid"),
        F.count_if(v == F.lit(-99.99)).alias("_sent"),
        F.sum((v.isNull() | F.isnan(v)).cast("long")).alias("_null"),
    )
    per_month = per_month.withColumn("_vm", F.when(F.col("_valid") > 0, F.col("_month")))
    out = per_month.groupBy("station_id").agg(
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
        F.sum("_rows").alias("n_rows"),
        # Rows without a date count as one day together.
        F.sum(F.coalesce(F.bit_count("_days"), F.lit(1))).alias("n_days"),
        F.sum("_valid").alias("n_valid"),
        F.sum("_sent").alias("n_sentinel"),
        F.sum("_null").alias("n_null"),
        F.count("_vm").alias("n_months"),
        F.min("_vm").alias("_fm"),
        F.max("_vm").alias("_lm"),
    )
    span = F.months_between(F.col("_lm"), F.col("_fm")).cast("long") + 1
    gap = F.coalesce(span - F.col("n_months"), F.lit(0).cast("long"))
    return out.select(
        "station_id",
        "first_date",
        "last_date",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_days").cast("long").alias("n_days"),
        F.col("n_valid").cast("long").alias("n_valid"),
        F.col("n_sentinel").cast("long").alias("n_sentinel"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_months").cast("long").alias("n_months"),
        gap.alias("gap_months"),
    )


def drought_events(monthly: DataFrame, value: str = "streamflow", low_quantile: float = 0.25) -> DataFrame:
    """Unbroken runs of months below the station's usual low of that calendar month.

    The low is the ``low_quantile`` (linearly interpolated) of the station's
    values in the same month of all years.  An absent month ends a run.
    """
    # One shuffle by station serves both windows.
    rows = monthly.select("station_id", "month_end", value).repartition("station_id")
    low = F.percentile(value, F.lit(low_quantile)).over(Window.partitionBy("station_id", F.month("month_end")))
    dry = rows.withColumn("_low", low).filter(F.col(value) < F.col("_low"))
    in_order = Window.partitionBy("station_id").orderBy("month_end")
    run = F.year("month_end") * 12 + F.month("month_end") - F.row_number().over(in_order)
    missing = (F.col("_low") - F.col(value)) * F.day("month_end")
    return (
        dry.withColumn("_run", run)
        .groupBy("station_id", "_run")
        .agg(
            F.min("month_end").alias("start_month"),
            F.max("month_end").alias("end_month"),
            F.count(F.lit(1)).alias("n_months"),
            F.sum(missing).alias("deficit_ml"),
        )
        .drop("_run")
    )


def flow_drought_events(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Droughts of every station: months of unusually low flow for the season, with the missing volume.

    Columns: station_id STRING, start_month DATE, end_month DATE, n_months BIGINT, deficit_ml DOUBLE.
    """
    return drought_events(flow_monthly_series(spark, data_dir, stations=stations))


def regional_flow_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal Mann-Kendall test of monthly flow over whole drainage divisions.

    The stations' statistics and variances add up, so a division is tested as
    one region.  Stations without a site row or a division are left out.

    Columns: drainage_division STRING, n_stations BIGINT, n_increasing BIGINT, n_decreasing BIGINT, s
        DOUBLE, var_s DOUBLE, z DOUBLE, trend STRING.
    """
    tests = flow_trend_test(spark, data_dir)
    regions = sites_first(spark, data_dir).select("station_id", "drainage_division").dropna()
    return trend.regional_trend(tests.join(regions, "station_id"), "drainage_division")


def restatements(deliveries: DataFrame, known_at: str) -> DataFrame:
    """Months whose mean flow, as known at ``known_at``, was changed by later deliveries.

    Each station-day is resolved twice in one aggregate: from the deliveries
    loaded before that time, and from all of them.
    """
    version = F.struct("loaded_at", is_valid("streamflow").alias("ok"), masked("streamflow").alias("value"))
    known = F.col("loaded_at") < F.lit(known_at).cast("timestamp")
    days = (
        deliveries.groupBy("station_id", "date")
        .agg(F.max(F.when(known, version)).alias("_then"), F.max(version).alias("_now"))
        .select("station_id", "date", F.col("_then.value").alias("then"), F.col("_now.value").alias("now"))
    )
    then, now = F.col("then"), F.col("now")
    monthly = days.groupBy("station_id", F.last_day("date").alias("month_end")).agg(
        F.avg(then).alias("mean_then"),
        F.avg(now).alias("mean_now"),
        F.count_if(then != now).alias("n_revised"),
        F.count_if(then.isNull() & now.isNotNull()).alias("n_late"),
        F.count_if(then.isNotNull() & now.isNull()).alias("n_withdrawn"),
    )
    changed = F.col("n_revised") + F.col("n_late") + F.col("n_withdrawn") > 0
    return monthly.filter(F.col("mean_then").isNotNull() & changed)


def monthly_flow_restatements(
    spark: SparkSession,
    data_dir: str,
    known_at: str = "2020-07-01 00:00:00+00:00",
    stations: list[str] | None = None,
) -> DataFrame:
    """Monthly flows that changed since they were published, through revised, late or withdrawn days.

    ``known_at`` is a timestamp with its offset from UTC.

    Columns: station_id STRING, month_end DATE, mean_then DOUBLE, mean_now DOUBLE, n_revised BIGINT,
        n_late BIGINT, n_withdrawn BIGINT.
    """
    return restatements(read_flow(spark, data_dir, stations), known_at)
