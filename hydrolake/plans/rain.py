"""Rainfall jobs: daily series, monthly means, box statistics, extremes.

Daily rain has one value per station-day; repeated station-day rows are
copies and count once.  Year bounds are inclusive and optional, accepted from
1900 to 2100; they become date-range filters that reach the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrolake.functions.columns import fixed_decimals, season_of, shifted_season_year
from hydrolake.operators import series, stats
from hydrolake.operators.sites import label_stations
from hydrolake.plans.ingest import ingest_rain_series
from hydrolake.plans.sites import sites_first
from hydrolake.sources.tables import read_table


def rain_days(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """``station_id, date, precipitation``: one row per station-day, masked."""
    raw = read_table(spark, data_dir, "rain_daily", stations=stations)
    raw = series.year_range_filter(raw, start_year, end_year)
    return series.distinct_days(raw, "precipitation")


def valid_rain(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    return rain_days(spark, data_dir, start_year, end_year, stations).filter(F.col("precipitation").isNotNull())


def rain_daily_series(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Each station's daily rain in date order (``seq``), with name and state.

    Columns: station_id STRING, date DATE, precipitation DOUBLE, seq INT, station_name STRING,
        state_outlet STRING.
    """
    days = rain_days(spark, data_dir, stations=stations)
    w = Window.partitionBy("station_id").orderBy("date")
    numbered = days.withColumn("seq", F.row_number().over(w).cast("int"))
    labelled = label_stations(numbered, sites_first(spark, data_dir), fallback=True)
    return labelled.select("station_id", "date", "precipitation", "seq", "station_name", "state_outlet")


def rain_monthly_dense(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Monthly mean rain per station over its whole record, empty months null.

    Columns: station_id STRING, month_end DATE, precipitation DOUBLE, n_days BIGINT.
    """
    return monthly_means(rain_days(spark, data_dir, stations=stations))


def monthly_means(days: DataFrame) -> DataFrame:
    """``station_id, month_end, precipitation, n_days`` over each station's whole record."""
    out = series.monthly_dense(days, "precipitation", span_from_valid=False, count_name="n_days")
    return out.select("station_id", "month_end", "precipitation", "n_days")


def rain_month_box(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Hazen box statistics of daily rain per station and calendar month.

    Columns: station_id STRING, month INT, n BIGINT, min DOUBLE, q1 DOUBLE, median DOUBLE, q3 DOUBLE,
        max DOUBLE, whisker_lo DOUBLE, whisker_hi DOUBLE.
    """
    return month_box(rain_days(spark, data_dir, stations=stations))


def month_box(days: DataFrame) -> DataFrame:
    """Box statistics of valid daily rain per station and calendar month."""
    return stats.series_box(days.withColumn("month", F.month("date")), ["station_id", "month"], "precipitation")


def rain_month_box_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 10000, stations: list[str] | None = None
) -> DataFrame:
    """Approximate quartiles of daily rain per station and month (rank error n/accuracy).

    Columns: station_id STRING, month INT, n BIGINT, min DOUBLE, q1 DOUBLE, median DOUBLE, q3 DOUBLE,
        max DOUBLE.
    """
    v = valid_rain(spark, data_dir, stations=stations).withColumn("month", F.month("date"))
    q = stats.approx_quantiles(
        v,
        ["station_id", "month"],
        "precipitation",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
        accuracy=accuracy,
        extra={"min": F.min("precipitation"), "max": F.max("precipitation")},
    )
    return q.select("station_id", "month", "n", "min", "q1", "median", "q3", "max")


def rain_threshold_table(
    spark: SparkSession,
    data_dir: str,
    q: float = 0.95,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """``station_id, q, threshold, n_days``: exact linear q-quantile of valid rain."""
    series.check_quantile(q)
    v = valid_rain(spark, data_dir, start_year, end_year, stations)
    t = stats.series_quantiles(v, ["station_id"], "precipitation", {"threshold": q})
    return t.select("station_id", F.lit(float(q)).alias("q"), "threshold", F.col("n").cast("long").alias("n_days"))


def threshold_caption(q: float) -> F.Column:
    pct = int(round(100 * q))
    return F.concat(
        F.lit(f"POT Exceedances (> {pct}ᵗʰ pct = "),
        fixed_decimals("threshold", 1),
        F.lit(" mm)"),
    )


def rain_threshold(
    spark: SparkSession,
    data_dir: str,
    q: float = 0.95,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """Per-station peaks-over-threshold level with its caption.

    Columns: station_id STRING, q DOUBLE, threshold DOUBLE, n_days BIGINT, caption STRING.
    """
    t = rain_threshold_table(spark, data_dir, q, start_year, end_year, stations)
    return t.select("station_id", "q", "threshold", "n_days", threshold_caption(q).alias("caption"))


def rain_threshold_approx(
    spark: SparkSession,
    data_dir: str,
    q: float = 0.95,
    start_year: int | None = None,
    end_year: int | None = None,
    accuracy: int = 10000,
    stations: list[str] | None = None,
) -> DataFrame:
    """Approximate per-station q-quantile of valid rain (rank error n/accuracy).

    Columns: station_id STRING, q DOUBLE, n_days BIGINT, threshold DOUBLE.
    """
    series.check_quantile(q)
    v = valid_rain(spark, data_dir, start_year, end_year, stations)
    t = stats.approx_quantiles(v, ["station_id"], "precipitation", {"threshold": q}, accuracy=accuracy)
    return t.select("station_id", F.lit(float(q)).alias("q"), F.col("n").cast("long").alias("n_days"), "threshold")


def exceedances(valid: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Days strictly above their station's threshold (no declustering)."""
    j = valid.join(thresholds.select("station_id", "threshold"), "station_id")
    return j.filter(F.col("precipitation") > F.col("threshold")).select(
        "station_id", "date", "precipitation", "threshold"
    )


def rain_exceedances(
    spark: SparkSession,
    data_dir: str,
    q: float = 0.95,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """Station-days whose rain is strictly above the station's q-quantile.

    Columns: station_id STRING, date DATE, precipitation DOUBLE, threshold DOUBLE.
    """
    t = rain_threshold_table(spark, data_dir, q, start_year, end_year, stations)
    return exceedances(valid_rain(spark, data_dir, start_year, end_year, stations), t)


def seasonal_maxima(valid: DataFrame, december_next_year: bool = False) -> DataFrame:
    """Largest valid rain per station, (season) year and season."""
    year = shifted_season_year("date") if december_next_year else F.year("date")
    return valid.groupBy(
        "station_id", year.cast("int").alias("year"), season_of(F.month("date")).alias("season")
    ).agg(F.max("precipitation").alias("seasonal_max"))


def rain_seasonal_maxima(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """Seasonal maxima with December in its own calendar year's DJF.

    Columns: station_id STRING, year INT, season STRING, seasonal_max DOUBLE.
    """
    return seasonal_maxima(valid_rain(spark, data_dir, start_year, end_year, stations))


def rain_seasonal_maxima_shifted(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """Seasonal maxima with December counted in the next year's DJF.

    Columns: station_id STRING, year INT, season STRING, seasonal_max DOUBLE.
    """
    return seasonal_maxima(valid_rain(spark, data_dir, start_year, end_year, stations), december_next_year=True)


def period_span(valid: DataFrame, start_year: int | None, end_year: int | None) -> DataFrame:
    """Requested year bounds, else the first and last year with valid data."""
    g = valid.groupBy("station_id").agg(F.min(F.year("date")).alias("_fy"), F.max(F.year("date")).alias("_ly"))
    sy = F.lit(start_year).cast("int") if start_year is not None else F.col("_fy").cast("int")
    ey = F.lit(end_year).cast("int") if end_year is not None else F.col("_ly").cast("int")
    return g.select("station_id", sy.alias("start_year"), ey.alias("end_year"))


def rain_period_span(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = None,
    end_year: int | None = None,
    stations: list[str] | None = None,
) -> DataFrame:
    """The year span each station's rainfall analysis reports, with caption.

    Columns: station_id STRING, start_year INT, end_year INT, caption STRING.
    """
    s = period_span(valid_rain(spark, data_dir, start_year, end_year, stations), start_year, end_year)
    caption = F.concat(
        F.lit("Period: "), F.col("start_year").cast("string"), F.lit("–"), F.col("end_year").cast("string")
    )
    return s.withColumn("caption", caption)


def rain_trend_test(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """Seasonal Mann-Kendall test of each station's monthly mean rainfall.

    Seasons are calendar months on the gap-keeping monthly series, so a gap
    in the record does not shift later seasons; months without valid days
    are ignored.

    Columns: station_id STRING, trend STRING, p_value DOUBLE, test_statistic DOUBLE, z DOUBLE, var_s
        DOUBLE, interpretation STRING.
    """
    from hydrolake.operators.trend import seasonal_mann_kendall

    monthly = series.monthly_mean(rain_days(spark, data_dir, stations=stations), "precipitation")
    return seasonal_mann_kendall(monthly, "precipitation", calendar=True)


def duration_maxima(valid: DataFrame, durations: tuple[int, ...]) -> DataFrame:
    """Each year's largest total over ``durations`` consecutive days: ``station_id, year, duration_days, most``.

    A total needs every one of its days and belongs to the year of the last.
    """
    ordered = Window.partitionBy("station_id").orderBy(F.unix_date("date"))
    totals = {}
    for days in durations:
        span = ordered.rangeBetween(1 - days, 0)
        complete = F.count("precipitation").over(span) == days
        totals[f"_{days}"] = F.when(complete, F.sum("precipitation").over(span))
    yearly = valid.withColumns(totals).groupBy("station_id", F.year("date").alias("year"))
    largest = yearly.agg(*[F.max(c).alias(c) for c in totals])
    each = F.array(*[F.struct(F.lit(d).alias("duration_days"), F.col(f"_{d}").alias("most")) for d in durations])
    return largest.select("station_id", "year", F.inline(each)).filter(F.col("most").isNotNull())


def rain_design_storms(
    spark: SparkSession,
    data_dir: str,
    durations: tuple[int, ...] = (1, 2, 3, 7),
    return_years: tuple[int, ...] = (2, 5, 10, 20, 50, 100),
    stations: list[str] | None = None,
) -> DataFrame:
    """How much rain falls within one to seven days once in 2 to 100 years, per station.

    A Gumbel distribution is fitted to the yearly maxima by their mean and
    standard deviation; a single year gives no level.

    Columns: station_id STRING, duration_days INT, return_years INT, n_years BIGINT, rain_mm DOUBLE.
    """
    maxima = duration_maxima(valid_rain(spark, data_dir, stations=stations), durations)
    fitted = maxima.groupBy("station_id", "duration_days").agg(
        F.count(F.lit(1)).alias("n_years"), F.avg("most").alias("_mean"), F.stddev_samp("most").alias("_sd")
    )
    # Standard deviations above the mean for each return period; the constant is Euler's.
    factors = [-(math.sqrt(6) / math.pi) * (0.5772156649 + math.log(-math.log(1 - 1 / t))) for t in return_years]
    levels = F.array(
        *[F.struct(F.lit(t).alias("return_years"), F.lit(f).alias("_f")) for t, f in zip(return_years, factors)]
    )
    level = F.when(F.col("n_years") > 1, F.col("_mean") + F.col("_sd") * F.col("_f"))
    return fitted.select("*", F.inline(levels)).select(
        "station_id", "duration_days", "return_years", "n_years", level.alias("rain_mm")
    )


def check_ranges(*ranges: tuple[int, int]) -> None:
    """Ranges of years lie in 1900 to 2100 and do not end before they start."""
    for first, last in ranges:
        series.check_year(first, "first year")
        series.check_year(last, "last year")
        if first > last:
            raise ValueError(f"a range of years ends before it starts: {first}-{last}")


def season_shift(days: DataFrame, early: tuple[int, int], late: tuple[int, int]) -> DataFrame:
    """Mean daily rain per station and season in two inclusive ranges of years, and its change.

    The ranges may overlap; a day in both counts in both.
    """
    in_early, in_late = F.col("year").between(*early), F.col("year").between(*late)
    value = F.col("precipitation")
    seasonal = (
        days.filter(in_early | in_late)
        .filter(value.isNotNull())
        .groupBy("station_id", season_of(F.month("date")).alias("season"))
        .agg(
            F.count_if(in_early).alias("early_days"),
            F.avg(F.when(in_early, value)).alias("early_mean"),
            F.count_if(in_late).alias("late_days"),
            F.avg(F.when(in_late, value)).alias("late_mean"),
        )
    )
    return seasonal.withColumn("change", F.col("late_mean") - F.col("early_mean"))


def rain_season_shift(
    spark: SparkSession,
    data_dir: str,
    early: tuple[int, int] = (2001, 2010),
    late: tuple[int, int] = (2011, 2020),
    out_dir: str | None = None,
) -> DataFrame:
    """Compare each station's rain per season between two ranges of years.

    Writes the clean daily table, partitioned by year, and reads only the
    years in range from it.  December belongs to its own calendar year.

    Columns: station_id STRING, season STRING, early_days BIGINT, early_mean DOUBLE, late_days BIGINT,
        late_mean DOUBLE, change DOUBLE.
    """
    check_ranges(early, late)
    return season_shift(ingest_rain_series(spark, data_dir, out_dir), early, late)
