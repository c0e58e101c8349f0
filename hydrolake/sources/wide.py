"""The wide daily layout: ``year, month, day`` and one column per station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.functions.columns import is_valid

DATE_PARTS = ("year", "month", "day")


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of its three parts; parts that are no day of the calendar are an error."""
    date = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    possible = (day >= 1) & (F.month(date) == month)
    text = F.concat_ws("-", year, month, day)
    return F.when(possible, date).otherwise(F.raise_error(F.concat(F.lit("no such date: "), text)).cast("date"))


def build_date(df: DataFrame, name: str = "date") -> DataFrame:
    """Replace ``year, month, day`` by a date; an impossible date is an error.

    A corrupt calendar row stops the job rather than silently losing a day.
    """
    d = calendar_date(*[F.col(p).cast("int") for p in DATE_PARTS])
    return df.withColumn(name, d).drop(*DATE_PARTS)


def wide_to_long(
    wide: DataFrame,
    measure: str = "streamflow",
    stations: Sequence[str] | None = None,
    keep_invalid: bool = False,
) -> DataFrame:
    """Unpivot a wide daily file into ``station_id, date, <measure>``.

    Station columns are every column but the date parts, or ``stations``.
    An impossible date (30 February) fails the job, even when no cell of its
    row is valid.  Invalid cells (null, NaN, the
    sentinel) are dropped unless ``keep_invalid``.  Selecting stations before
    the unpivot keeps the other columns out of the scan.
    """
    cols = list(stations) if stations is not None else [c for c in wide.columns if c not in DATE_PARTS]
    if not cols:
        raise ValueError("wide table has no station columns")
    date = calendar_date(*[F.col(p).cast("int") for p in DATE_PARTS])
    cells = F.arrays_zip(F.lit(cols), F.array(*[F.col(f"`{c}`").cast("double") for c in cols]))
    if not keep_invalid:
        cells = F.filter(cells, lambda cell: is_valid(cell["1"]))
    # The cells depend on the date, so it is checked even if no cell is valid or the date is not used.
    cells = F.when(date.isNotNull(), cells)
    long = wide.select(date.alias("date"), F.inline(cells).alias("station_id", measure))
    return long.select("station_id", "date", measure)
