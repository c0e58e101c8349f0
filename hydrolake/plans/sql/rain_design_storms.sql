-- Gumbel levels of the yearly largest 1, 2, 3 and 7-day rainfall totals.
WITH rain AS (
  SELECT station_id, date, max(precipitation) AS rain FROM rain_daily
  WHERE precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99 GROUP BY ALL),
totals AS (
  SELECT a.station_id, a.date, d.days AS duration_days, sum(b.rain) AS total
  FROM rain a, (VALUES (1), (2), (3), (7)) d(days), rain b
  WHERE b.station_id = a.station_id AND b.date BETWEEN a.date - CAST(d.days - 1 AS INTEGER) AND a.date
  GROUP BY ALL HAVING count(*) = d.days),
maxima AS (SELECT station_id, duration_days, year(date) AS y, max(total) AS most FROM totals GROUP BY ALL),
fitted AS (
  SELECT station_id, duration_days, count(*) AS n_years, avg(most) AS m, stddev_samp(most) AS s FROM maxima GROUP BY ALL)
SELECT station_id, duration_days, t.years AS return_years, n_years,
       CASE WHEN n_years > 1 THEN m - s * (sqrt(6) / pi()) * (0.5772156649 + ln(-ln(1 - 1.0 / t.years))) END AS rain_mm
FROM fitted, (VALUES (2), (5), (10), (20), (50), (100)) t(years)
