-- Least-squares line of monthly flow on the day ordinal of the month end.
WITH m AS (
  SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS streamflow
  FROM flow_daily
  WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY station_id, last_day(date)),
x AS (SELECT *, CAST(date_diff('day', DATE '1970-01-01', month_end) AS DOUBLE) AS x FROM m),
r AS (
  SELECT station_id, count(*) AS n, avg(streamflow) AS mu,
         regr_slope(streamflow, x) AS sl, regr_intercept(streamflow, x) AS ic
  FROM x GROUP BY station_id),
c AS (
  SELECT station_id,
         CASE WHEN n = 1 OR sl IS NULL OR isnan(sl) THEN 0.0 ELSE sl END AS slope,
         CASE WHEN n = 1 OR sl IS NULL OR isnan(sl) THEN mu ELSE ic - 719163.0 * sl END AS intercept
  FROM r)
SELECT x.station_id, x.month_end, x.streamflow,
       c.intercept + c.slope * (x.x + 719163.0) AS trend, c.slope, c.intercept
FROM x JOIN c USING (station_id)
