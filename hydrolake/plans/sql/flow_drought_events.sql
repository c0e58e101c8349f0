-- Unbroken runs of months below the lower quartile of the station's flow in that calendar month.
WITH monthly AS (
  SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS streamflow
  FROM flow_daily WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY ALL),
low AS (SELECT station_id, month(month_end) AS m, quantile_cont(streamflow, 0.25) AS low FROM monthly GROUP BY ALL),
dry AS (
  SELECT station_id, month_end, (low - streamflow) * day(month_end) AS missing,
         year(month_end) * 12 + month(month_end)
           - row_number() OVER (PARTITION BY station_id ORDER BY month_end) AS run
  FROM monthly JOIN low USING (station_id) WHERE m = month(month_end) AND streamflow < low)
SELECT station_id, min(month_end) AS start_month, max(month_end) AS end_month, count(*) AS n_months,
       sum(missing) AS deficit_ml
FROM dry GROUP BY station_id, run
