-- The twelve month ends after each station's last month with valid flow.
WITH l AS (
  SELECT station_id, max(last_day(date)) AS last
  FROM flow_daily
  WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY station_id)
SELECT station_id, CAST(step AS INTEGER) AS step,
       last_day(CAST(date_trunc('month', last) + step * INTERVAL 1 MONTH AS DATE)) AS month_end
FROM l, range(1, 13) AS r(step)
