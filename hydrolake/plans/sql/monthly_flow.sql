-- Mean of valid streamflow per station and calendar month (all delivered rows count).
SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS streamflow, count(*) AS n_days
FROM flow_daily
WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
GROUP BY station_id, last_day(date)
