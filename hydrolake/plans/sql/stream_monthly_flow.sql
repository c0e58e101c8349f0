-- Monthly mean of every valid delivered value, once every delivery has arrived.
SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS streamflow, count(*) AS n_values
FROM flow_daily
WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
GROUP BY station_id, last_day(date)
