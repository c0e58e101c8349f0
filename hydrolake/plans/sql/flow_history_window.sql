-- Months on or after the same month ten years before each station's last month.
WITH m AS (
  SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS streamflow
  FROM flow_daily
  WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY station_id, last_day(date)),
l AS (SELECT station_id, max(month_end) AS last FROM m GROUP BY station_id)
SELECT m.station_id, m.month_end, m.streamflow
FROM m JOIN l USING (station_id)
WHERE m.month_end >= last_day(CAST(l.last - INTERVAL 120 MONTH AS DATE))
