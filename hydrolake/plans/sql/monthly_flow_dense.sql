-- Monthly flow on the gap-keeping calendar between the first and last valid month.
WITH m AS (
  SELECT station_id, last_day(date) AS month_end, avg(streamflow) AS streamflow
  FROM flow_daily
  WHERE streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
  GROUP BY station_id, last_day(date)),
s AS (SELECT station_id, min(month_end) AS f, max(month_end) AS l FROM m GROUP BY station_id),
cal AS (
  SELECT station_id, last_day(CAST(g AS DATE)) AS month_end
  FROM (SELECT station_id,
               unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
                                      CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH)) AS g
        FROM s))
SELECT c.station_id, c.month_end, m.streamflow, m.streamflow IS NULL AS missing
FROM cal c LEFT JOIN m USING (station_id, month_end)
