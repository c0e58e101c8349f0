-- Months whose mean flow as known on 1 July 2020 was changed by later deliveries.
WITH rows AS (
  SELECT station_id, date, loaded_at, loaded_at < '2020-07-01 00:00:00+00'::TIMESTAMPTZ AS known,
         CASE WHEN isnan(streamflow) OR streamflow = -99.99 THEN NULL ELSE streamflow END AS v
  FROM flow_daily),
latest AS (
  SELECT station_id, date, v, row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn
  FROM rows),
earlier AS (
  SELECT station_id, date, v, row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rn
  FROM rows WHERE known),
days AS (
  SELECT n.station_id, last_day(n.date) AS month_end, t.v AS was, n.v AS is_now
  FROM latest n LEFT JOIN earlier t ON t.station_id = n.station_id AND t.date = n.date AND t.rn = 1
  WHERE n.rn = 1)
SELECT station_id, month_end, avg(was) AS mean_then, avg(is_now) AS mean_now,
       count(*) FILTER (was <> is_now) AS n_revised,
       count(*) FILTER (was IS NULL AND is_now IS NOT NULL) AS n_late,
       count(*) FILTER (was IS NOT NULL AND is_now IS NULL) AS n_withdrawn
FROM days GROUP BY ALL
HAVING count(was) > 0 AND count(*) FILTER (was IS DISTINCT FROM is_now) > 0
