-- Per load day: station-days delivered for the first time, with another value, or as before.
WITH rows AS (
  SELECT DISTINCT CAST(loaded_at AS DATE) AS delivery, station_id, date, loaded_at, streamflow FROM flow_daily),
ranked AS (
  SELECT *, CASE WHEN streamflow IS NULL OR isnan(streamflow) OR streamflow = -99.99 THEN NULL ELSE streamflow END AS value
  FROM rows),
brought AS (
  SELECT delivery, station_id, date, count(*) AS n,
         first(value ORDER BY loaded_at DESC, value DESC NULLS LAST) AS value
  FROM ranked GROUP BY ALL),
known AS (
  SELECT *, row_number() OVER w = 1 AS fresh, value IS NOT DISTINCT FROM lag(value) OVER w AS same
  FROM brought WINDOW w AS (PARTITION BY station_id, date ORDER BY delivery))
SELECT delivery, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_days, count(*) FILTER (fresh) AS n_new,
       count(*) FILTER (NOT fresh AND NOT same) AS n_changed, count(*) FILTER (NOT fresh AND same) AS n_same
FROM known GROUP BY delivery
