-- Station IDs in a daily series without a site row.
WITH ids AS (
  SELECT station_id, max(f) AS f, max(r) AS r, max(t) AS t FROM (
    SELECT station_id, 1 AS f, 0 AS r, 0 AS t FROM flow_daily
    UNION ALL SELECT station_id, 0, 1, 0 FROM rain_daily
    UNION ALL SELECT station_id, 0, 0, 1 FROM tmax_daily) GROUP BY station_id)
SELECT station_id, f = 1 AS in_flow, r = 1 AS in_rain, t = 1 AS in_tmax, station_id AS station_name,
       'Unknown' AS state_outlet
FROM ids WHERE station_id NOT IN (SELECT station_id FROM gauge_sites)
