-- Current delivery per station-day (latest load, then largest valid value) and its version count.
WITH cur AS (
  SELECT station_id, date, streamflow, loaded_at, versions FROM (
    SELECT station_id, date, loaded_at,
           CASE WHEN streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99 THEN streamflow END
             AS streamflow,
           count(*) OVER (PARTITION BY station_id, date) AS versions,
           row_number() OVER (
             PARTITION BY station_id, date
             ORDER BY loaded_at DESC,
                      (streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99) DESC,
                      CASE WHEN streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
                           THEN streamflow END DESC NULLS LAST) AS rn
    FROM flow_daily) WHERE rn = 1)
SELECT station_id, date, streamflow, loaded_at, versions FROM cur
