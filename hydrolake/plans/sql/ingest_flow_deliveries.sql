-- Every delivery, streamflow masked, with its calendar year.
SELECT station_id, date,
       CASE WHEN streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99 THEN streamflow END
         AS streamflow,
       loaded_at, CAST(year(date) AS INTEGER) AS year
FROM flow_daily
