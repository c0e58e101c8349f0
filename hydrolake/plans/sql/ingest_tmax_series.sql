-- One row per station-day of maximum temperature, masked, with its calendar year.
SELECT station_id, date,
       max(CASE WHEN tmax IS NOT NULL AND NOT isnan(tmax) AND tmax <> -99.99 THEN tmax END) AS tmax,
       CAST(year(date) AS INTEGER) AS year
FROM tmax_daily GROUP BY station_id, date
