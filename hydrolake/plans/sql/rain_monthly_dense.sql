-- Monthly mean rain over every month from each station's first to last row.
WITH rain AS (
  SELECT station_id, date,
         max(CASE WHEN precipitation IS NOT NULL AND NOT isnan(precipitation) AND precipitation <> -99.99
                  THEN precipitation END) AS precipitation
  FROM rain_daily GROUP BY station_id, date),
s AS (SELECT station_id, min(date) AS f, max(date) AS l FROM rain GROUP BY station_id),
cal AS (
  SELECT station_id, last_day(CAST(g AS DATE)) AS month_end
  FROM (SELECT station_id,
               unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
                                      CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH)) AS g
        FROM s)),
m AS (SELECT station_id, last_day(date) AS month_end, avg(precipitation) AS precipitation,
             count(precipitation) AS n_days
      FROM rain WHERE precipitation IS NOT NULL GROUP BY station_id, last_day(date))
SELECT c.station_id, c.month_end, m.precipitation, coalesce(m.n_days, 0) AS n_days
FROM cal c LEFT JOIN m USING (station_id, month_end)
