-- Monthly mean tmax over every month from each station's first to last row.
WITH tx AS (
  SELECT station_id, date,
         max(CASE WHEN tmax IS NOT NULL AND NOT isnan(tmax) AND tmax <> -99.99 THEN tmax END) AS tmax
  FROM tmax_daily GROUP BY station_id, date),
s AS (SELECT station_id, min(date) AS f, max(date) AS l FROM tx GROUP BY station_id),
cal AS (
  SELECT station_id, last_day(CAST(g AS DATE)) AS month_end
  FROM (SELECT station_id,
               unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
                                      CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH)) AS g
        FROM s)),
m AS (SELECT station_id, last_day(date) AS month_end, avg(tmax) AS tmax, count(tmax) AS n_days
      FROM tx WHERE tmax IS NOT NULL GROUP BY station_id, last_day(date))
SELECT c.station_id, c.month_end, m.tmax, coalesce(m.n_days, 0) AS n_days
FROM cal c LEFT JOIN m USING (station_id, month_end)
