-- Completeness of each station's streamflow record.
WITH f AS (
  SELECT *, (streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99) AS ok FROM flow_daily),
vm AS (SELECT station_id, count(DISTINCT date_trunc('month', date)) AS n_months,
              min(date_trunc('month', date)) AS fm, max(date_trunc('month', date)) AS lm
       FROM f WHERE ok GROUP BY station_id),
a AS (
  SELECT station_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
         count(DISTINCT date) AS n_days, count(*) FILTER (WHERE ok) AS n_valid,
         count(*) FILTER (WHERE streamflow = -99.99) AS n_sentinel,
         count(*) FILTER (WHERE streamflow IS NULL OR isnan(streamflow)) AS n_null
  FROM f GROUP BY station_id)
SELECT a.station_id, a.first_date, a.last_date, a.n_rows, a.n_days, a.n_valid, a.n_sentinel, a.n_null,
       coalesce(vm.n_months, 0) AS n_months,
       coalesce(CAST(date_diff('month', vm.fm, vm.lm) + 1 - vm.n_months AS BIGINT), 0) AS gap_months
FROM a LEFT JOIN vm USING (station_id)
