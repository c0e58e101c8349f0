-- Mean flow, zero-flow fraction and the 0.05 / 0.95 quantiles of current valid daily flow.
WITH cur AS (
  SELECT station_id, date, streamflow FROM (
    SELECT station_id, date,
           CASE WHEN streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99 THEN streamflow END
             AS streamflow,
           row_number() OVER (
             PARTITION BY station_id, date
             ORDER BY loaded_at DESC,
                      (streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99) DESC,
                      CASE WHEN streamflow IS NOT NULL AND NOT isnan(streamflow) AND streamflow <> -99.99
                           THEN streamflow END DESC NULLS LAST) AS rn
    FROM flow_daily) WHERE rn = 1 AND streamflow IS NOT NULL)
SELECT station_id, count(*) AS n_days, avg(streamflow) AS mean_flow,
       avg(CASE WHEN streamflow = 0 THEN 1.0 ELSE 0.0 END) AS zero_flow_fraction,
       quantile_cont(streamflow, 0.05) AS q95_flow, quantile_cont(streamflow, 0.95) AS q5_flow
FROM cur GROUP BY station_id
