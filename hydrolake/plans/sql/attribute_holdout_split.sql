-- Seeded split: the ceil(0.2 n) sites first by MD5 of '42:' || ID are test rows.
WITH ids AS (SELECT DISTINCT station_id FROM gauge_sites),
r AS (SELECT station_id, row_number() OVER (ORDER BY md5('42:' || station_id), station_id) AS rk,
             count(*) OVER () AS n FROM ids)
SELECT station_id, rk <= ceil(0.2 * n - 1e-9) AS is_test FROM r
