-- Density of every cell and month beside an estimate from the cells at most 100 km away.
WITH sig AS (
  WITH s AS (
    SELECT DISTINCT ON (sample_id) * FROM larvae_samples
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  ), b AS (
    SELECT round(latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(longitude / 0.25) * 0.25 + 0.0 AS lon_bin,
           CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
           CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END AS c
    FROM s
  )
  SELECT CAST(lat_bin AS VARCHAR) || '_' || CAST(lon_bin AS VARCHAR) AS region_id, lat_bin, lon_bin, month,
         avg(c) AS larvae_density, count(*) AS n_samples
  FROM b GROUP BY lat_bin, lon_bin, month
), outc AS (
  WITH c AS (
    SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
    WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND datetime_UTC IS NOT NULL
  ), b AS (
    SELECT round(Latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(Longitude / 0.25) * 0.25 + 0.0 AS lon_bin,
           CAST(date_trunc('month', datetime_UTC AT TIME ZONE 'UTC') AS DATE) AS month,
           regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS t
    FROM c
  )
  SELECT CAST(lat_bin AS VARCHAR) || '_' || CAST(lon_bin AS VARCHAR) AS region_id, lat_bin, lon_bin, month,
         avg(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t AS DOUBLE) END) AS catch_avg,
         count(*) AS n_records
  FROM b GROUP BY lat_bin, lon_bin, month
), cells AS (
  SELECT DISTINCT region_id, lat_bin, lon_bin FROM (SELECT region_id, lat_bin, lon_bin FROM sig UNION ALL SELECT region_id, lat_bin, lon_bin FROM outc)
  WHERE abs(lat_bin) <= 90 AND abs(lon_bin) <= 180
), near AS (
  SELECT * FROM (
    SELECT a.region_id AS q, b.region_id AS t,
           2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat_bin - a.lat_bin) / 2), 2) + cos(radians(a.lat_bin)) * cos(radians(b.lat_bin)) * pow(sin(radians(b.lon_bin - a.lon_bin) / 2), 2)))) AS km
    FROM cells a, cells b WHERE a.region_id <> b.region_id
  ) WHERE km <= 100
), around AS (
  SELECT q, month, count(*) AS neighbours, sum(larvae_density / (km * km)) / sum(1 / (km * km)) AS estimate
  FROM near JOIN sig ON sig.region_id = near.t WHERE larvae_density IS NOT NULL GROUP BY q, month
), r AS (
  SELECT c.region_id, m.month, s.larvae_density, coalesce(a.neighbours, 0) AS neighbours, a.estimate
  FROM cells c CROSS JOIN (SELECT DISTINCT month FROM sig) m
  LEFT JOIN sig s ON s.region_id = c.region_id AND s.month = m.month LEFT JOIN around a ON a.q = c.region_id AND a.month = m.month
)
SELECT *, avg(abs(estimate - larvae_density)) OVER (PARTITION BY month) AS error FROM r
