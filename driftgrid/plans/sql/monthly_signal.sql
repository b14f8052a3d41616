-- Mean larvae count per rounded quarter-degree cell and UTC month.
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
