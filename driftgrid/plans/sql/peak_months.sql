-- The two densest year-months per quarter-degree cell and the fishing month two months on.
WITH m AS (
  SELECT round(latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(longitude / 0.25) * 0.25 + 0.0 AS lon_bin,
         CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
         avg(CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END) AS larvae_density
  FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
  GROUP BY ALL
), r AS (
  SELECT CAST(lat_bin AS VARCHAR) || '_' || CAST(lon_bin AS VARCHAR) AS region_id, month, larvae_density,
         CAST(row_number() OVER (PARTITION BY lat_bin, lon_bin ORDER BY larvae_density DESC NULLS LAST, month) AS INT)
           AS rank
  FROM m
)
SELECT region_id, rank, month, larvae_density, monthname(month + INTERVAL 2 MONTH) AS best_month
FROM r WHERE rank <= 2
