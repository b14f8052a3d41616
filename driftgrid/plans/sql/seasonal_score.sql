-- Monthly half-degree density over the cell's greatest monthly density, with the fishing month.
WITH m AS (
  SELECT floor(latitude / 0.5) * 0.5 + 0.0 AS lat_bin, floor(longitude / 0.5) * 0.5 + 0.0 AS lon_bin,
         CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
         avg(CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END) AS larvae_density
  FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
  GROUP BY ALL
)
SELECT CAST(lat_bin AS VARCHAR) || '_' || CAST(lon_bin AS VARCHAR) AS region_id, month, larvae_density,
       larvae_density / nullif(max(larvae_density) OVER (PARTITION BY lat_bin, lon_bin), 0) AS seasonal_score,
       monthname(month + INTERVAL 2 MONTH) AS fish_month_str
FROM m
