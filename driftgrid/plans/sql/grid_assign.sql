-- Each located tow on both grids, with its UTC month.
SELECT sample_id, CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
       round(latitude / 0.25) * 0.25 + 0.0 AS a_lat, round(longitude / 0.25) * 0.25 + 0.0 AS a_lon,
       CAST(round(latitude / 0.25) * 0.25 + 0.0 AS VARCHAR) || '_' || CAST(round(longitude / 0.25) * 0.25 + 0.0 AS VARCHAR) AS a_region_id,
       floor(latitude / 0.5) * 0.5 + 0.0 AS b_lat, floor(longitude / 0.5) * 0.5 + 0.0 AS b_lon,
       CAST(floor(latitude / 0.5) * 0.5 + 0.0 AS VARCHAR) || '_' || CAST(floor(longitude / 0.5) * 0.5 + 0.0 AS VARCHAR) AS b_region_id
FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
