-- Distinct tows with a usable position (present, in range, not 0/0), NaN counts as NULL, with the UTC month.
SELECT sample_id, cruise, station_id, time, CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
       latitude, longitude, CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END AS larvae_count,
       tow_type, ingested_at
FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
  AND NOT (latitude = 0 AND longitude = 0)
