-- Every catch row with the newest reading in its quarter-degree cell within 90 days before it.
WITH s AS (
  SELECT sample_id, time, larvae_count, round(latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(longitude / 0.25) * 0.25 + 0.0 AS lon_bin
  FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples)
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND NOT (latitude = 0 AND longitude = 0) AND larvae_count IS NOT NULL AND NOT isnan(larvae_count)
), c AS (
  SELECT ship, "set", scientificName AS species, datetime_UTC AS ts, round(Latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(Longitude / 0.25) * 0.25 + 0.0 AS lon_bin
  FROM (SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records)
  WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND datetime_UTC IS NOT NULL
)
SELECT c.ship, c."set", c.species, c.ts, CAST(c.lat_bin AS VARCHAR) || '_' || CAST(c.lon_bin AS VARCHAR) AS region_id,
       s.sample_id, s.time AS larvae_time, s.larvae_count, CAST(floor((epoch_us(c.ts) - epoch_us(s.time)) / 86400000000) AS INT) AS age_days
FROM c LEFT JOIN s ON s.lat_bin = c.lat_bin AND s.lon_bin = c.lon_bin AND s.time < c.ts AND epoch_us(c.ts) - epoch_us(s.time) <= 90 * 86400000000
QUALIFY row_number() OVER (PARTITION BY c.ship, c."set", c.species ORDER BY s.time DESC NULLS LAST, s.sample_id DESC) = 1
