-- Each tow with its own position, or the median position of its station where its own cannot be right.
WITH tows AS (
  SELECT DISTINCT ON (sample_id) sample_id, station_id, latitude, longitude,
         coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0), false) AS usable
  FROM larvae_samples
), usual AS (
  SELECT station_id, list_sort(list(latitude))[(count(*) + 1) // 2] AS lat, list_sort(list(longitude))[(count(*) + 1) // 2] AS lon
  FROM tows WHERE usable GROUP BY station_id HAVING count(*) >= 3
), judged AS (
  SELECT t.*, u.lat, u.lon,
         CASE WHEN usable AND (u.lat IS NULL OR 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(u.lat - latitude) / 2), 2)
                + cos(radians(latitude)) * cos(radians(u.lat)) * pow(sin(radians(u.lon - longitude) / 2), 2)))) <= 25) THEN 'own'
              WHEN u.lat IS NOT NULL THEN 'station' ELSE 'none' END AS source
  FROM tows t LEFT JOIN usual u USING (station_id)
)
SELECT sample_id, station_id, CASE source WHEN 'own' THEN latitude WHEN 'station' THEN lat END AS latitude,
       CASE source WHEN 'own' THEN longitude WHEN 'station' THEN lon END AS longitude, source,
       latitude AS old_latitude, longitude AS old_longitude
FROM judged
