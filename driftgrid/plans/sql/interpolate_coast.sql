-- Coastline longitude at each request latitude from consecutive coast knots.
WITH k AS (SELECT knot_ord, lat AS lat_a, lon AS lon_a, lead(lat) OVER (ORDER BY knot_ord) AS lat_b,
                  lead(lon) OVER (ORDER BY knot_ord) AS lon_b FROM coast_knots),
     s AS (SELECT * FROM k WHERE lat_b IS NOT NULL),
     hit AS (
  SELECT t.request_id, s.*, t.lat,
         row_number() OVER (PARTITION BY t.request_id ORDER BY s.knot_ord) AS n
  FROM trip_requests t JOIN s ON s.lat_a <= t.lat AND t.lat <= s.lat_b WHERE t.lat IS NOT NULL)
SELECT t.request_id,
       coalesce(CASE WHEN h.lat_b = h.lat_a THEN h.lon_a
                     ELSE h.lon_a + (h.lon_b - h.lon_a) * (h.lat - h.lat_a) / (h.lat_b - h.lat_a) END,
                (SELECT lon FROM coast_knots ORDER BY knot_ord DESC LIMIT 1)) AS coast_lon
FROM trip_requests t LEFT JOIN (SELECT * FROM hit WHERE n = 1) h ON h.request_id = t.request_id
WHERE t.lat IS NOT NULL
