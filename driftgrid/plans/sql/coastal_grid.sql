-- Offshore points every 0.15° from 32.2° north, 11 points from 1.6° west of the coast, for every month.
WITH k AS (SELECT knot_ord, lat AS lat_a, lon AS lon_a, lead(lat) OVER (ORDER BY knot_ord) AS lat_b,
                  lead(lon) OVER (ORDER BY knot_ord) AS lon_b FROM coast_knots),
lats AS (SELECT i, 32.2 + CAST(i AS DOUBLE) * 0.15 AS lat FROM range(113) t(i)),
hit AS (SELECT l.i, l.lat, k.*, row_number() OVER (PARTITION BY l.i ORDER BY k.knot_ord) AS n
        FROM lats l JOIN k ON k.lat_b IS NOT NULL AND k.lat_a <= l.lat AND l.lat <= k.lat_b),
coast AS (
  SELECT l.i, l.lat,
         coalesce(CASE WHEN h.lat_b = h.lat_a THEN h.lon_a
                       ELSE h.lon_a + (h.lon_b - h.lon_a) * (h.lat - h.lat_a) / (h.lat_b - h.lat_a) END,
                  (SELECT lon FROM coast_knots ORDER BY knot_ord DESC LIMIT 1)) AS c
  FROM lats l LEFT JOIN (SELECT * FROM hit WHERE n = 1) h ON h.i = l.i
), pts AS (
  SELECT lat, c, c - 1.6 + CAST(j AS DOUBLE) * 0.15 AS lon, CAST(m AS INT) AS month
  FROM coast, range(11) a(j), range(1, 13) b(m)
)
SELECT printf('%.2f_%.2f_%d', lat, lon, month) AS tile_id, lat, lon, month, c - lon AS offshore_deg FROM pts
