-- Nearest located record to each valid request position at any distance (ties: smaller row_ord).
WITH q AS (SELECT request_id, lat, lon FROM trip_requests WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
     r AS (SELECT * FROM forecast_records WHERE lat IS NOT NULL AND lon IS NOT NULL),
     d AS (
  SELECT q.request_id, r.*,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(r.lat - q.lat) / 2), 2)
           + cos(radians(q.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - q.lon) / 2), 2)))) AS distance_km
  FROM q, r)
SELECT request_id, row_ord, region_id, distance_km, array_to_string(species, ', ') AS species, yield AS yield_level,
       CAST(round_even(confidence * 100, 0) AS INT) AS confidence_pct, fish_month_str AS best_window
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, row_ord) AS k FROM d)
WHERE k = 1
