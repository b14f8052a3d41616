-- Nearest zone to each request position in squared degrees (ties: smaller zone id).
WITH d AS (SELECT t.request_id, z.zone_id, pow(t.lat - z.lat, 2) + pow(t.lon - z.lon, 2) AS d2
           FROM trip_requests t, zones z WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL)
SELECT request_id, zone_id, d2
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY d2, zone_id COLLATE "C") AS k FROM d) WHERE k = 1
