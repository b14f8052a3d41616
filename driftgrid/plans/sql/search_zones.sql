-- Zones found by each insight request's text: exact id, or part of the trimmed lower-cased name or region.
SELECT DISTINCT q.request_id, z.zone_id
FROM insight_requests q, zones z
WHERE q.location IS NOT NULL AND (
  z.zone_id = q.location
  OR contains(lower(regexp_replace(z.name, '^\s+|\s+$', '', 'g')), lower(regexp_replace(q.location, '^\s+|\s+$', '', 'g')))
  OR contains(lower(z.region), lower(regexp_replace(q.location, '^\s+|\s+$', '', 'g'))))
