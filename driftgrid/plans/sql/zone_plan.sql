-- Overlapping zone forecasts ranked by expected yield per trip.
WITH flat AS (
  SELECT zone_id, CAST(i - 1 AS INT) AS pos, species[i].name AS species, species[i].yield AS yield,
         species[i].confidence AS confidence, species[i].window_start AS window_start, species[i].window_end AS window_end
  FROM (SELECT zone_id, species, generate_subscripts(species, 1) AS i FROM zones)
), trips AS (
  SELECT request_id, zone_id, species_filter, CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS DATE) END AS s, CASE WHEN regexp_full_match(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(end_date, '^\s+|\s+$', '', 'g') AS DATE) END AS e,
         zone_id IN (SELECT zone_id FROM zones) AS known
  FROM trip_requests
), pairs AS (
  SELECT t.request_id, t.known, t.species_filter, f.*
  FROM (SELECT * FROM trips WHERE s IS NOT NULL AND e IS NOT NULL) t
  JOIN flat f ON (NOT coalesce(t.known, false) OR f.zone_id = t.zone_id)
              AND f.window_end >= t.s AND f.window_start <= t.e
), kept AS (
  SELECT *, yield * confidence AS expected FROM pairs
  WHERE len(coalesce(species_filter, [])) = 0 OR list_contains(species_filter, species)
), dedup AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, species
                                              ORDER BY expected DESC NULLS LAST, zone_id COLLATE "C", pos) AS n FROM kept)
  WHERE coalesce(known, false) OR n = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY expected DESC NULLS LAST, zone_id COLLATE "C", pos) AS INT) AS rank
  FROM dedup
)
SELECT request_id, rank, zone_id, pos, species, yield, confidence, window_start, window_end, expected,
       CASE WHEN max(CASE WHEN rank = 1 THEN yield END) OVER (PARTITION BY request_id) < 0.4 THEN 'low_yield' END AS notice
FROM ranked
