-- Per valid trip request and lower-cased species, the best-scoring candidate in the chosen tier.
WITH req AS (
  SELECT request_id, lat, lon, species_filter,
         CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS DATE) END AS s,
         CASE WHEN regexp_full_match(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(regexp_replace(end_date, '^\s+|\s+$', '', 'g') AS DATE) END AS e
  FROM trip_requests
), valid AS (
  SELECT request_id, lat, lon,
         [monthname(m) FOR m IN generate_series(date_trunc('month', least(s, e)), date_trunc('month', greatest(s, e)),
                                                INTERVAL 1 MONTH)] AS months,
         list_filter([lower(regexp_replace(t, '^\s+|\s+$', '', 'g')) FOR t IN coalesce(species_filter, [])],
                     lambda t: t IS NOT NULL AND t <> '') AS terms
  FROM req
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND s IS NOT NULL AND e IS NOT NULL
), pairs AS (
  SELECT row_ord, region_id, lat, lon, fish_month_str, species[i] AS species, CAST(i - 1 AS INT) AS pos,
         coalesce(confidence, 0.0) AS c, coalesce(pred_prob_y, pred_prob_x, confidence, 0.0) AS p,
         coalesce(seasonal_score, 0.0) AS s, yield
  FROM (SELECT *, generate_subscripts(species, 1) AS i FROM forecast_records
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND species IS NOT NULL)
), cand AS (
  SELECT v.request_id, p.*, coalesce(list_contains(v.months, p.fish_month_str), false) AS in_month,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(p.lat - v.lat) / 2), 2)
           + cos(radians(v.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - v.lon) / 2), 2)))) AS d
  FROM valid v, pairs p
  WHERE len(v.terms) = 0 OR len(list_filter(v.terms, lambda t: contains(lower(p.species), t))) > 0
), tiers AS (
  SELECT request_id,
         min(CASE WHEN d <= 400 AND in_month THEN 1 WHEN d <= 400 THEN 2
                  WHEN d <= 2500 AND in_month THEN 3 WHEN d <= 2500 THEN 4 END) AS tier
  FROM cand GROUP BY request_id
), chosen AS (
  SELECT c.*, t.tier, c.c * c.p + 0.12 * c.s - 0.0007 * c.d AS score
  FROM cand c JOIN tiers t ON t.request_id = c.request_id
  WHERE CASE t.tier WHEN 1 THEN c.d <= 400 AND c.in_month WHEN 2 THEN c.d <= 400
                    WHEN 3 THEN c.d <= 2500 AND c.in_month ELSE c.d <= 2500 END
), best AS (
  SELECT *, lower(species) AS species_key FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, lower(species) ORDER BY score DESC, row_ord, pos) AS k
    FROM chosen) WHERE k = 1
)
SELECT request_id, species_key, species, row_ord, pos, d AS distance_km, score FROM best
