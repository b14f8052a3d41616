-- Five most confident species per insight request (explanation text left out).
WITH p AS (
  SELECT request_id, CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS DATE) END AS s, CASE WHEN regexp_full_match(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(end_date, '^\s+|\s+$', '', 'g') AS DATE) END AS e FROM insight_requests
), v AS (
  SELECT request_id, least(s, e) AS lo, greatest(s, e) AS hi FROM p WHERE s IS NOT NULL AND e IS NOT NULL
), m AS (
  SELECT *, CAST(lo + CAST(floor(datediff('day', lo, hi) / 2) AS INTEGER) AS DATE) AS midpoint FROM v
), w AS (
  SELECT *, month(CAST(midpoint - INTERVAL 28 DAY AS DATE)) AS lm FROM m
), dates AS (
  SELECT request_id, lo, hi, midpoint,
         monthname(make_date(2000, lm, 1)) AS lagged_month,
         [monthname(make_date(2000, lm, 1)), monthname(make_date(2000, ((lm + 10) % 12) + 1, 1)),
          monthname(make_date(2000, (lm % 12) + 1, 1))] AS window_months
  FROM w
), r AS (
  SELECT row_ord, fish_month_str, confidence, species,
         list_concat([region_id, fish_month_str, yield], coalesce(species, [])) AS texts
  FROM forecast_records WHERE confidence >= 0.5
), q AS (
  SELECT request_id, lower(location) AS term FROM insight_requests WHERE location IS NOT NULL
), hits AS (
  SELECT q.request_id, r.* FROM q, r
  WHERE len(list_filter(r.texts, lambda t: t IS NOT NULL AND contains(lower(t), q.term))) > 0
), pairs AS (
  SELECT h.request_id, h.row_ord, h.confidence, CAST(i - 1 AS INT) AS pos, h.species[i] AS species
  FROM (SELECT *, generate_subscripts(species, 1) AS i FROM hits WHERE species IS NOT NULL) h
  JOIN dates d ON d.request_id = h.request_id
  WHERE list_contains(d.window_months, h.fish_month_str)
), sc AS (
  SELECT request_id, species, least(greatest(avg(confidence), 0.0), 1.0) AS avg_confidence, count(*) AS n_pairs,
         min(row_ord) AS first_row
  FROM pairs GROUP BY request_id, species
), sc2 AS (
  SELECT sc.*, (SELECT min(p.pos) FROM pairs p WHERE p.request_id = sc.request_id AND p.species IS NOT DISTINCT FROM sc.species
                AND p.row_ord = sc.first_row) AS first_pos
  FROM sc
)
SELECT r.request_id, CAST(r.rank AS INT) AS rank, r.species, r.confidence,
       CASE WHEN r.avg_confidence > 0.75 THEN 'High' WHEN r.avg_confidence > 0.6 THEN 'Medium' ELSE 'Low' END AS yield_level,
       d.lagged_month AS best_window, d.midpoint AS best_day
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY confidence DESC, first_row, first_pos) AS rank
      FROM (SELECT *, CAST(round_even(avg_confidence * 100, 0) AS INT) AS confidence FROM sc2)) r
JOIN dates d ON d.request_id = r.request_id
WHERE r.rank <= 5
