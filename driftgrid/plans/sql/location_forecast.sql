-- Per trip request, every profiled species ranked by estimated catch weight in the trip month.
WITH k AS (SELECT knot_ord, lat AS lat_a, lon AS lon_a, lead(lat) OVER (ORDER BY knot_ord) AS lat_b,
                  lead(lon) OVER (ORDER BY knot_ord) AS lon_b FROM coast_knots),
req AS (
  SELECT request_id, lat, lon,
         CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS DATE) END AS d
  FROM trip_requests WHERE lat IS NOT NULL AND lon IS NOT NULL
), r AS (SELECT *, month(d) AS m, year(d) AS y FROM req WHERE d IS NOT NULL),
hit AS (SELECT r.request_id, k.*, r.lat,
               row_number() OVER (PARTITION BY r.request_id ORDER BY k.knot_ord) AS n
        FROM r JOIN k ON k.lat_b IS NOT NULL AND k.lat_a <= r.lat AND r.lat <= k.lat_b),
coast AS (
  SELECT r.*, coalesce(CASE WHEN h.lat_b = h.lat_a THEN h.lon_a
                            ELSE h.lon_a + (h.lon_b - h.lon_a) * (h.lat - h.lat_a) / (h.lat_b - h.lat_a) END,
                       (SELECT lon FROM coast_knots ORDER BY knot_ord DESC LIMIT 1)) AS coast_lon
  FROM r LEFT JOIN (SELECT * FROM hit WHERE n = 1) h ON h.request_id = r.request_id
), terms AS (
  SELECT c.*, p.sci, p.common,
         1.0 - least(abs(c.m - p.peak_month), 12 - abs(c.m - p.peak_month)) / 6.0 AS mt,
         1.0 - least(abs(c.lat - p.lat_pref) / 8.0, 1.0) AS lt
  FROM coast c, species_profiles p
), scored AS (
  SELECT *, least(greatest(0.55 * mt + 0.3 * lt, 0.0), 1.0) AS score,
            least(greatest(0.5 * mt + 0.3 * lt, 0.0), 1.0) AS s
  FROM terms
), per_req AS (
  SELECT request_id,
         least(greatest(0.6 * avg(s) + 0.4 * max(s), 0.0), 1.0)
           * greatest(0.0, 1.0 - abs(any_value(coast_lon) - any_value(lon) - 0.6)) AS value
  FROM scored GROUP BY request_id
), ranked AS (
  SELECT sc.*, CAST(round(sc.score * 1080) AS BIGINT) AS kg,
         row_number() OVER (PARTITION BY sc.request_id ORDER BY round(sc.score * 1080) DESC, sc.sci COLLATE "C") AS rank
  FROM scored sc
)
SELECT r.request_id, CAST(r.rank AS INT) AS rank, r.sci, r.common, r.score, r.kg,
       CASE WHEN r.score > 0.62 THEN 'high' WHEN r.score > 0.35 THEN 'moderate' ELSE 'low' END AS level,
       CASE WHEN r.lat < 33.5 THEN 'San Diego Bight' WHEN r.lat < 34.5 THEN 'Southern California Bight'
            WHEN r.lat < 36 THEN 'Central California Coast' WHEN r.lat < 37.5 THEN 'Monterey Bay'
            WHEN r.lat < 38.5 THEN 'Gulf of the Farallones' WHEN r.lat < 40 THEN 'Mendocino Coast'
            WHEN r.lat < 42 THEN 'Cape Mendocino' WHEN r.lat < 44 THEN 'Southern Oregon Coast'
            WHEN r.lat < 46 THEN 'Central Oregon Coast' WHEN r.lat < 47.5 THEN 'Columbia River Mouth'
            ELSE 'Olympic Coast' END AS band,
       CASE WHEN p.value > 0.62 THEN 'high' WHEN p.value > 0.35 THEN 'moderate' ELSE 'low' END AS overall,
       first(r.common ORDER BY r.rank) OVER (PARTITION BY r.request_id) AS top_species,
       make_date(r.y, r.m, 1) AS window_start, CAST(make_date(r.y, r.m, 1) + INTERVAL 14 DAY AS DATE) AS window_end
FROM ranked r JOIN per_req p ON p.request_id = r.request_id
