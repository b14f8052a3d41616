-- Per zone and species, the stored forecast with the best planner score within 400 km.
WITH pairs AS (
  SELECT row_ord, lat, lon, fish_month_str, species[i] AS species, i AS pos, coalesce(confidence, 0.0) AS c,
         coalesce(pred_prob_y, pred_prob_x, confidence, 0.0) AS p, coalesce(seasonal_score, 0.0) AS s,
         lower(regexp_replace(species[i], '^\s+|\s+$', '', 'g')) AS species_key
  FROM (SELECT *, generate_subscripts(species, 1) AS i FROM forecast_records
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND species IS NOT NULL)
), months AS (SELECT make_date(2026, CAST(m AS INT), 1) AS first FROM range(1, 13) t(m)),
near AS (
  SELECT z.zone_id, p.*, m.first,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(p.lat - z.lat) / 2), 2)
           + cos(radians(z.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - z.lon) / 2), 2)))) AS d
  FROM zones z, pairs p JOIN months m ON monthname(m.first) = p.fish_month_str
  WHERE z.lat BETWEEN -90 AND 90 AND z.lon BETWEEN -180 AND 180 AND p.species_key <> ''
), best AS (
  SELECT DISTINCT ON (zone_id, species_key) * FROM near WHERE d <= 400
  ORDER BY zone_id, species_key, c * p + 0.12 * s - 0.0007 * d DESC, row_ord, pos
), common AS (
  SELECT lower(regexp_replace(sci, '^\s+|\s+$', '', 'g')) AS k, arg_min(common, name_id) AS common FROM species_names
  WHERE trim(common) <> '' AND trim(sci) <> '' GROUP BY 1
)
SELECT b.zone_id, b.species_key, coalesce(n.common, b.species) AS name, b.row_ord, least(greatest(b.p, 0), 1) AS yield,
       least(greatest(b.c, 0), 1) AS confidence, b.fish_month_str AS peak_month, b.first AS window_start, last_day(b.first) AS window_end
FROM best b LEFT JOIN common n ON n.k = b.species_key
