-- Distinct species names across zone forecasts with first-seen attributes, in name order.
WITH flat AS (
  SELECT zone_id, CAST(i - 1 AS INT) AS pos, species[i].name AS species, species[i].yield AS yield,
         species[i].confidence AS confidence, species[i].window_start AS window_start, species[i].window_end AS window_end, species[i].peak_month AS peak_month
  FROM (SELECT zone_id, species, generate_subscripts(species, 1) AS i FROM zones)
), names AS (
  SELECT species AS name, arg_min(zone_id, (zone_id, pos)) AS first_zone_id, arg_min(peak_month, (zone_id, pos)) AS peak_month,
         count(DISTINCT zone_id) AS zones
  FROM flat GROUP BY species
), catalog AS (
  SELECT name, CAST(row_number() OVER (ORDER BY name COLLATE "C") AS INT) AS pos, first_zone_id, peak_month, zones FROM names
)
SELECT * FROM catalog
