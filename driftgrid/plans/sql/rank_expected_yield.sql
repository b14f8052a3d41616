-- Each zone's species forecasts ranked by yield times confidence, ties by position.
WITH f AS (
  SELECT zone_id, CAST(i - 1 AS INT) AS pos, species[i].name AS species,
         species[i].yield * species[i].confidence AS expected
  FROM (SELECT zone_id, species, generate_subscripts(species, 1) AS i FROM zones)
)
SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY expected DESC NULLS LAST, pos) AS INT) AS rank,
       pos, species, expected
FROM f
