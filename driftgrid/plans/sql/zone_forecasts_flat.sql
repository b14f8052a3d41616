-- One row per species forecast nested in each zone.
SELECT zone_id, CAST(i - 1 AS INT) AS pos, species[i].name AS species, species[i].yield AS yield,
       species[i].confidence AS confidence, species[i].window_start AS window_start,
       species[i].window_end AS window_end, species[i].peak_month AS peak_month, species[i].explanation AS explanation
FROM (SELECT zone_id, species, generate_subscripts(species, 1) AS i FROM zones)
