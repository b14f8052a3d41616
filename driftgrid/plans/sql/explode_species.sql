-- One row per species element of each located forecast record.
SELECT row_ord, CAST(pos - 1 AS INT) AS pos, species[pos] AS species
FROM (SELECT row_ord, species, generate_subscripts(species, 1) AS pos FROM forecast_records
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND species IS NOT NULL)
