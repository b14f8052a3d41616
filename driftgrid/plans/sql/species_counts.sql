-- Catch records per floored half-degree cell and exact scientific name.
SELECT CAST(floor(Latitude / 0.5) * 0.5 + 0.0 AS VARCHAR) || '_' || CAST(floor(Longitude / 0.5) * 0.5 + 0.0 AS VARCHAR)
         AS region_id,
       scientificName AS species, count(*) AS records
FROM (SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
      WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL)
GROUP BY ALL
