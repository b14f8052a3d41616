-- Each half-degree cell's top species as one list in rank order.
WITH top AS (
  WITH c AS (
    SELECT CAST(floor(Latitude / 0.5) * 0.5 + 0.0 AS VARCHAR) || '_' || CAST(floor(Longitude / 0.5) * 0.5 + 0.0 AS VARCHAR)
             AS region_id,
           scientificName AS species, count(*) AS records
    FROM (SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
          WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL)
    GROUP BY ALL
  )
  SELECT region_id, rank, species, records FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY region_id ORDER BY records DESC, species COLLATE "C") AS INT) AS rank
    FROM c)
  WHERE rank <= 3
)
SELECT region_id, list(species ORDER BY rank) AS species FROM top GROUP BY region_id
