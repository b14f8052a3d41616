-- Half-degree cells with both an all-time larvae density and a mean catch.
WITH means AS (
  WITH s AS (
    SELECT floor(latitude / 0.5) * 0.5 + 0.0 AS lat_bin, floor(longitude / 0.5) * 0.5 + 0.0 AS lon_bin,
           avg(CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END) AS larvae_density
    FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
    GROUP BY ALL
  ), c AS (
    SELECT floor(Latitude / 0.5) * 0.5 + 0.0 AS lat_bin, floor(Longitude / 0.5) * 0.5 + 0.0 AS lon_bin,
           avg(CASE WHEN regexp_full_match(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g'),
                                           '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS catch_avg
    FROM (SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
          WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL)
    GROUP BY ALL
  )
  SELECT CAST(coalesce(s.lat_bin, c.lat_bin) AS VARCHAR) || '_' || CAST(coalesce(s.lon_bin, c.lon_bin) AS VARCHAR)
           AS region_id,
         coalesce(s.lat_bin, c.lat_bin) AS lat_bin, coalesce(s.lon_bin, c.lon_bin) AS lon_bin,
         s.larvae_density, c.catch_avg
  FROM s FULL OUTER JOIN c ON s.lat_bin = c.lat_bin AND s.lon_bin = c.lon_bin
)
SELECT region_id, larvae_density, catch_avg FROM means WHERE larvae_density IS NOT NULL AND catch_avg IS NOT NULL
