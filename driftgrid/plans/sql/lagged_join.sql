-- Monthly larvae density paired with the same cell's mean catch two months later.
WITH s AS (
  SELECT DISTINCT ON (sample_id) * FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), sm AS (
  SELECT round(latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(longitude / 0.25) * 0.25 + 0.0 AS lon_bin,
         CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
         avg(CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END) AS larvae_density
  FROM s GROUP BY ALL
), c AS (
  SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
  WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND datetime_UTC IS NOT NULL
), cm AS (
  SELECT round(Latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(Longitude / 0.25) * 0.25 + 0.0 AS lon_bin,
         CAST(date_trunc('month', datetime_UTC AT TIME ZONE 'UTC') AS DATE) AS month,
         avg(CASE WHEN regexp_full_match(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g'),
                                         '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS catch_avg
  FROM c GROUP BY ALL
)
SELECT CAST(sm.lat_bin AS VARCHAR) || '_' || CAST(sm.lon_bin AS VARCHAR) AS region_id, sm.month,
       sm.larvae_density, cm.catch_avg
FROM sm JOIN cm ON sm.lat_bin = cm.lat_bin AND sm.lon_bin = cm.lon_bin
                AND CAST(sm.month + INTERVAL 2 MONTH AS DATE) = cm.month
WHERE sm.larvae_density IS NOT NULL AND cm.catch_avg IS NOT NULL
