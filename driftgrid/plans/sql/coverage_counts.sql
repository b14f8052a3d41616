-- Row and distinct-cell counts at each stage of both forecasting passes.
WITH sig AS (
  WITH s AS (
    SELECT DISTINCT ON (sample_id) * FROM larvae_samples
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  ), b AS (
    SELECT round(latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(longitude / 0.25) * 0.25 + 0.0 AS lon_bin,
           CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
           CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END AS c
    FROM s
  )
  SELECT CAST(lat_bin AS VARCHAR) || '_' || CAST(lon_bin AS VARCHAR) AS region_id, lat_bin, lon_bin, month,
         avg(c) AS larvae_density, count(*) AS n_samples
  FROM b GROUP BY lat_bin, lon_bin, month
), outc AS (
  WITH c AS (
    SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
    WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND datetime_UTC IS NOT NULL
  ), b AS (
    SELECT round(Latitude / 0.25) * 0.25 + 0.0 AS lat_bin, round(Longitude / 0.25) * 0.25 + 0.0 AS lon_bin,
           CAST(date_trunc('month', datetime_UTC AT TIME ZONE 'UTC') AS DATE) AS month,
           regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS t
    FROM c
  )
  SELECT CAST(lat_bin AS VARCHAR) || '_' || CAST(lon_bin AS VARCHAR) AS region_id, lat_bin, lon_bin, month,
         avg(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t AS DOUBLE) END) AS catch_avg,
         count(*) AS n_records
  FROM b GROUP BY lat_bin, lon_bin, month
), pairs AS (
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
), ovl AS (
  WITH l AS (SELECT latitude AS la, longitude AS lo FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
       c AS (SELECT Latitude AS la, Longitude AS lo FROM catch_records WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
       ka AS (SELECT DISTINCT round(la / 0.25) * 0.25 + 0.0 AS a, round(lo / 0.25) * 0.25 + 0.0 AS b FROM l
              INTERSECT SELECT DISTINCT round(la / 0.25) * 0.25 + 0.0, round(lo / 0.25) * 0.25 + 0.0 FROM c),
       kb AS (SELECT DISTINCT floor(la / 0.5) * 0.5 + 0.0 AS a, floor(lo / 0.5) * 0.5 + 0.0 AS b FROM l
              INTERSECT SELECT DISTINCT floor(la / 0.5) * 0.5 + 0.0, floor(lo / 0.5) * 0.5 + 0.0 FROM c)
  SELECT 'a' AS grid, CAST(a AS VARCHAR) || '_' || CAST(b AS VARCHAR) AS region_id FROM ka
  UNION ALL
  SELECT 'b', CAST(a AS VARCHAR) || '_' || CAST(b AS VARCHAR) FROM kb
), means AS (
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
), cj AS (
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
)
SELECT 'signal_monthly' AS stage, count(*) AS rows, count(DISTINCT region_id) AS cells FROM sig
UNION ALL SELECT 'outcome_monthly', count(*), count(DISTINCT region_id) FROM outc
UNION ALL SELECT 'lagged_pairs', count(*), count(DISTINCT region_id) FROM pairs
UNION ALL SELECT 'overlap_a', count(*), count(DISTINCT region_id) FROM ovl WHERE grid = 'a'
UNION ALL SELECT 'signal_cells_b', count(*), count(DISTINCT region_id) FROM means WHERE larvae_density IS NOT NULL
UNION ALL SELECT 'outcome_cells_b', count(*), count(DISTINCT region_id) FROM means WHERE catch_avg IS NOT NULL
UNION ALL SELECT 'cell_pairs_b', count(*), count(DISTINCT region_id) FROM cj
