-- The earliest twenty months of the larvae series and of the catch series moved back two months.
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
), cat AS (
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
), months AS (
  SELECT DISTINCT 'larvae' AS dataset, month FROM sig WHERE month IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'catch', CAST(month - INTERVAL 2 MONTH AS DATE) FROM cat WHERE month IS NOT NULL
)
SELECT dataset, CAST(pos AS INT) AS pos, month
FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY month) AS pos FROM months) WHERE pos <= 20
