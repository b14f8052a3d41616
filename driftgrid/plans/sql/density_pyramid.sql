-- Mean larvae and catch per cell of six sizes, by month, by year and overall, each from the raw rows.
WITH s AS (
  SELECT latitude AS lat, longitude AS lon, CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
         CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END AS larvae, CAST(NULL AS DOUBLE) AS caught, 1 AS tow, 0 AS record
  FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
), c AS (
  SELECT Latitude AS lat, Longitude AS lon, CAST(date_trunc('month', datetime_UTC AT TIME ZONE 'UTC') AS DATE) AS month, CAST(NULL AS DOUBLE) AS larvae,
         CASE WHEN regexp_full_match(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS caught, 0 AS tow, 1 AS record
  FROM (SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND datetime_UTC IS NOT NULL)
), r AS (SELECT * FROM s UNION ALL SELECT * FROM c),
sizes AS (SELECT unnest([0.25, 0.5, 1.0, 2.0, 4.0, 8.0])::DOUBLE AS size), periods AS (SELECT unnest(['month', 'year', 'all']) AS period)
SELECT size, floor(lat / size) * size + 0.0 AS lat_bin, floor(lon / size) * size + 0.0 AS lon_bin, period,
       CASE period WHEN 'month' THEN month WHEN 'year' THEN CAST(date_trunc('year', month) AS DATE) END AS period_start,
       avg(larvae) AS larvae_density, CAST(sum(tow) AS BIGINT) AS n_samples, avg(caught) AS catch_avg, CAST(sum(record) AS BIGINT) AS n_records
FROM r, sizes, periods GROUP BY ALL
