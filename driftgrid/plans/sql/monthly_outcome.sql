-- Mean parsed catch count per species row for each rounded quarter-degree cell and UTC month.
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
