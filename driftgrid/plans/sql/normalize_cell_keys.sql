-- Two-decimal canonical cell keys; malformed keys unchanged.
WITH p AS (
  SELECT row_ord, region_id, string_split(region_id, '_') AS parts FROM forecast_records
), v AS (
  SELECT *, len(parts) = 2
            AND regexp_full_match(parts[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND regexp_full_match(parts[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok
  FROM p
)
SELECT row_ord, region_id,
       CASE WHEN ok THEN CAST(round(CAST(parts[1] AS DOUBLE), 2) + 0.0 AS VARCHAR) || '_' ||
                         CAST(round(CAST(parts[2] AS DOUBLE), 2) + 0.0 AS VARCHAR) ELSE region_id END AS norm_region_id,
       CASE WHEN ok THEN round(CAST(parts[1] AS DOUBLE), 2) + 0.0 END AS key_lat,
       CASE WHEN ok THEN round(CAST(parts[2] AS DOUBLE), 2) + 0.0 END AS key_lon
FROM v
