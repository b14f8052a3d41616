-- Typed catch rows with both coordinates and a UTC time, counts and weights parsed leniently.
WITH c AS (
  SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
  WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND datetime_UTC IS NOT NULL
), p AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_number,
            CASE WHEN regexp_full_match(regexp_replace(totalWeightkg, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(totalWeightkg, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_weight_kg
  FROM c
)
SELECT ship, "set", scientificName AS species, cruise, datetime_UTC AS ts, Latitude AS lat, Longitude AS lon, state,
       itisTSN AS itis_tsn, totalNumber AS total_raw, total_number, total_weight_kg,
       CASE WHEN total_number IS NOT NULL THEN 'ok'
            WHEN totalNumber IS NULL OR regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') = '' OR regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') = 'NA' THEN 'missing' ELSE 'invalid' END AS count_status
FROM p
