-- Sentinel-then-cast versus lenient parse of the catch count text.
WITH c AS (
  SELECT DISTINCT ON (ship, "set", scientificName) ship, "set", scientificName, totalNumber AS total_raw,
         regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS t
  FROM catch_records
), p AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(t AS DOUBLE) END AS lenient
  FROM c
)
SELECT ship, "set", scientificName, total_raw, lenient,
       CASE WHEN total_raw = 'NA' THEN NULL ELSE lenient END AS sentinel,
       (total_raw IS NOT NULL AND total_raw <> 'NA' AND lenient IS NULL) AS sentinel_error
FROM p
