-- Peak month and count-weighted latitude of every species that was ever caught.
WITH rows AS (
  SELECT regexp_replace(scientificName, '^\s+|\s+$', '', 'g') AS spelling, Latitude AS lat,
         month(datetime_UTC AT TIME ZONE 'UTC') AS m, regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT DISTINCT * FROM catch_records)
  WHERE Latitude IS NOT NULL AND NOT isnan(Latitude) AND datetime_UTC IS NOT NULL AND scientificName IS NOT NULL
), counted AS (
  SELECT *, lower(spelling) AS k, CASE WHEN n >= 0 THEN n END AS c
  FROM (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(t AS DOUBLE) END AS n FROM rows)
), named AS (
  SELECT DISTINCT ON (k) k, spelling FROM (SELECT k, spelling, count(*) AS n FROM counted GROUP BY ALL) ORDER BY k, n DESC, spelling
), peaks AS (
  SELECT DISTINCT ON (k) k, m FROM (SELECT k, m, avg(c) AS mean FROM counted GROUP BY ALL HAVING mean IS NOT NULL)
  ORDER BY k, mean DESC, m
), common AS (
  SELECT lower(regexp_replace(sci, '^\s+|\s+$', '', 'g')) AS k, arg_min(common, name_id) AS common FROM species_names
  WHERE trim(common) <> '' AND trim(sci) <> '' GROUP BY 1
), lats AS (SELECT k, sum(c * lat) / sum(c) AS lat_pref FROM counted GROUP BY k HAVING sum(c) > 0)
SELECT n.spelling AS sci, coalesce(c.common, n.spelling) AS common, CAST(p.m AS INT) AS peak_month, l.lat_pref
FROM lats l JOIN named n ON n.k = l.k JOIN peaks p ON p.k = l.k LEFT JOIN common c ON c.k = l.k
