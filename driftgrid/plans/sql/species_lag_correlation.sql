-- Pearson correlation of monthly larvae density with each species' mean catch 0 to 6 months later, per cell.
WITH s AS (
  SELECT round(latitude / 0.25) AS y, round(longitude / 0.25) AS x,
         CAST(date_trunc('month', time AT TIME ZONE 'UTC') AS DATE) AS month,
         avg(CASE WHEN isnan(larvae_count) THEN NULL ELSE larvae_count END) AS density
  FROM (SELECT DISTINCT ON (sample_id) * FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
  GROUP BY ALL HAVING density IS NOT NULL
), rows AS (
  SELECT *, regexp_replace(totalNumber, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT DISTINCT ON (ship, "set", scientificName) * FROM catch_records
        WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL AND datetime_UTC IS NOT NULL AND scientificName IS NOT NULL)
), c AS (
  SELECT lower(regexp_replace(scientificName, '^\s+|\s+$', '', 'g')) AS species,
         round(Latitude / 0.25) AS y, round(Longitude / 0.25) AS x,
         CAST(date_trunc('month', datetime_UTC AT TIME ZONE 'UTC') AS DATE) AS month,
         avg(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t AS DOUBLE) END) AS catch
  FROM rows GROUP BY ALL HAVING catch IS NOT NULL
), found AS (
  SELECT c.species, CAST(lag.l AS INT) AS lag_months, count(*) AS pairs,
         CASE WHEN count(*) >= 3 AND min(s.density) < max(s.density) AND min(c.catch) < max(c.catch)
              THEN covar_pop(s.density, c.catch) / (stddev_pop(s.density) * stddev_pop(c.catch)) END AS correlation
  FROM c, range(7) AS lag(l), s
  WHERE s.y = c.y AND s.x = c.x AND s.month + to_months(CAST(lag.l AS INT)) = c.month
  GROUP BY ALL
)
SELECT *, correlation IS NOT NULL AND 1 = row_number() OVER (
         PARTITION BY species ORDER BY round(correlation, 12) DESC NULLS LAST, lag_months) AS best
FROM found
