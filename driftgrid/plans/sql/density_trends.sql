-- Median slope and number of rises less falls between equal calendar months of each cell.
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
), d AS (
  SELECT region_id, month(month) AS season, year(month) AS y, round(larvae_density, 6) AS d FROM sig WHERE larvae_density IS NOT NULL
), p AS (
  SELECT a.region_id, b.d - a.d AS rise, b.y - a.y AS years FROM d a JOIN d b ON a.region_id = b.region_id AND a.season = b.season AND a.y < b.y
), t AS (SELECT region_id, season, d, count(*) AS t FROM d GROUP BY ALL
), v AS (
  SELECT region_id, sum(n * (n - 1) * (2 * n + 5) - tied) / 18.0 AS v
  FROM (SELECT region_id, season, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM t GROUP BY ALL) GROUP BY region_id
), s AS (SELECT region_id, count(*) AS pairs, median(rise / years) AS slope, CAST(sum(sign(rise)) AS BIGINT) AS s FROM p GROUP BY region_id)
SELECT region_id, pairs, slope, s, CASE WHEN s = 0 THEN 0.0 ELSE (s - sign(s)) / sqrt(v) END AS z FROM s JOIN v USING (region_id)
