-- Date arithmetic of each trip request whose two dates parse.
WITH p AS (
  SELECT request_id, CASE WHEN regexp_full_match(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(start_date, '^\s+|\s+$', '', 'g') AS DATE) END AS s, CASE WHEN regexp_full_match(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(end_date, '^\s+|\s+$', '', 'g') AS DATE) END AS e FROM trip_requests
), v AS (
  SELECT request_id, least(s, e) AS lo, greatest(s, e) AS hi FROM p WHERE s IS NOT NULL AND e IS NOT NULL
), m AS (
  SELECT *, CAST(lo + CAST(floor(datediff('day', lo, hi) / 2) AS INTEGER) AS DATE) AS midpoint FROM v
), w AS (
  SELECT *, month(CAST(midpoint - INTERVAL 28 DAY AS DATE)) AS lm FROM m
), dates AS (
  SELECT request_id, lo, hi, midpoint,
         monthname(make_date(2000, lm, 1)) AS lagged_month,
         [monthname(make_date(2000, lm, 1)), monthname(make_date(2000, ((lm + 10) % 12) + 1, 1)),
          monthname(make_date(2000, (lm % 12) + 1, 1))] AS window_months
  FROM w
)
SELECT d.request_id, d.lo, d.hi,
       list_filter(ms, lambda x, i: list_position(ms, x) = i) AS months_spanned,
       d.midpoint, d.lagged_month, d.window_months,
       CAST(date_trunc('month', d.midpoint) AS DATE) AS month_start, last_day(d.midpoint) AS month_end
FROM (SELECT *, [monthname(x) FOR x IN generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)] AS ms
      FROM dates) d
