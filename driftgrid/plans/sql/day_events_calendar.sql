-- A 06:00-10:00 UTC event per chosen trip with a parsable date and its escaped location (event text left out).
SELECT trip_id,
       CAST(TRY_CAST(trip_date AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR AS starts_at,
       CAST(TRY_CAST(trip_date AS DATE) AS TIMESTAMP) + INTERVAL 10 HOUR AS ends_at,
       replace(replace(replace(replace(location, '\', '\\'), chr(10), '\n'), ',', '\,'), ';', '\;') AS location_text
FROM chosen_trips
WHERE regexp_full_match(trip_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trip_date AS DATE) IS NOT NULL
