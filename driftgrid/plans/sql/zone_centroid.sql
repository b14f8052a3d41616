-- Mean zone position in plain degrees.
SELECT avg(lat) AS lat, avg(lon) AS lon, count(*) AS zones FROM zones
