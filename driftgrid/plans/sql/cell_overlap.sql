-- Cells occupied by both larvae and catch rows, on the rounded 0.25° grid (a) and the floored 0.5° grid (b).
WITH l AS (SELECT latitude AS la, longitude AS lo FROM larvae_samples WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
     c AS (SELECT Latitude AS la, Longitude AS lo FROM catch_records WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
     ka AS (SELECT DISTINCT round(la / 0.25) * 0.25 + 0.0 AS a, round(lo / 0.25) * 0.25 + 0.0 AS b FROM l
            INTERSECT SELECT DISTINCT round(la / 0.25) * 0.25 + 0.0, round(lo / 0.25) * 0.25 + 0.0 FROM c),
     kb AS (SELECT DISTINCT floor(la / 0.5) * 0.5 + 0.0 AS a, floor(lo / 0.5) * 0.5 + 0.0 AS b FROM l
            INTERSECT SELECT DISTINCT floor(la / 0.5) * 0.5 + 0.0, floor(lo / 0.5) * 0.5 + 0.0 FROM c)
SELECT 'a' AS grid, CAST(a AS VARCHAR) || '_' || CAST(b AS VARCHAR) AS region_id FROM ka
UNION ALL
SELECT 'b', CAST(a AS VARCHAR) || '_' || CAST(b AS VARCHAR) FROM kb
