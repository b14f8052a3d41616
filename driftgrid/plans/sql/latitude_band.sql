-- Coastal latitude band of each request position.
SELECT request_id, CASE WHEN lat < 33.5 THEN 'San Diego Bight' WHEN lat < 34.5 THEN 'Southern California Bight'
  WHEN lat < 36 THEN 'Central California Coast' WHEN lat < 37.5 THEN 'Monterey Bay'
  WHEN lat < 38.5 THEN 'Gulf of the Farallones' WHEN lat < 40 THEN 'Mendocino Coast'
  WHEN lat < 42 THEN 'Cape Mendocino' WHEN lat < 44 THEN 'Southern Oregon Coast'
  WHEN lat < 46 THEN 'Central Oregon Coast' WHEN lat < 47.5 THEN 'Columbia River Mouth' ELSE 'Olympic Coast' END AS band
FROM trip_requests WHERE lat IS NOT NULL
