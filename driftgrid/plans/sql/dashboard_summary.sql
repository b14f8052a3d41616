-- Active sectors and mean confidence in percent over all stored forecasts.
SELECT count(DISTINCT region_id) AS active_sectors,
       coalesce(avg(coalesce(confidence, 0.0)), 0.0) * 100 AS avg_confidence_pct,
       count(*) AS records
FROM forecast_records
