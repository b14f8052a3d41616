-- Missing values (NULL, or NaN in a double column) per table and column.
SELECT 'larvae_samples' AS table_name, 'sample_id' AS column_name, count(*) FILTER (WHERE "sample_id" IS NULL) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'cruise' AS column_name, count(*) FILTER (WHERE "cruise" IS NULL) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'station_id' AS column_name, count(*) FILTER (WHERE "station_id" IS NULL) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'time' AS column_name, count(*) FILTER (WHERE "time" IS NULL) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'latitude' AS column_name, count(*) FILTER (WHERE "latitude" IS NULL OR isnan("latitude")) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'longitude' AS column_name, count(*) FILTER (WHERE "longitude" IS NULL OR isnan("longitude")) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'larvae_count' AS column_name, count(*) FILTER (WHERE "larvae_count" IS NULL OR isnan("larvae_count")) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'tow_type' AS column_name, count(*) FILTER (WHERE "tow_type" IS NULL) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'ingested_at' AS column_name, count(*) FILTER (WHERE "ingested_at" IS NULL) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'larvae_samples' AS table_name, 'notes' AS column_name, count(*) FILTER (WHERE "notes" IS NULL) AS missing, count(*) AS rows FROM larvae_samples
UNION ALL
SELECT 'catch_records' AS table_name, 'cruise' AS column_name, count(*) FILTER (WHERE "cruise" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'ship' AS column_name, count(*) FILTER (WHERE "ship" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE "date" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'time_PDT' AS column_name, count(*) FILTER (WHERE "time_PDT" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'datetime_UTC' AS column_name, count(*) FILTER (WHERE "datetime_UTC" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'set' AS column_name, count(*) FILTER (WHERE "set" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'Latitude' AS column_name, count(*) FILTER (WHERE "Latitude" IS NULL OR isnan("Latitude")) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'Longitude' AS column_name, count(*) FILTER (WHERE "Longitude" IS NULL OR isnan("Longitude")) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE "state" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'gearType' AS column_name, count(*) FILTER (WHERE "gearType" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'itisTSN' AS column_name, count(*) FILTER (WHERE "itisTSN" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'scientificName' AS column_name, count(*) FILTER (WHERE "scientificName" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'totalNumber' AS column_name, count(*) FILTER (WHERE "totalNumber" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'catch_records' AS table_name, 'totalWeightkg' AS column_name, count(*) FILTER (WHERE "totalWeightkg" IS NULL) AS missing, count(*) AS rows FROM catch_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'row_ord' AS column_name, count(*) FILTER (WHERE "row_ord" IS NULL) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'region_id' AS column_name, count(*) FILTER (WHERE "region_id" IS NULL) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'lat' AS column_name, count(*) FILTER (WHERE "lat" IS NULL OR isnan("lat")) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'lon' AS column_name, count(*) FILTER (WHERE "lon" IS NULL OR isnan("lon")) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'species' AS column_name, count(*) FILTER (WHERE "species" IS NULL) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'fish_month_str' AS column_name, count(*) FILTER (WHERE "fish_month_str" IS NULL) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'seasonal_score' AS column_name, count(*) FILTER (WHERE "seasonal_score" IS NULL OR isnan("seasonal_score")) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'yield' AS column_name, count(*) FILTER (WHERE "yield" IS NULL) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'confidence' AS column_name, count(*) FILTER (WHERE "confidence" IS NULL OR isnan("confidence")) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'pred_prob_x' AS column_name, count(*) FILTER (WHERE "pred_prob_x" IS NULL OR isnan("pred_prob_x")) AS missing, count(*) AS rows FROM forecast_records
UNION ALL
SELECT 'forecast_records' AS table_name, 'pred_prob_y' AS column_name, count(*) FILTER (WHERE "pred_prob_y" IS NULL OR isnan("pred_prob_y")) AS missing, count(*) AS rows FROM forecast_records
