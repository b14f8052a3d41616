-- Every class, percent and clamp rule applied to each record's confidence and yield text.
SELECT row_ord,
  CASE WHEN confidence IS NULL THEN NULL WHEN confidence > 0.7 THEN 'high' WHEN confidence > 0.4 THEN 'medium' ELSE 'low' END AS pass_a,
  CASE WHEN confidence IS NULL THEN NULL WHEN confidence > 0.6 THEN 'high' WHEN confidence > 0.3 THEN 'medium' ELSE 'low' END AS pass_b,
  CASE WHEN confidence IS NULL THEN NULL WHEN confidence > 0.75 THEN 'High' WHEN confidence > 0.6 THEN 'Medium' ELSE 'Low' END AS insights,
  CASE WHEN confidence IS NULL THEN NULL WHEN confidence > 0.62 THEN 'high' WHEN confidence > 0.35 THEN 'moderate' ELSE 'low' END AS forecast,
  CASE WHEN confidence IS NULL THEN NULL WHEN confidence > 0.6 THEN 'High' WHEN confidence > 0.35 THEN 'Moderate' ELSE 'Low' END AS tile,
  CASE WHEN confidence IS NULL THEN NULL WHEN confidence < 0.3 THEN 1 WHEN confidence < 0.5 THEN 2
       WHEN confidence < 0.7 THEN 3 WHEN confidence < 0.85 THEN 4 ELSE 5 END AS five_class,
  CAST(round_even(confidence * 100, 0) AS INT) AS pct_even,
  CAST(round(confidence * 100) AS INT) AS pct_up,
  CASE WHEN confidence IS NULL THEN NULL ELSE least(greatest(confidence, 0.05), 0.99) END AS clamped,
  CASE WHEN lower(coalesce(yield, '')) LIKE '%high%' THEN 'High'
       WHEN lower(coalesce(yield, '')) LIKE '%med%' THEN 'Medium' ELSE 'Low' END AS yield_norm
FROM forecast_records
