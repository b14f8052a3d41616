-- Located forecast records with planner defaults: confidence and seasonal score 0 when missing, pred from the newest stored probability.
SELECT row_ord, region_id, lat, lon, coalesce(species, []) AS species, fish_month_str,
       coalesce(seasonal_score, 0.0) AS seasonal_score, yield, coalesce(confidence, 0.0) AS confidence,
       coalesce(pred_prob_y, pred_prob_x, confidence, 0.0) AS pred
FROM forecast_records WHERE lat IS NOT NULL AND lon IS NOT NULL
