-- The 19 feature columns at each facility's newest valid period.
SELECT * FROM feature_history QUALIFY period_end_date = max(period_end_date) OVER (PARTITION BY facility_id)
