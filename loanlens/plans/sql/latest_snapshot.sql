-- Each facility's newest valid period.
SELECT * FROM rolling_features QUALIFY period_end_date = max(period_end_date) OVER (PARTITION BY facility_id)
