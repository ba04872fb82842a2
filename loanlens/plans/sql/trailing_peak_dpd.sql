-- The most days past due over six periods.
SELECT facility_id, period_end_date, days_past_due, dpd_max_trailing6 FROM rolling_features
