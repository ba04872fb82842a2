-- The delinquency bucket of every valid period.
SELECT facility_id, period_end_date, days_past_due, dpd_bucket FROM rolling_features
