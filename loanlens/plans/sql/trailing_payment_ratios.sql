-- The mean payment ratio over three periods.
SELECT facility_id, period_end_date, payment_ratio, payment_ratio_trailing3_avg FROM rolling_features
