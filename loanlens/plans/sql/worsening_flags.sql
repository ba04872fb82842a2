-- Whether a period is later than the one three periods earlier.
SELECT facility_id, period_end_date, days_past_due, dpd_3mo_ago, rolled_worse_3mo FROM rolling_features
