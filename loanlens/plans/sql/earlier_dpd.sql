-- Days past due now and three periods earlier.
SELECT facility_id, period_end_date, days_past_due, dpd_3mo_ago FROM rolling_features
