-- The paid share of the amount due in every valid period.
SELECT facility_id, period_end_date, scheduled_payment, actual_payment, payment_ratio FROM rolling_features
