-- Whether one of the next three periods is 90 or more days past due.
SELECT facility_id, period_end_date, days_past_due, lead(period_end_date, 3) OVER periods AS horizon_end,
    (greatest(
        lead(days_past_due, 1) OVER periods, lead(days_past_due, 2) OVER periods, lead(days_past_due, 3) OVER periods
    ) >= 90)::INTEGER AS default_next3
FROM valid_transactions
WINDOW periods AS (PARTITION BY facility_id ORDER BY period_end_date)
QUALIFY horizon_end IS NOT NULL
