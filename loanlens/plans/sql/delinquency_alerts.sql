-- Stale records are dropped first; a remaining record alerts if it is the first or crosses 60 days.
SELECT *, lag(days_past_due) OVER (PARTITION BY facility_id ORDER BY received_at, record_id) AS previous_dpd
FROM (
    SELECT record_id, facility_id, received_at, period_end_date, days_past_due
    FROM (SELECT DISTINCT * FROM transaction_feed)
    WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL AND days_past_due IS NOT NULL
    QUALIFY period_end_date = max(period_end_date) OVER (PARTITION BY facility_id ORDER BY received_at, record_id)
)
QUALIFY days_past_due >= 60 AND coalesce(previous_dpd, 0) < 60
