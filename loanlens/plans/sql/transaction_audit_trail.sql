-- The entries of each period that differ from the one before, with the time in which each was in force.
SELECT facility_id, period_end_date, (row_number() OVER in_order)::INTEGER AS version_no,
    scheduled_payment, actual_payment, outstanding_exposure, days_past_due,
    record_id, received_at AS known_from, lead(received_at) OVER in_order AS known_until
FROM (
    SELECT *, [scheduled_payment, actual_payment, outstanding_exposure, days_past_due] AS figures
    FROM (SELECT * FROM valid_transactions UNION ALL BY NAME SELECT * FROM routed_records WHERE status = 'accepted')
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (
        PARTITION BY facility_id, period_end_date ORDER BY received_at NULLS FIRST, record_id
    )
)
WINDOW in_order AS (PARTITION BY facility_id, period_end_date ORDER BY received_at NULLS FIRST, record_id)
