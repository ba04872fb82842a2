-- The valid history, with each period replaced or added by its newest accepted record.
SELECT facility_id, period_end_date, scheduled_payment, actual_payment, outstanding_exposure, days_past_due
FROM (SELECT * FROM valid_transactions UNION ALL BY NAME SELECT * FROM routed_records WHERE status = 'accepted')
QUALIFY row_number() OVER (
    PARTITION BY facility_id, period_end_date ORDER BY received_at DESC NULLS LAST, record_id DESC
) = 1
