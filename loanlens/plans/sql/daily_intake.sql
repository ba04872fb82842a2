-- The feed per UTC day of intake.
SELECT intake_date, sum(copies)::BIGINT AS deliveries, count(*) AS records,
    count(*) FILTER (
        facility_id IS NULL OR period_end_date IS NULL OR outstanding_exposure IS NULL OR days_past_due IS NULL
    ) AS incomplete_records,
    count(*) FILTER (intake_date - period_end_date > 30) AS late_records,
    max(intake_date - period_end_date)::INTEGER AS max_delay_days
FROM (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS intake_date, count(*) AS copies
    FROM transaction_feed GROUP BY ALL
)
GROUP BY intake_date
