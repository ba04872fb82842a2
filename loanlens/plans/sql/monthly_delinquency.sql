-- Totals of the one record that stands for each facility and month.
SELECT last_day(period_end_date) AS month_end,
    CASE WHEN days_past_due > 90 THEN '90+' WHEN days_past_due > 60 THEN '61-90' WHEN days_past_due > 30 THEN '31-60'
        WHEN days_past_due <> 0 THEN '1-30' ELSE 'Current' END AS dpd_bucket,
    count(*) AS facility_count, sum(outstanding_exposure) AS total_exposure
FROM (
    SELECT * FROM transaction_feed
    WHERE facility_id IS NOT NULL AND period_end_date IS NOT NULL AND days_past_due IS NOT NULL
        AND outstanding_exposure >= 0
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, last_day(period_end_date) ORDER BY period_end_date DESC, received_at DESC, record_id DESC
    ) = 1
)
GROUP BY ALL
