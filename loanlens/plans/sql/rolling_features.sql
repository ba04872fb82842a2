-- Bucket, payment ratio and trailing behaviour of every valid period.
SELECT *,
    CASE WHEN days_past_due > 90 THEN '90+' WHEN days_past_due > 60 THEN '61-90' WHEN days_past_due > 30 THEN '31-60'
        WHEN days_past_due <> 0 THEN '1-30' ELSE 'Current' END AS dpd_bucket,
    lag(days_past_due, 3) OVER periods AS dpd_3mo_ago,
    coalesce(days_past_due > dpd_3mo_ago, false)::INTEGER AS rolled_worse_3mo,
    CASE WHEN scheduled_payment > 0 THEN actual_payment / scheduled_payment ELSE 1 END AS payment_ratio,
    avg(payment_ratio) OVER (periods ROWS 2 PRECEDING) AS payment_ratio_trailing3_avg,
    max(days_past_due) OVER (periods ROWS 5 PRECEDING) AS dpd_max_trailing6
FROM valid_transactions
WINDOW periods AS (PARTITION BY facility_id ORDER BY period_end_date)
