-- Each facility's newest position at every month end from its first month to its last.
WITH calendar AS (
    SELECT facility_id, last_day(unnest(generate_series(
        date_trunc('month', min(period_end_date)), date_trunc('month', max(period_end_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM valid_transactions GROUP BY facility_id
)
SELECT c.facility_id, month_end, period_end_date, outstanding_exposure, days_past_due, dpd_bucket,
    last_day(period_end_date) < month_end AS carried_forward
FROM calendar c ASOF JOIN rolling_features r ON c.facility_id = r.facility_id AND month_end >= period_end_date
